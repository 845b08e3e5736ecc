"""Finds licence notices with ordered signature rules.

A text is first reduced to its words in lower case. A rule is a regular expression over words, tried
only where its keyword and words of its form occur, which every match holds. Rules come in order of precision:
identifiers, then grants, then plain names; a name with a version comes before the bare name. A finding that lies
within one of a longer or, at equal length, an earlier rule is dropped. So a version that no rule knows leaves the
name of the licence alone, and a notice that denies a licence hides the name within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import id_and_text, read_table

# Label, keyword, the licence's name as a regular expression over words, and its known versions.
NAMES = """
mit | mit | (?:the )?mit(?: x11)? |
mit | expat | (?:the )?expat(?: x11)? |
mit-0 | mit | mit (?:0|no attribution) |
apache | apache | apache(?: software)?(?: license)? | 1.0 1.1 2.0
gpl | general | (?:gnu )?general public license | 1.0 2.0 3.0
gpl | gpl | (?:gnu )?gpl | 1.0 2.0 3.0
lgpl | general | (?:gnu )?(?:lesser|library) general public license | 2.0 2.1 3.0
lgpl | lgpl | (?:gnu )?lgpl | 2.0 2.1 3.0
agpl | affero | (?:gnu )?affero general public license | 3.0
agpl | agpl | (?:gnu )?agpl | 3.0
gfdl | documentation | (?:gnu )?free documentation license | 1.1 1.2 1.3
bsd | bsd | bsd |
bsd-1-clause | bsd | bsd(?: 1| one) clause |
bsd-2-clause | bsd | (?:simplified bsd|freebsd|bsd(?: 2| two) clause|(?:2|two) clause bsd) |
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd(?: 3| three) clause|(?:3|three) clause bsd) |
bsd-4-clause | bsd | (?:original bsd|bsd(?: 4| four) clause|(?:4|four) clause bsd) |
bsd-0-clause | bsd | (?:0bsd|zero clause bsd) |
mpl | mozilla | mozilla public license | 1.0 1.1 2.0
mpl | mpl | mpl | 1.0 1.1 2.0
epl | eclipse | eclipse public license | 1.0 2.0
edl | eclipse | eclipse distribution license | 1.0
cddl | distribution | common development and distribution license | 1.0 1.1
cddl | cddl | cddl | 1.0 1.1
cpl | common | common public license | 1.0
isc | isc | isc |
zlib | zlib | zlib(?: libpng)? |
bsl | boost | boost software license | 1.0
artistic | artistic | artistic license | 1.0 2.0
unlicense | unlicense | (?:the )?unlicense |
wtfpl | wtfpl | wtfpl(?: version)?(?: 2)? |
psf | python | python software foundation license | 2.0
python | python | python license | 2.0
php | php | php license | 3.0 3.01
ruby | ruby | ruby license |
postgresql | postgresql | postgresql license |
openssl | openssl | openssl license |
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? |
afl | academic | academic free license | 1.1 1.2 2.0 2.1 3.0
osl | open | open software license | 1.0 1.1 2.0 2.1 3.0
eupl | european | european union public licen[cs]e | 1.0 1.1 1.2
ms-pl | microsoft | microsoft public license |
ms-rl | microsoft | microsoft reciprocal license |
ofl | font | (?:sil )?open font license | 1.0 1.1
odbl | database | open (?:data commons open )?database license | 1.0
cc0 | cc0 | cc0 | 1.0
cc-by | cc | cc by | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | cc | cc by sa | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | cc | cc by nc | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | cc | cc by nd | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa | cc | cc by nc sa | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd | cc | cc by nc nd | 2.0 2.5 3.0 4.0
cc-by | creative | creative commons attribution | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | creative | creative commons attribution share ?alike | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | creative | creative commons attribution non ?commercial | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s | 2.0 2.5 3.0 4.0
proprietary | proprietary | proprietary(?: and confidential)? |
"""

# Words that turn a notice into its opposite.
DENIAL = "(?:not|never|no longer|isn t|aren t)"

# Precision, words of which every match holds one, and the words around a name; rules are tried in this order.
FORMS = [
    (1.0, ["identifier"], "spdx license identifier {name}(?: only| or later)?"),
    (0.95, [" under "], "(?:{denial} (?:be |been |being )?)?(?:dual |re)?(?:licen[cs]ed|released|distributed|available|provided|published) under (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?"),
    (0.9, ["subject to", "governed by", "covered by", "according to"], "(?:{denial} )?(?:subject to|governed by|covered by|according to) (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?"),
    (0.7, ["licen"], "{name}(?: international| unported)? licen[cs]e"),
]

# Notices without a name of their own: label, keyword, precision, words.
NOTICES = """
public-domain | domain | 0.8 | (?:released|placed|dedicated|put) (?:in|into|to) the public domain
all-rights-reserved | reserved | 0.6 | all rights reserved
permissive-grant | hereby | 0.8 | permission is hereby granted free of charge to any person
warranty-disclaimer | warranty | 0.5 | without warranty of any kind
licence-notice | licensed | 0.3 | (?:{denial} )?licensed under
"""

# Phrases that are reported wherever they stand, whatever other rules find.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _version(number: str) -> str:
    """The words of a version, which no further number may follow; a last 0 may be left out."""
    major, minor = number.split(".")
    return rf"(?: version| v)? ?v?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}") + r"(?! \d\d? )"


def signature_rules() -> list[tuple[str, str, list[str], float, str]]:
    """Label, keyword, words of the form, precision and expression of every rule, in order."""
    split = lambda table: [[x.strip() for x in line.split(" |")] for line in table.strip().splitlines()]
    names = [(f"{label}-{v}", keyword, name + _version(v)) for label, keyword, name, versions in split(NAMES) for v in versions.split()]
    names += [(label, keyword, name) for label, keyword, name, _ in split(NAMES)]
    named = [(label, keyword, around, precision, form.format(denial=DENIAL, name=f"(?:{name})")) for precision, around, form in FORMS for label, keyword, name in names]
    return named + [(label, keyword, [keyword], float(precision), words.format(denial=DENIAL)) for label, keyword, precision, words in split(NOTICES)]


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _word_count(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _places(pattern: str, fields: str) -> str:
    """SQL for the places of a pattern in ``_words``: their first word, their last word, and ``fields``."""
    return f"""aggregate(
        zip_with(split(_words, {pattern}), regexp_extract_all(_words, {pattern}, 0), (before, found) -> struct(before, found)),
        struct(0 as at, cast(array() as array<struct<first: int, last: int, label: string, precision: double, rule: int>>) as places),
        (s, x) -> if(x.found is null, s, struct(
            s.at + {_word_count('x.before')} + {_word_count('x.found')} as at,
            array_append(s.places, struct(
                s.at + {_word_count('x.before')} as first,
                s.at + {_word_count('x.before')} + {_word_count('x.found')} - 1 as last, {fields})) as places)),
        s -> s.places)"""


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, and two lists of places: ``base`` (the fixed phrases) and ``findings`` (the rules').

    A place has its first and last word (from 0), label, precision and rule number. A text without
    words, an empty or a null one has no places. Repeated rows are scanned each.
    """
    groups: dict[str, list[str]] = {}
    for i, (label, keyword, around, precision, words) in enumerate(signature_rules()):
        groups.setdefault(keyword, []).append(
            f"struct(array({', '.join(map(_quoted, around))}) as around, {_quoted(f' {words}(?= )')} as words, {_quoted(label)} as label, {precision}D as precision, {i} as rule)")
    # A text is searched once for each keyword, not once for each rule.
    keywords = ", ".join(f"struct({_quoted(keyword)} as keyword, array({', '.join(rules)}) as rules)" for keyword, rules in groups.items())
    tried = f"filter(flatten(filter(array({keywords}), k -> contains(_words, k.keyword)).rules), r -> exists(r.around, x -> contains(_words, x)))"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.trim(F.regexp_replace(F.translate("text", upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = id_and_text(docs).select("doc_id", F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" "))).alias("_words"))
    phrases = [_places(_quoted(f" {phrase}(?= )"), f"'{label}' as label, 1D as precision, -1 as rule") for phrase, label in PHRASES.items()]
    found = _places("r.words", f"if(x.found rlike '^ {DENIAL} ', null, r.label) as label, r.precision as precision, r.rule as rule")
    none = "cast(array() as array<struct<first: int, last: int, label: string, precision: double, rule: int>>)"
    docs = docs.select(
        "doc_id",
        F.expr(f"cast(greatest({_word_count('_words')} - 1, 0) as long)").alias("n_words"),
        F.expr(f"if(contains(_words, ' license '), concat({', '.join(phrases)}), {none})").alias("base"),
        F.expr(f"flatten(transform({tried}, r -> {found}))").alias("_found"),
    )
    # From the left, longest first: a finding lies within an earlier one if that reached as far.
    outermost = f"""aggregate(
        array_sort(_found, (a, b) -> case when a.first != b.first then a.first - b.first when a.last != b.last then b.last - a.last else a.rule - b.rule end),
        struct(-1 as reach, {none} as kept),
        (s, x) -> if(x.last <= s.reach, s, struct(x.last as reach, array_append(s.kept, x) as kept)),
        s -> filter(s.kept, x -> x.label is not null))"""
    return docs.select("doc_id", "n_words", "base", F.expr(outermost).alias("findings"))


def scan_licenses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, with the count and the range of the fixed phrases' places.

    ``score`` is the precision of the surest rule that found something, 0 if none did.
    """
    joined = lambda labels: F.expr(f"concat_ws(',', sort_array(array_distinct({labels})))")
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.expr("cast(array_min(base.first) as long)").alias("first_word"),
        F.expr("cast(array_max(base.first) as long)").alias("last_word"),
        joined("base.label").alias("base_labels"),
        joined("concat(base.label, findings.label)").alias("labels"),
        F.expr("coalesce(array_max(concat(base.precision, findings.precision)), 0D)").alias("score"),
    )
