"""Fingerprints of documents that follow their edit distance: order MinHash.

Words are grouped into overlapping runs, and repeated runs are numbered, so that each is distinct.
For each of several hash functions the least few of all runs are chosen, put back into text order, and
hashed together. Two texts agree on such a value if they share the chosen runs in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import id_and_text, read_table

RUN = 2
FUNCTIONS = 32
CHOSEN = 2


def _bound(steps: dict[str, str], result: str) -> str:
    """``result`` with each step worked out once and known by its name to those after it."""
    for name, rule in reversed(steps.items()):
        result = f"element_at(transform(array({rule}), {name} -> {result}), 1)"
    return result


def fingerprint(text: str, run: int = RUN, functions: int = FUNCTIONS, chosen: int = CHOSEN) -> Column:
    """The fingerprint of the column ``text``: an array of ``functions`` integers.

    Texts with fewer than ``run`` words have one run, the whole text; equal texts have equal
    fingerprints. A null text counts as empty.
    """
    next_words = ", ".join(f"words[i + {k}]" for k in range(run))
    steps = {
        "words": f"split(coalesce({text}, ''), '[\\\\s]+')",
        "runs": f"if(size(words) < {run}, array(xxhash64(words)), transform(sequence(0, size(words) - {run}), i -> xxhash64({next_words})))",
        "sorted": "sort_array(transform(runs, (x, i) -> struct(x as run, i as at)))",
        "starts": "filter(sequence(0, size(sorted) - 1), i -> i = 0 or sorted[i].run != sorted[greatest(i - 1, 0)].run)",
        "numbered": """flatten(transform(starts, (start, k) -> transform(
            slice(sorted, start + 1, coalesce(get(starts, k + 1), size(sorted)) - start),
            (r, nth) -> struct(r.at as at, xxhash64(r.run, nth) as name))))""",
        "names": "sort_array(numbered).name",  # in text order
    }
    # Hashes are spread evenly, so about 16 of any number of runs lie below the bound; where too few do, all are ranked.
    steps["bound"] = "if(size(names) <= 32, 9223372036854775807L, -9223372036854775808L + bigint(16 * 18446744073709551616D / size(names)))"
    picks = {
        "low": "filter(names, x -> xxhash64(x, f) < bound)",
        "ranked": f"if(size(low) < {chosen}, names, low)",
        "last": f"element_at(slice(sort_array(transform(ranked, x -> xxhash64(x, f))), 1, {chosen}), -1)",
    }
    picked = _bound(picks, "hash(filter(ranked, x -> xxhash64(x, f) <= last))")  # in text order
    return F.expr(_bound(steps, f"transform(sequence(1, {functions}), f -> {picked})"))


def likeness(a: str, b: str) -> Column:
    """The share of hash functions on which two fingerprints agree."""
    return F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), same -> same)) / size({a})")


def as_text(fingerprint: str) -> Column:
    return F.expr(f"concat_ws('', transform({fingerprint}, x -> lpad(lower(hex(x & 4294967295)), 8, '0')))")


def with_next_text(docs: DataFrame, block: int = 1024) -> DataFrame:
    """``doc_id, text, print, next_text, next_print``: each document beside the one that follows by id.

    The first follows the last. Rows with the same id follow each other by text; rows without an id
    come first. ``print`` is the fingerprint. Ids are cut into blocks of ``block``; the first document
    of each block is also sent to the block before, so that only one row of eight bytes for each
    block is put in order by a single task.
    """
    docs = id_and_text(docs).withColumn("block", F.expr(f"coalesce(floor(doc_id / {block}), -9223372036854775807)"))
    heads = docs.groupBy("block").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    places = docs.select("block").distinct()
    before = places.select(
        "block",
        F.expr("coalesce(lag(block) over (order by block), max(block) over (order by block rows between unbounded preceding and unbounded following))").alias("before"),
    )
    copies = heads.join(before, "block").select("head.doc_id", "head.text", F.col("before").alias("block"), F.lit(True).alias("copy"))
    both = docs.withColumn("copy", F.lit(False)).unionByName(copies).withColumn("print", fingerprint("text"))
    follows = "over (partition by block order by copy, doc_id, text)"
    both = both.select("doc_id", "text", "print", "copy", *[F.expr(f"lead({c}) {follows}").alias(f"next_{c}") for c in ("text", "print")])
    return both.filter("not copy").drop("copy")


def fingerprint_edits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints every document and an edited copy that ends with the start of the next document.

    The likenesses show how the fingerprint follows an edit of half the text, and that it tells
    neighbouring documents apart.
    """
    docs = with_next_text(read_table(spark, source_dir, "documents"))
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    docs = docs.withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))"))
    docs = docs.withColumn("edited_print", fingerprint("edited"))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
