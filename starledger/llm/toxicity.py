"""Scores the toxicity of texts by a lexicon that also matches misspelled words.

The lexicon, learned from labelled texts, holds words and word stems in a trie. Each weighs as much as
it is commoner in toxic texts than in clean ones, so a clean text that quotes an insult, or a wrong
label, lowers a weight but removes no term. The automaton of all words within one edit of an entry is
the trie intersected with Levenshtein automata; its states are worked out when a word first reaches
them. The words around each match tell quotation from abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.labelled import MOST_ROWS, fitting_rows, held_out, logistic_fit
from starledger.llm.tables import read_table, small_blocks

THRESHOLD = 0.3
TOKENS = re.compile(r"[^\W_]+|[\"“”«»„]")
QUOTES = frozenset("\"“”«»„")
REPORTING = frozenset("said says quoted quote quotes word term called wrote writes alleged reported".split())
WINDOW = 6
SHORTEST_FUZZY = 5
STEM_LETTERS = (4, 5, 6, 7)
EXACT, MISSPELLED = 1.0, 0.7
MOST_KNOWN = 500_000
LEAST_TEXTS = 5
LEAST_RATIO = 4.0
LEAST_EVIDENCE = 10.0


class FuzzyLexicon(dict):
    """Maps a word to the weight of its match: in full if exact or by stem, less if misspelled, or 0 for none.

    ``words`` and ``stems`` may map entries to weights; without these each weighs 1.
    """

    def __init__(self, words: Iterable[str], stems: Iterable[str], innocent: Iterable[str] = ()):
        super().__init__()
        self.innocent = frozenset(innocent)
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]
        self.weights: dict[int, float] = {}
        for kind, entries in (("word", words), ("stem", stems)):
            for entry in entries:
                node = 0
                for letter in entry:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.ends.append("")
                    node = self.children[node][letter]
                self.ends[node] = kind if kind == "stem" or len(entry) < SHORTEST_FUZZY else "long word"
                self.weights[node] = entries[entry] if isinstance(entries, dict) else 1.0
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._skipping({(0, 0, "")})

    def _skipping(self, state: set[tuple[int, int, str]]) -> frozenset:
        """``state`` and what is reached by leaving out one letter of an entry."""
        return frozenset(state | {(child, 1, "") for node, edits, due in state if not edits and not due for child in self.children[node].values()})

    def _move(self, state: frozenset, letter: str) -> frozenset:
        """A state holds trie nodes, the edits so far, and the letter due after two were swapped."""
        after = set()
        for node, edits, due in state:
            if due:
                if due == letter:
                    after.add((node, edits, ""))
                continue
            if self.ends[node] == "stem" and not edits:
                after.add((node, edits, ""))
            children = self.children[node]
            if letter in children:
                after.add((children[letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                for other, child in children.items():
                    if other != letter:
                        after.add((child, 1, ""))
                        if letter in self.children[child]:
                            after.add((self.children[child][letter], 1, other))
        return self._skipping(after)

    def has(self, word: str) -> bool:
        """Whether ``word`` is an entry or begins with a stem."""
        node = 0
        for letter in word:
            if self.ends[node] == "stem" or letter not in self.children[node]:
                break
            node = self.children[node][letter]
        else:
            return bool(self.ends[node])
        return self.ends[node] == "stem"

    def __missing__(self, word: str) -> float:
        if len(self) >= MOST_KNOWN or len(self.moves) >= MOST_KNOWN:
            self.clear()
            self.moves.clear()
        state = self.start
        for letter in word:
            following = self.moves.get((state, letter))
            if following is None:
                following = self.moves[state, letter] = self._move(state, letter)
            state = following
            if not state:
                break
        ended = [(node, edits) for node, edits, due in state if not due and self.ends[node]]
        match = EXACT * max((self.weights[node] for node, edits in ended if not edits), default=0.0)
        if not match and word not in self.innocent:
            match = MISSPELLED * max((self.weights[node] for node, edits in ended if edits and self.ends[node] == "long word"), default=0.0)
        self[word] = match
        return match


def evidence(text: str, lexicon: FuzzyLexicon) -> tuple[float, float]:
    """The weighted matches that abuse, and those that quote: between quote marks or by a reporting word."""
    tokens = TOKENS.findall(text.lower())
    abuse = quotation = 0.0
    for at in [i for i, token in enumerate(tokens) if lexicon[token]]:
        before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
        if not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after) or not REPORTING.isdisjoint(before):
            quotation += lexicon[tokens[at]]
        else:
            abuse += lexicon[tokens[at]]
    return float(np.log1p(abuse)), float(np.log1p(quotation))


def likeness_id(text: str) -> int:
    """The least checksum of three words in a row: mostly the same for copies with a few edits."""
    words = text.lower().split()
    return min((crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))))


@dataclass
class ToxicityModel:
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    innocent: list[str] = field(default_factory=list)
    weights: tuple[float, float, float] = (3.0, 1.0, -3.0)

    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.words, self.stems, self.innocent)

    def score(self, abuse: float, quotation: float) -> float:
        margin = self.weights[0] * abuse + self.weights[1] * quotation + self.weights[2]
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30))))


def log_ratio(toxic: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    """The smoothed logarithm of how much commoner a term is in toxic texts than in clean ones."""
    return float(np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1)))


def surprise(toxic: int, clean: int, share: float) -> float:
    """How unlikely, as a logarithm, a term's texts are by chance if ``share`` of all texts is toxic."""
    own = toxic / (toxic + clean)
    return float(toxic * np.log(own / share) + (clean * np.log((1 - own) / (1 - share)) if clean else 0.0))


def choose_terms(counts: dict[str, tuple[int, int]], toxic_texts: int, clean_texts: int) -> dict[str, float]:
    """The weights of terms that are commoner in toxic texts; ``counts`` has each term's toxic and clean texts.

    The terms with most evidence come first; of equals a whole word goes before a stem (which ends in
    ``*``), and a longer stem before a shorter one. A term that a chosen stem covers, or a stem of a chosen
    term, adds nothing.
    """
    weights = {t: log_ratio(*n, toxic_texts, clean_texts) for t, n in counts.items() if n[0] >= LEAST_TEXTS}
    sure = {t: surprise(*counts[t], toxic_texts / (toxic_texts + clean_texts)) for t, weight in weights.items() if weight >= np.log(LEAST_RATIO)}
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    for term in sorted((t for t in sure if sure[t] >= LEAST_EVIDENCE), key=lambda t: (-sure[t], t.endswith("*"), -len(t), t)):
        letters = term.rstrip("*")
        starts = {letters[:n] for n in range(1, len(letters) + 1)}
        if not any(f"{start}*" in chosen for start in starts) and not (term.endswith("*") and letters in begun):
            chosen[term] = weights[term]
            begun |= starts
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_rows: int = MOST_ROWS) -> ToxicityModel:
    """Learns the lexicon and the weights from at most about ``most_rows`` labelled rows.

    Near copies with the same label count as one text when terms are chosen. Words of clean texts are not taken for
    misspellings, unless toxic texts have them more often. Without toxic rows the lexicon is empty and every text scores low.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "text"):
            ids = pa.array([likeness_id(text) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, batch.column("label"), batch.column("text")], ["text_id", "label", "text"])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                words = {w for w in TOKENS.findall(text.lower()) if len(w) > 2}
                found.append(["", *words, *{f"{w[:n]}*" for w in words for n in STEM_LETTERS if len(w) > n}])  # "" counts the texts
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "terms"])

    sample = fitting_rows(docs, labels, label, most_rows)
    texts = sample.mapInArrow(named, "text_id long, label int, text string").groupBy("text_id", "label").agg(F.min("text").alias("text"))
    spread = texts.select("text", "label").mapInArrow(terms, "label int, terms array<string>").select("label", F.explode("terms").alias("term"))
    by_term = spread.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    # The sample bounds what is gathered here.
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in by_term.filter((F.col("toxic") >= LEAST_TEXTS) | (F.col("term") == "")).collect()}
    chosen = choose_terms(counts, *counts.pop("", (0, 0)))
    model = ToxicityModel({t: w for t, w in chosen.items() if t[-1] != "*"}, {t[:-1]: w for t, w in chosen.items() if t[-1] == "*"})

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in small_blocks(batches, "text"):
            near = [[w for w in set(TOKENS.findall(text.lower())) if lexicon[w] and not lexicon.has(w)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(near, pa.list_(pa.string()))], ["label", "near"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = model.lexicon()
        for batch in small_blocks(batches, "text"):
            found = [evidence(text, lexicon) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "found"])

    rows = sample.mapInArrow(misspelled, "label int, near array<string>").collect()
    texts_of = Counter(r["label"] for r in rows)
    toxic, clean = (Counter(w for r in rows if r["label"] == y for w in r["near"]) for y in (1, 0))
    model.innocent = sorted(w for w in clean if log_ratio(toxic[w], clean[w], texts_of[1], texts_of[0]) < np.log(LEAST_RATIO))
    if len(texts_of) == 2:
        rows = sample.mapInArrow(matched, "label int, found array<double>").collect()
        model.weights = tuple(map(float, logistic_fit(np.array([r["found"] for r in rows]), np.array([r["label"] for r in rows]))))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the ``score`` of each whole text; an empty or null text has no matches and scores low."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = model.lexicon()
        for texts in batches:
            yield pd.Series([model.score(*evidence(text or "", lexicon)) for text in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it counts as toxic."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
