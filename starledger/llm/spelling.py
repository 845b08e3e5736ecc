"""Groups the spelling variants of a corpus's words: words that differ in one letter, the commonest as their form.

Comparing all words with each other is out of reach, and so is looking up every possible edit of every
word in a joined table. Instead each word's edits are first tried against Bloom filters of the
vocabulary, one for each word length, which every task holds. A filter is blocked: a word sets bits in one
64-bit block only. Just the edits that the filters let through, a few for each word, are shuffled to a join
with the vocabulary, which removes those that are no words.

An edit's hash is the exclusive or of a number for each letter at its place, so it follows from the word's
own in one step, and the edit is spelled out only if the filter lets it through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import id_and_text, read_table, small_blocks, written

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
SHORTEST = 7
MOST_BLOCKS = 1 << 22  # 32 MB of filters at a time
MOST_CELLS = 1 << 16
DELETED = np.uint32(0xFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def place_numbers(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The number of each letter at its place in a word."""
    return mixed((places.astype(np.uint64) << np.uint64(21)) + letters + np.uint64(0x9E3779B97F4A7C15))


#: Three random bits for each of 4,096 values; a word takes two of these masks.
BITS = np.bitwise_or.reduce(np.uint64(1) << (mixed(np.arange(3 * 4096, dtype=np.uint64)).reshape(3, -1) % np.uint64(64)), axis=0)


def masks(hashes: np.ndarray) -> np.ndarray:
    return BITS[hashes & np.uint64(4095)] | BITS[(hashes >> np.uint64(12)) & np.uint64(4095)]


def blocks(hashes: np.ndarray, start: int, count: int) -> np.ndarray:
    """The block that a hash falls in, of the ``count`` from ``start`` on that its length has."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64) + start


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the numbers of the words and their letters as a table."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        held = np.flatnonzero(sizes == size)
        step = max(1, MOST_CELLS // size)
        for start in range(0, len(held), step):
            some = held[start : start + step]
            letters = np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), np.uint32)
            yield some, letters.reshape(len(some), size)


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = 2, most_words: int = 500_000) -> DataFrame:
    """``word, n``: how often each word of ``shortest`` letters or more stands in the texts, if ``least`` times or more.

    A word is a run of Latin letters, with A to Z in lower case. Null texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def total() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for run, n in found.items():
                if len(run) >= shortest:
                    words[run.translate(CAPITALS)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in small_blocks(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(LETTERS.findall(text))
            if len(found) >= most_words:
                yield total()
        yield total()

    counts = id_and_text(docs).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least)


def filter_blocks(words: DataFrame, layout: dict[int, tuple[int, int]], first: int, most_blocks: int) -> np.ndarray:
    """The filters' blocks from ``first`` on, at most ``most_blocks`` of them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column("word").to_pylist()):
                own = np.bitwise_xor.reduce(place_numbers(np.arange(letters.shape[1]), letters), axis=1)
                block = blocks(own, *layout[letters.shape[1]]) - first
                inside = (block >= 0) & (block < most_blocks)
                yield pa.RecordBatch.from_arrays([pa.array(block[inside]), pa.array(masks(own[inside]).view(np.int64))], ["block", "mask"])

    found = words.select("word").mapInArrow(hashed, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filters = np.zeros(most_blocks, dtype=np.uint64)
    filters[found.column("block").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)
    return filters


def likely_edits(letters: np.ndarray, alphabet: np.ndarray, layout: dict[int, tuple[int, int]], filters: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The edits of equally long words that the filters let through: word, place, and the new letter or ``DELETED``.

    A letter is only replaced by a greater one, and none is inserted: the other word finds those pairs.
    """
    size = letters.shape[1]
    places = np.arange(size)
    own = place_numbers(places, letters)
    whole = np.bitwise_xor.reduce(own, axis=1)

    def passing(hashes: np.ndarray, length: int) -> np.ndarray:
        block = blocks(hashes, *layout[length]) - first
        inside = (block >= 0) & (block < len(filters))
        mask = masks(hashes)
        return inside & (filters[np.where(inside, block, 0)] & mask == mask)

    if size in layout:
        without = whole[:, None] ^ own
        for letter in alphabet:
            word, place = np.nonzero(letters < letter)
            near = passing(without[word, place] ^ place_numbers(places, letter)[place], size)
            yield word[near], place[near], np.full(near.sum(), letter)
    if size - 1 in layout:
        moved = place_numbers(places - 1, letters)
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
        # Of a run of equal letters, only the last is left out.
        word, place = np.nonzero(np.concatenate([letters[:, 1:] != letters[:, :-1], np.ones((len(letters), 1), bool)], axis=1))
        near = passing((before ^ after)[word, place], size - 1)
        yield word[near], place[near], np.full(near.sum(), DELETED)


def probable_pairs(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``word, n, near``: each word with its edits that are probably words, each pair of words from one side.

    The filters take half a byte for each letter of the vocabulary. Beyond ``most_blocks`` blocks of eight bytes,
    the words are tried against one part of the filters after the other.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes: Counter[int] = Counter()
        letters: set[int] = set()
        for batch in batches:
            for some, table in by_length(batch.column("word").to_pylist()):
                sizes[table.shape[1]] += len(some)
                letters.update(np.unique(table).tolist())
        rows = [*sizes.items(), *((-x, 1) for x in letters)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], ["kind", "n"])

    # A row for each length and each letter in use, the letters as negative numbers.
    found = sorted(tuple(r) for r in words.select("word").mapInArrow(described, "kind long, n long").groupBy("kind").agg(F.sum("n")).collect())
    alphabet = np.array([-kind for kind, _ in found if kind < 0], dtype=np.uint32)
    layout, end = {}, 0
    for size, n in found:
        if size > 0:
            layout[size] = end, -(-size * n // 16)
            end += layout[size][1]

    def edited(first: int, count: int) -> DataFrame:
        shared = words.sparkSession.sparkContext.broadcast(filter_blocks(words, layout, first, count))

        def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("word").to_pylist()
                for some, letters in by_length(texts):
                    for word, place, letter in likely_edits(letters, alphabet, layout, shared.value, first):
                        rows = some[word]
                        near = [texts[i][:k] + ("" if c == DELETED else chr(c)) + texts[i][k + 1 :] for i, k, c in zip(rows.tolist(), place.tolist(), letter.tolist(), strict=True)]
                        if near:
                            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in ("word", "n")), pa.array(near, pa.string())], ["word", "n", "near"])

        return words.select("word", "n").mapInArrow(tried, "word string, n long, near string")

    pairs = words.select("word", "n", F.col("word").alias("near")).filter("false")
    for first in range(0, end, most_blocks):
        pairs = pairs.union(edited(first, min(most_blocks, end - first)))
    return pairs


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word, root``: where ``word, form`` leads in the end. A form is ten times as common, so chains are short."""
    roots = forms.select("word", F.col("form").alias("root"))
    # Each join doubles the steps taken.
    for _ in range(len(str(most)).bit_length()):
        roots = written(roots.join(roots.toDF("root", "further"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(counts: DataFrame, ratio: int = 10, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``counts`` (``word, n``; each word once, no nulls).

    Two words are near if one letter inserted, deleted or replaced makes one the other; ``n_near`` counts
    them. A word's ``form`` is its commonest near word (of equally common ones, the first in code-point
    order), if that is at least ``ratio`` times as common as the word, else null. ``root`` is reached by
    following the forms to the last. An empty table gives no rows.
    """
    words = written(counts.select("word", "n"), "words")
    pairs = probable_pairs(words, most_blocks).join(words.toDF("near", "near_n"), "near")
    sides = F.explode(F.expr("array(struct(word, near as other, near_n as other_n), struct(near as word, word as other, n as other_n))"))
    near = pairs.select(sides.alias("side")).select("side.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    known = words.join(near, "word", "left").withColumn("best", form)
    known = written(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n")), "forms")
    most = known.agg(F.max("form_n")).first()[0] or 0
    roots = last_forms(known.filter("form is not null"), most)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
