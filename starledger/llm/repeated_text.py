"""Removes long passages that a corpus holds more than once, by longest previous factors.

Comparing every string of 200 bytes with all others would move the corpus many times over. Each such
string contains an anchor: the 32 bytes with the least hash in it, wherever it stands. The strings
with one anchor form a piece. Only anchors found more than once matter; pieces with equal bytes are
counted, and one of each kind is compared with the other pieces of its anchor. For that, their
suffixes are put in order: among neighbours in that order with 200 bytes in common, each position
with a smaller one before or after it has a previous factor of that length, and is a later copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import read_table, small_blocks, written

LENGTH = 200
ANCHOR = 32
CROWDED = 20_000  # kinds of pieces, about 6 MB, that one task compares
NO_ID = -(1 << 63)
BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: np.ndarray, size: int = ANCHOR) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each position, by doubling."""
    found, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < size:
        found = (found[:-width] * BASE) ^ (found[width:] + (found[width:] >> np.uint64(29)) + np.uint64(width))
        found ^= found >> np.uint64(32)
        width *= 2
    return found * BASE


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width``, from the running least of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def cut_pieces(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each piece: its anchor's hash, the anchor's place in it, its first string's start, and how many strings it has."""
    if len(text) < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    hashes = gram_hashes(text)
    places = np.uint64(28)  # bits for the position, so that the first of equal anchors counts
    ranked = (hashes >> places << places) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (least_in_windows(ranked, length - ANCHOR + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(starts, append=len(anchors))
    return hashes[anchors[starts]], anchors[starts] - starts, starts, counts


def later_copies(pieces: list[np.ndarray], counts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each string of the pieces, in order: whether an equal one stands before it, and whether any equals it.

    Ranks of ever longer prefixes give the suffix order; two overlapping ones cover ``length`` bytes.
    """
    text = np.concatenate(pieces).astype(np.int64)
    ends = np.cumsum([len(p) for p in pieces])
    rank, width = text, 1
    while width * 2 <= length:
        pair = rank[: len(rank) - width] * (int(rank.max()) + 1) + rank[width:]
        rank, width = np.unique(pair, return_inverse=True)[1], width * 2
    begins = np.concatenate([np.arange(e - len(p), e - len(p) + c) for p, e, c in zip(pieces, ends, counts, strict=True)])
    prefix = rank[begins] * (int(rank.max()) + 1) + rank[begins + length - width]
    order = np.argsort(prefix, kind="stable")
    runs = np.flatnonzero(np.diff(prefix[order], prepend=-1))
    sizes = np.diff(runs, append=len(order))
    first = np.repeat(np.minimum.reduceat(order, runs), sizes)
    before, any_equal = np.zeros(len(order), bool), np.zeros(len(order), bool)
    before[order] = order > first
    any_equal[order] = np.repeat(sizes > 1, sizes)
    return before, any_equal


def spans(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The maximal runs of bytes covered by strings of ``length`` bytes at ``starts`` (sorted)."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + length).tolist(), strict=True))


def whole_span(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole characters."""
    while start < end and raw[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def repeated_spans(docs: DataFrame, keep_first: bool) -> DataFrame:
    """``place, mark, starts``: where strings stand that another place also has, by document.

    ``docs`` has ``place`` (an id), ``mark`` (a checksum of the text) and ``text``. With ``keep_first`` the
    first place of each string, by document and position, is left out.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "text"):
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                raw = text.encode()
                hashes, inner, starts, counts = cut_pieces(np.frombuffer(raw, np.uint8))
                names = np.array([xxhash.xxh3_64_intdigest(raw[s : s + c + LENGTH - 1], i) for i, s, c in zip(inner.tolist(), starts.tolist(), counts.tolist(), strict=True)], np.uint64)
                found.append((np.full(len(starts), row), hashes.view(np.int64), names.view(np.int64), starts.astype(np.int32), counts.astype(np.int32)))
            rows, *columns = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("place").take(pa.array(rows)), batch.column("mark").take(pa.array(rows)), *map(pa.array, columns)], ["place", "mark", "anchor", "piece", "start", "strings"])

    anchors = written(docs.mapInArrow(anchored, "place long, mark int, anchor long, piece long, start int, strings int"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("piece").alias("low"), F.max("piece").alias("high"), F.count("*").alias("n")).filter("n > 1")
    # Written, so that the join reads two plain shuffles and Spark can split a common anchor's rows.
    shared = written(shared.select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchors")
    members = written(anchors.join(shared, "anchor"), "members")
    at = F.struct("place", "mark", "start", "strings")
    kinds = members.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(at).alias("first"), F.first("mixed").alias("mixed"))
    copied = members.join(kinds.filter("copies > 1").select("piece", "anchor", "first"), ["anchor", "piece"])
    if keep_first:
        copied = copied.filter(at != F.col("first"))
    whole = copied.select("place", "mark", F.sequence("start", F.expr("start + strings - 1")).alias("starts"))

    mixed = kinds.filter("mixed")
    crowded = mixed.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded"))
    wanted = mixed.join(crowded, "anchor").groupBy("first.place", "first.mark").agg(F.collect_list(F.struct("anchor", "first.start", "first.strings", "copies", "crowded")).alias("pieces"))
    texts = docs.join(wanted, ["place", "mark"]).dropDuplicates(["place", "mark"]).select("place", "mark", F.encode("text", "UTF-8").alias("bytes"), F.explode("pieces").alias("p"))
    cut = written(texts.select("place", "mark", "p.*", F.expr(f"substring(bytes, p.start + 1, p.strings + {LENGTH - 1})").alias("bytes")), "pieces")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole groups of one anchor, about a megabyte at a time; they come sorted."""
        held: list[dict] = []
        size = 0

        def judged() -> pa.RecordBatch:
            counts = np.array([r["strings"] for r in held])
            before, equal = later_copies([np.frombuffer(r["bytes"], np.uint8) for r in held], counts)
            found = np.split(before if keep_first else equal, np.cumsum(counts)[:-1])
            kept = [(r["place"], r["mark"], (np.flatnonzero(f) + r["start"]).tolist()) for r, f in zip(held, found, strict=True) if f.any()]
            columns = list(zip(*kept, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.list_(pa.int32())), strict=True)], ["place", "mark", "starts"])

        for batch in batches:
            for row in batch.to_pylist():
                if size > 1 << 20 and row["anchor"] != held[-1]["anchor"]:
                    yield judged()
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield judged()

    alone = cut.filter("not crowded").drop("crowded", "copies").repartition("anchor").sortWithinPartitions("anchor", "place", "mark", "start")
    partly = alone.mapInArrow(compared, "place long, mark int, starts array<int>")
    # An anchor with very many kinds of pieces is dealt out by its strings.
    strings = cut.filter("crowded").select("place", "mark", "start", F.col("bytes"), F.explode(F.expr("sequence(0, strings - 1)")).alias("i"))
    strings = strings.select("place", "mark", (F.col("start") + F.col("i")).alias("start"), F.expr(f"substring(bytes, i + 1, {LENGTH})").alias("string"))
    strings = strings.select("place", "mark", "start", F.xxhash64("string").alias("name"), F.xxhash64("string", F.lit(1)).alias("also"))
    place = F.struct("place", "mark", "start")
    equal = strings.groupBy("name", "also").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    common = strings.join(equal, ["name", "also"])
    if keep_first:
        common = common.filter(place != F.col("first"))
    return whole.union(partly).union(common.select("place", "mark", F.array("start").alias("starts")))


def remove_repeated(docs: DataFrame, keep_first: bool = True, whole_characters: bool = True) -> DataFrame:
    """The columns of ``docs`` with ``text`` as bytes without repeated passages, and ``n_bytes, removed_spans``.

    Every byte goes that lies in a string of 200 bytes which also starts elsewhere; with ``keep_first``
    the first such place stays. With ``whole_characters`` a character that a passage's edge cuts is
    kept, so that the rest is sound UTF-8. ``removed_spans`` lists start and end of what went. Null texts count as
    empty; shorter texts stay whole. Rows with the same id and text are one place each to all others.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_place", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("_mark", F.hash("text"))
    starts = repeated_spans(docs.select(F.col("_place").alias("place"), F.col("_mark").alias("mark"), "text"), keep_first)
    by_text = starts.groupBy(F.col("place").alias("_place"), F.col("mark").alias("_mark")).agg(F.flatten(F.collect_list("starts")).alias("_starts"))

    @F.pandas_udf("text binary, n_bytes long, removed_spans array<struct<start: long, end: long>>")
    def cleaned(text, found):
        rows = []
        for raw, at in zip((t.encode() for t in text), found, strict=True):
            gone = spans(np.unique(np.asarray(at, dtype=np.int64))) if at is not None else []
            if whole_characters:
                gone = [whole_span(raw, a, b) for a, b in gone]
            edges = [0, *[x for span in gone for x in span], len(raw)]
            kept = b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
            rows.append((kept, len(raw), [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "removed_spans"])

    names = [c for c in docs.columns if c not in ("text", "_place", "_mark", "n_bytes", "removed_spans")]
    both = docs.join(by_text, ["_place", "_mark"], "left").withColumn("_clean", cleaned("text", "_starts"))
    return both.select(*names, "_clean.*")


def remove_repeated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once all copies of repeated passages are gone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated(docs, keep_first=False, whole_characters=False).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
