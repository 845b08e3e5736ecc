"""Links documents with similar word shingles by joining parity sketches.

Each shingle of a document flips one bit of a sketch, so two sketches differ in at most as many bits
as the sets differ in shingles. The sketch of a size band is cut into segments. A segment is kept as
the exclusive or of its shingles' hashes; similar sets leave most segments alike. Documents that share
a segment are candidates; the sketches' distance rules most of them out, and the texts decide the rest.

The documents of a segment are first compared with two of them only, which joins most groups of copies.
Segments whose documents are then still apart are compared in full, sketch against sketch in bounded
blocks, and every pair that may be similar has its texts compared. Each document has up to 32 segments in
its band. A link at the threshold between sets of more than 16 shingles leaves none of them unchanged about once
in 50 million times; smaller sets have further keys, which miss no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.llm.components import components
from starledger.llm.tables import id_and_text, read_table, scratch, small_blocks, written

SHINGLE = 5
THRESHOLD = 75
SEGMENTS = 32
TINY = 16
SKETCH_BITS = 2048
NEAREST = 3
BLOCK = 8000
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


#: White space is the six ASCII characters; it adds nothing to a word's hash.
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_VALUES = np.where(BLANK, np.uint64(0), mixed(mixed(np.arange(1, 257, dtype=np.uint64) * ODD[1])))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``: the sum of its bytes' values, each times an odd number for its place."""
    letters = np.frombuffer(text.encode().lower(), dtype=np.uint8)  # lowers A to Z alone
    blank = BLANK[letters]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(letters) else np.zeros(0, dtype=int)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    return np.add.reduceat(BYTE_VALUES[letters[starts[0] :]] * (mixed(place.astype(np.uint64) + ODD[0]) | np.uint64(1)), starts - starts[0])


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words; of fewer words, of all of them."""
    words = word_hashes(text)
    if not len(words):
        return words
    size, last = min(size, len(words)), len(words) - min(size, len(words)) + 1
    total = np.full(last, size, dtype=np.uint64)
    for k in range(size):
        total = mixed(total + words[k : k + last] * ODD[k % len(ODD)])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def level(size: int) -> int:
    """The size band: the sketch of each next one has twice as many segments."""
    return max(0, (size - 1).bit_length() - 6)


def segment_keys(found: np.ndarray, threshold: int = THRESHOLD) -> list[int]:
    """The sketch's segments in the bands of the document and of the smallest one it can link to.

    In a tiny set few segments hold anything, and one change may touch them all. Two similar sets, however,
    share one of their first shingles, if these are as many as may differ and one more. These are
    further keys of every set that can link to one of ``TINY`` shingles or fewer.
    """
    keys = []
    least = -(-threshold * len(found) // 100)
    if 0 < least <= TINY:
        keys += mixed(found[: len(found) - least + 1] + ODD[0]).view(np.int64).tolist()
    for band in {level(len(found)), level(least)} if len(found) else ():
        at = (found >> np.uint64(20)) % np.uint64(SEGMENTS << band)
        used = at < SEGMENTS
        parts = np.zeros(SEGMENTS, dtype=np.uint64)
        np.bitwise_xor.at(parts, at[used].astype(int), found[used])
        held = np.flatnonzero(parts)
        keys += mixed(parts[held] + np.uint64(band * SEGMENTS) + held.astype(np.uint64)).view(np.int64).tolist()
    return keys


def parity_sketch(found: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    flipped = np.bincount((found % np.uint64(bits)).astype(int), minlength=bits) & 1
    return np.packbits(flipped.astype(np.uint8)).tobytes()


def similar(a: np.ndarray, b: np.ndarray, threshold: int = THRESHOLD) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold * (len(a) + len(b) - both)


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch, keys`` for every document; ``digest`` names the set of shingles."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "text"):
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([parity_sketch(s) for s in sets], pa.binary()), pa.array([segment_keys(s) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "sketch", "keys"])

    return id_and_text(docs).mapInArrow(described, "doc_id long, n_shingles long, digest binary, sketch binary, keys array<long>")


def may_be_similar(apart: np.ndarray, n: np.ndarray, m: np.ndarray, threshold: int) -> np.ndarray:
    """Whether sets of these sizes can reach the threshold when their sketches differ in ``apart`` bits."""
    # |A - B| + |B - A| is at most this share of |A| + |B| for similar sets.
    return (apart * (100 + threshold) <= (n + m) * (100 - threshold)) & (100 * np.minimum(n, m) >= threshold * np.maximum(n, m))


def sketch_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def first_candidates(sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``a, b``: each set with the nearest of those that come first or last in one of its segments.

    ``sets`` has one row for each distinct set, named by its first document: ``node, n_shingles, sketch, keys``.
    """
    keyed = sets.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    pairs = keyed.join(hubs, "key").select("node", F.explode(F.array("low", "high")).alias("hub")).filter("node != hub").distinct()
    sized = sets.select("node", "n_shingles", "sketch")
    both = pairs.join(sized, "node").join(sized.toDF("hub", "hub_shingles", "hub_sketch"), "hub")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = np.bitwise_count(sketch_array(batch.column("sketch")) ^ sketch_array(batch.column("hub_sketch"))).sum(axis=1, dtype=np.int64)
                near = may_be_similar(apart, batch.column("n_shingles").to_numpy(), batch.column("hub_shingles").to_numpy(), threshold)
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub"), pa.array(apart)], ["a", "b", "apart"]).filter(pa.array(near))

    near = both.select("node", "hub", "n_shingles", "hub_shingles", "sketch", "hub_sketch").mapInArrow(measured, "a long, b long, apart long")
    rank = F.row_number().over(Window.partitionBy("a").orderBy("apart", "b"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= NEAREST).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by the columns ``by``, one table for each of their values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = np.stack([batch.column(c).to_numpy() for c in by])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                if held and any(held[-1].column(c)[0] != batch.column(c)[start] for c in by):
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def dealt_segments(shared: DataFrame, block: int) -> DataFrame:
    """``shared`` (``key, node, component``) dealt into the cells ``key, part, with_part``.

    The largest group of a segment needs no comparison within itself. The sets outside it are dealt into
    parts of about ``block``; each meets every other part, and every part of the largest group. These have
    a negative ``with_part``. A large group with few others in its segment thus costs few copied rows.
    """
    sizes = shared.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("all"))
    parts = sizes.select("key", "largest", F.ceil((F.col("all") - F.col("inside")) / block).cast("int").alias("parts"), F.ceil(F.col("inside") / block).cast("int").alias("largest_parts"))
    rows = shared.join(parts, "key").withColumn("inside", F.col("component") == F.col("largest"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("inside"), F.col("largest_parts")).otherwise(F.col("parts"))).cast("int")
    cells = F.expr("""
        IF(inside,
           TRANSFORM(SEQUENCE(0, parts - 1), p -> STRUCT(p AS part, -1 - own AS with_part)),
           CONCAT(TRANSFORM(SEQUENCE(0, largest_parts - 1), q -> STRUCT(own AS part, -1 - q AS with_part)),
                  TRANSFORM(FILTER(SEQUENCE(0, parts - 1), p -> p != own), p -> STRUCT(LEAST(own, p) AS part, GREATEST(own, p) AS with_part))))""")
    return rows.withColumn("own", own).select("key", "node", "component", "inside", F.explode(cells).alias("cell")).select("key", "cell.*", "node", "component", "inside")


def remaining_candidates(sets: DataFrame, groups: DataFrame, threshold: int = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``a, b, apart``: all sets that share a segment, may be similar and lie in different groups.

    ``groups`` (``id, component``) holds the links known so far. A segment within one group has nothing to add.
    """
    grouped = sets.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    keyed = grouped.select("node", "component", F.explode("keys").alias("key"))
    open_keys = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    shared = written(keyed.join(open_keys, "key"), "segments")
    rows = dealt_segments(shared, block).join(sets.select("node", "n_shingles", "sketch"), "node")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "part", "with_part"]):
            node, group, size, inside = (table.column(c).to_numpy() for c in ("node", "component", "n_shingles", "inside"))
            sketches, outside = sketch_array(table.column("sketch")), np.flatnonzero(~inside)
            # Those outside the largest group meet each other beside its first part, or where two of their parts meet.
            meet = table.column("with_part")[0].as_py() >= -1
            step = max(1, 100_000 // len(node))
            for start in range(0, len(outside), step):
                mine = outside[start : start + step, None]
                paired = inside | (meet & (group[mine] < group))
                a, b = np.nonzero(paired & (100 * np.minimum(size[mine], size) >= threshold * np.maximum(size[mine], size)))
                a = mine[a, 0]
                apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
                near = may_be_similar(apart, size[a], size[b], threshold)
                if near.any():
                    a, b = a[near], b[near]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), apart[near])], ["a", "b", "apart"])

    by = ["key", "part", "with_part"]
    return rows.select(*by, "node", "component", "inside", "n_shingles", "sketch").repartition(*by).sortWithinPartitions(*by).mapInArrow(compared, "a long, b long, apart long").distinct()


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` whose ends lie in different groups, with these as ``group_a`` and ``group_b``."""
    both = pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
    return both.withColumn("group_a", F.coalesce("group_a", "a")).withColumn("group_b", F.coalesce("group_b", "b")).filter("group_a != group_b")


def verified(pairs: DataFrame, docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The pairs whose texts' shingles are similar enough, compared exactly; written to the shared folder."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    candidates = id_and_text(docs).join(involved, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "a_text"):
            same = [similar(shingles(a), shingles(b), threshold) for a, b in zip(batch.column("a_text").to_pylist(), batch.column("b_text").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    with scratch(candidates, "candidates") as texts:
        both = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
        return written(both.select("a", "b", "a_text", "b_text").mapInArrow(compared, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to. Documents with the same shingles are linked.
    A document without words is linked with nothing. Repeated rows each get a row; rows without an id
    get none as their component.
    """
    known = written(sketched(docs), "sketches")
    named = known.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = known.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")))
    sets = known.join(named.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node")
    links = verified(written(first_candidates(sets, threshold), "pairs"), docs, threshold)
    groups = components(links)
    near = written(remaining_candidates(sets, groups, threshold), "pairs")
    # The nearest pair of two groups mostly joins them, which leaves few other pairs to compare.
    nearest = between_groups(near, groups).groupBy("group_a", "group_b").agg(F.min_by(F.struct("a", "b"), F.struct("apart", "a", "b")).alias("pair")).select("pair.*")
    links = links.union(verified(written(nearest, "pairs"), docs, threshold))
    rest = between_groups(near, components(links)).select("a", "b").join(nearest, ["a", "b"], "left_anti")
    links = links.union(verified(written(rest, "pairs"), docs, threshold))
    joined = components(links).withColumnRenamed("id", "node")
    return members.join(joined, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
