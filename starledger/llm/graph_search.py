"""Nearest neighbours by cosine with navigable small-world graphs, one for each shard of the vectors.

A shard's graph is kept as flat arrays: the vectors, and for each layer a table of neighbour numbers.
Queries go to every shard in blocks, and the shards' best results are merged. Equal vectors share one
node, so that many copies of a vector can't fill a neighbourhood.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.llm.tables import read_table

QUERY_EVERY = 50


class SmallWorld:
    """A layered proximity graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = 16, breadth: int = 64, seed: int = 11):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        n = len(vectors)
        heights = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(degree)).astype(int), 8)
        self.widths = [2 * degree] + [degree] * int(heights.max(initial=0))
        self.layers = [np.full((n, width), -1, dtype=np.int32) for width in self.widths]
        self.entry, self.top = 0, int(heights[0]) if n else 0
        for node in range(1, n):
            self._insert(node, int(heights[node]), breadth)

    def _near(self, layer: int, query: np.ndarray, starts: list[int], breadth: int) -> list[tuple[float, int]]:
        """The nearest nodes that a best-first walk finds, nearest first."""
        links, seen = self.layers[layer], set(starts)
        open_nodes = [(-float(self.vectors[s] @ query), s) for s in starts]
        found = [(-d, s) for d, s in open_nodes]
        heapq.heapify(open_nodes)
        heapq.heapify(found)
        while open_nodes:
            distance, node = heapq.heappop(open_nodes)
            if len(found) >= breadth and -distance < found[0][0]:
                break
            fresh = [x for x in links[node].tolist() if x >= 0 and x not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for likeness, x in zip((self.vectors[fresh] @ query).tolist(), fresh, strict=True):
                if len(found) < breadth:
                    heapq.heappush(found, (likeness, x))
                elif likeness > found[0][0]:
                    heapq.heapreplace(found, (likeness, x))
                else:
                    continue
                heapq.heappush(open_nodes, (-likeness, x))
        return sorted(found, reverse=True)

    def _spread(self, near: list[tuple[float, int]], width: int) -> list[int]:
        """Neighbours in different directions: each nearer to the node than to those taken before."""
        nodes = [x for _, x in near]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        taken: list[int] = []
        for i, (likeness, _) in enumerate(near):
            if len(taken) == width:
                break
            if not taken or between[i, taken].max() < likeness:
                taken.append(i)
        rest = [i for i in range(len(near)) if i not in taken]
        return [nodes[i] for i in (taken + rest)[:width]]

    def _insert(self, node: int, height: int, breadth: int) -> None:
        query, starts = self.vectors[node], [self.entry]
        for layer in range(self.top, height, -1):
            starts = [self._near(layer, query, starts, 1)[0][1]]
        for layer in range(min(height, self.top), -1, -1):
            near = self._near(layer, query, starts, breadth)
            starts = [x for _, x in near]
            links, width = self.layers[layer], self.widths[layer]
            chosen = self._spread(near, width // 2)
            links[node, : len(chosen)] = chosen
            for other in chosen:
                row = links[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                else:
                    around = [*row.tolist(), node]
                    likeness = (self.vectors[around] @ self.vectors[other]).tolist()
                    kept = self._spread(sorted(zip(likeness, around, strict=True), reverse=True), width)
                    row[:] = kept + [-1] * (width - len(kept))
        if height > self.top:
            self.entry, self.top = node, height

    def search(self, query: np.ndarray, breadth: int) -> list[int]:
        if not len(self.vectors):
            return []
        starts = [self.entry]
        for layer in range(self.top, 0, -1):
            starts = [self._near(layer, query, starts, 1)[0][1]]
        return [x for _, x in self._near(0, query, starts, breadth)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 10_000, breadth: int = 128, block: int = 2_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, ties to the smaller id.

    Both tables have ``vec_id, embedding``. The score is the cosine in double precision. Vectors that
    are null, zero, of another length than most, or hold a null or non-finite component take no part.
    A query's own id is no result. Of copies of one vector the ``k + 1`` smallest ids can be results.
    """
    sound = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity')) and exists(embedding, x -> x != 0)"
    vectors, queries = (t.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).filter(sound).distinct() for t in (vectors, queries))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("copy", first).filter(F.col("copy") <= k + 1)
    nodes = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))  # k + 1 ids at most
    shards = max(1, -(-vectors.count() // shard_rows))
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))

    def built(key: tuple, table: pa.Table) -> pa.Table:
        found = pa.chunked_array(table["embedding"]).combine_chunks()
        rows = [np.array(x, dtype=np.float64) for x in found.to_pylist()]
        width = np.bincount([len(x) for x in rows]).argmax()
        kept = [i for i, x in enumerate(rows) if len(x) == width]
        exact = np.array([rows[i] for i in kept])
        graph = SmallWorld(exact / np.linalg.norm(exact, axis=1, keepdims=True))
        ids = [table["ids"][i].as_py() for i in kept]
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int64()), "entry": pa.array([graph.entry], pa.int32()), "top": pa.array([graph.top], pa.int32()),
            "ids": pa.array([ids], pa.list_(pa.list_(pa.int64()))), "vectors": pa.array([exact.astype("<f4").tobytes()], pa.binary()),
            "links": pa.array([[layer.astype("<i4").tobytes() for layer in graph.layers]], pa.list_(pa.binary())),
        })

    graphs = placed.groupBy("shard").applyInArrow(built, "shard long, entry int, top int, ids array<array<long>>, vectors binary, links array<binary>")
    blocks = max(1, -(-queries.count() // block))
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))  # about `block` rows
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = row["ids"].as_py()
                exact = np.frombuffer(row["vectors"].as_py(), "<f4").reshape(len(ids), -1).astype(np.float64)
                exact_size = np.linalg.norm(exact, axis=1)
                graph = SmallWorld(np.zeros((0, 1)))
                graph.vectors = (exact / exact_size[:, None]).astype(np.float32)
                graph.layers = [np.frombuffer(x, "<i4").reshape(len(ids), -1) for x in row["links"].as_py()]
                graph.entry, graph.top = row["entry"].as_py(), row["top"].as_py()
                found = []
                for asking in row["queries"].as_py():
                    vector = np.array(asking["embedding"], dtype=np.float64)
                    if len(vector) != exact.shape[1]:
                        continue
                    size = np.linalg.norm(vector)
                    near = graph.search((vector / size).astype(np.float32), breadth)
                    scores = (exact[near] @ vector) / (exact_size[near] * size)
                    best = sorted((-score, x) for score, node in zip(scores.tolist(), near, strict=True) for x in ids[node] if x != asking["vec_id"])[:k]
                    found += [(asking["vec_id"], x, -score) for score, x in best]
                columns = [list(c) for c in zip(*found, strict=True)] or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    # Spark's size estimate of `asked` leaves out its repetition for every shard, so that without the hint it would be broadcast.
    found = asked.hint("merge").join(graphs, "shard").mapInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched in the whole table."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
