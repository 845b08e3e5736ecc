"""Layer tables and views under lasting names, each replaced as a whole or not at all."""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to the new folder ``path`` and return the rows written.

    The row count is observed during the write itself, so the data is scanned once.
    ``partition_by`` lays the files out in one folder per value, so filters on those columns skip
    whole folders.
    """
    observation = Observation("written")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd")
    # The marker that Spark leaves at the end of a complete write tells whole tables from broken ones.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


@dataclass(frozen=True)
class LayerStore:
    """Tables and views grouped in layers (``raw``, ``seed``, ``staging``, ``marts``) under one root folder.

    The folder ``<root>/<layer>/<name>`` holds the versions of a table, one folder each. A write makes
    a new version, which counts from the moment it is complete: a write that breaks off leaves the
    former version readable, and a job that has begun to read one keeps it. A table may therefore be
    replaced by a frame that reads it. Superseded versions are kept; remove them once no job reads them.

    A table may also be kept in parts, such as months. Then a write replaces the parts that it names, and the
    new version lists the folders of all parts, old and new. So it counts as a whole, too, or not at all.

    A view is stored as its query. Each job that reads it binds it anew to the current tables. Any
    name works, including reserved words such as ``order``.
    """

    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[tuple[str, bool]]:
        """The folders of all versions, oldest first, and whether each is complete."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.path(layer, name))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = sorted(s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().startswith("version-"))
        return [(v, files.exists(hadoop.Path(folder, f"{v}/_SUCCESS"))) for v in found]

    def _next(self, layer: str, name: str, kind: str) -> str:
        last = max((int(v.split("-")[1]) for v, _ in self._versions(layer, name)), default=0)
        return f"{self.path(layer, name)}/version-{last + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"

    def current(self, layer: str, name: str) -> str | None:
        """The folder of the latest complete version, if there is one."""
        complete = [v for v, done in self._versions(layer, name) if done]
        return f"{self.path(layer, name)}/{complete[-1]}" if complete else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> int:
        """Replace the table by ``df``; returns the rows written."""
        return write_table(df, self._next(layer, name, "table"), partition_by)

    def write_all(self, frames: dict[str, DataFrame], layer: str, parallel: int = 4) -> dict[str, int]:
        """Write independent tables concurrently (one Spark job each, submitted from a small
        thread pool so small tables do not wait for each other); returns rows written by table.
        The first failure is raised after every write has finished."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
            futures = {name: pool.submit(self.write, df, layer, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}

    def write_parts(self, df: DataFrame, layer: str, name: str, part: Column, replaced: list[int] | None = None) -> None:
        """Replace the ``replaced`` parts of a table by ``df``, or all of it. Other parts keep their files.

        ``part`` gives each row's part as an integer; ``df`` may only hold rows of replaced parts.
        """
        folder = f"{self.path(layer, name)}/parts-{uuid.uuid4().hex}"
        # Rebalancing gives small parts one file, and a large one several tasks.
        df.withColumn("store_part", part).hint("rebalance", F.col("store_part")).write.option("compression", "zstd").partitionBy("store_part").parquet(folder)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)
        written = [f.getPath().getName() for f in files if f.isDirectory()]
        kept = {} if replaced is None else {k: v for k, v in self.parts(layer, name).items() if k not in set(replaced)}
        folders = kept | {int(w.split("=")[1]): f"{folder}/{w}" for w in written}
        index = self.spark.createDataFrame([(folders, df.schema.json())], "folders map<int, string>, schema string")
        write_table(index.coalesce(1), self._next(layer, name, "parts"))

    def parts(self, layer: str, name: str) -> dict[int, str]:
        """The folder of each part of a table that is kept in parts."""
        return self.spark.read.parquet(self.current(layer, name)).first()["folders"]

    def define_view(self, layer: str, name: str, query: str, reads: dict[str, str]) -> None:
        """Store ``query`` under a name without any rows. It names each table in braces, as in
        ``SELECT * FROM {raw_trans}``; ``reads`` gives the layer of each."""
        definition = self.spark.createDataFrame([(query, reads)], "query string, reads map<string, string>")
        write_table(definition.coalesce(1), self._next(layer, name, "view"))

    def read(self, layer: str, name: str, parts: list[int] | None = None) -> DataFrame:
        """The table as last written, or the view over the tables as last written. Of a table kept in parts,
        ``parts`` names those to read."""
        current = self.current(layer, name)
        if current is None:
            raise FileNotFoundError(f"{self.path(layer, name)} holds no complete table or view")
        stored = self.spark.read.parquet(current)
        if "-parts-" in current.rsplit("/", 1)[1]:
            index = stored.first()
            schema = StructType.fromJson(json.loads(index["schema"]))
            folders = [f for part, f in index["folders"].items() if parts is None or part in parts]
            return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        if "-view-" not in current.rsplit("/", 1)[1]:
            return stored
        view = stored.first()
        return self.spark.sql(view["query"], **{table: self.read(source, table) for table, source in view["reads"].items()})
