"""Exactly-once micro-batch sinks for ``foreachBatch``.

A ``BatchLog`` keeps every batch, a ``CurrentTable`` one row per key.

In a log, each micro-batch is written to a hidden staging folder and renamed to
``<root>/batch=<id>`` in one step. Spark replays the last batch after a
restart with the same rows; a batch already committed is then skipped, so no
row is lost or written twice. Readers see only committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import files


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/batch={batch_id}"
        if files.exists(self.spark, target):
            # a replay after a restart: this batch was committed before, with the same rows
            return
        staging = f"{self.root}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("overwrite").parquet(staging)
        files.rename(self.spark, staging, target, replace=False)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.root) or not self._has_batches():
            return self.spark.createDataFrame([], self.schema + ", batch long")
        return self.spark.read.schema(self.schema + ", batch long").parquet(self.root)

    def _has_batches(self) -> bool:
        fs_root = self.root
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(fs_root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(path))


def latest_by_batch(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the newest committed batch."""
    cols = [c for c in df.columns if c not in key and c != "batch"]
    return df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r")).select(*key, "_r.*")


class CurrentTable:
    """One row per key, kept up to date by micro-batches that rewrite only what they touch.

    Rows lie in ``parts`` folders by a hash of their key. A batch writes new
    versions of the parts that its keys fall in, then commits a list of all
    parts' folders; readers follow the last complete list. ``pick`` reduces rows
    to the one that stands for each key, whatever the order of arrival.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, pick: Callable[[DataFrame], DataFrame], parts: int = 64):
        self.spark, self.root, self.schema, self.key, self.pick = spark, root.rstrip("/"), schema, key, pick
        found = self._folders()
        self.parts = found[0]["parts"] if found else parts
        self._replaced: list[str] = []
        self._own: set[str] = set()

    def _folders(self) -> list:
        done = [c for c in sorted(files.list_folders(self.spark, f"{self.root}/commits")) if files.exists(self.spark, f"{c}/_SUCCESS")]
        return self.spark.read.parquet(done[-1]).collect() if done else []

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read([row["folder"] for row in self._folders()])

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of a batch; a batch that was committed before is skipped."""
        commit = f"{self.root}/commits/{batch_id:012d}"
        if files.exists(self.spark, f"{commit}/_SUCCESS"):
            return
        place = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        version = f"{self.root}/data/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        current = {row["part"]: row["folder"] for row in self._folders()}
        touched = [row[0] for row in rows.select(place).distinct().collect()]  # at most the number of parts
        old = self._read([current[p] for p in touched if p in current])
        merged = self.pick(old.unionByName(rows.select(*old.columns))).withColumn("part", place)
        merged.repartition("part").write.partitionBy("part").parquet(version)
        written = {int(f.rpartition("=")[2]): f for f in files.list_folders(self.spark, version) if "part=" in f}
        self.spark.createDataFrame(
            [(part, folder, self.parts) for part, folder in sorted((current | written).items())], "part int, folder string, parts int"
        ).coalesce(1).write.mode("overwrite").parquet(commit)
        # what this run wrote and replaced stays for one more batch, for readers that are still at it
        for folder in self._replaced:
            files.delete_tree(self.spark, folder)
        self._replaced = [current[p] for p in written if current.get(p) in self._own]
        self._own |= set(written.values())
