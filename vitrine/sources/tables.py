"""Reading and writing catalogue tables.

A catalogue folder holds one Parquet dataset per table, named
``<table>.parquet``. Written tables are Parquet folders under a caller-chosen
root (or catalog tables when a database is named), so every job can cut its
lineage by writing a table and reading it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import files

# The catalogue tables a job can read.
CATALOGUE_TABLES = (
    "image_manifest",
    "url_responses",
    "image_files",
    "image_embeddings",
    "search_queries",
    "train_history",
    "model_logits",
    "class_dictionary",
    "photo_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One catalogue table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class TableStore:
    """Named tables kept as Parquet folders under ``root``, or in a catalog database.

    ``save`` replaces the table in one write and ``load`` reads it back, so a
    downstream step reads what was committed rather than re-running the plan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        if root is None and database is None:
            raise ValueError("TableStore needs a root folder or a database name")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.database = database

    def location(self, name: str) -> str:
        if self.database:
            return f"{self.database}.{name}"
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.database:
            writer.saveAsTable(self.location(name))
        else:
            writer.parquet(self.location(name))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        if self.database:
            return self.spark.table(self.location(name))
        return self.spark.read.parquet(self.location(name))

    def exists(self, name: str) -> bool:
        if self.database:
            return self.spark.catalog.tableExists(self.location(name))
        return files.exists(self.spark, self.location(name))

    def _versions(self, name: str) -> list[str]:
        """Folders of the complete versions of ``name``, oldest first."""
        return [v for v in sorted(files.list_folders(self.spark, f"{self.root}/{name}"))
                if files.exists(self.spark, f"{v}/_SUCCESS")]

    def load_latest(self, name: str) -> DataFrame | None:
        """The last complete version written by ``save_next``, or ``None``."""
        versions = self._versions(name)
        return self.spark.read.parquet(versions[-1]) if versions else None

    def save_next(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the next version of ``name``; ``df`` may read the version before it.

        Readers see the old version until the new one is complete, also when the write fails.
        """
        self._check_root()
        number = len(files.list_folders(self.spark, f"{self.root}/{name}"))
        df.write.parquet(f"{self.root}/{name}/v{number:08d}")
        return self.load_latest(name)

    def _check_root(self) -> None:
        if not self.root:
            raise ValueError("versions are kept under a root folder, not in a database")
