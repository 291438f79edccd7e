"""Dense positions (0, 1, 2, ...) in a global order, without a single-partition window.

Rows are range-partitioned on the order columns and sorted within each
partition; each task numbers its rows, and a small table of per-partition
counts (partitions x groups rows) turns local numbers into global ones. A
dominant group is spread over many range partitions, so no task ever sorts a
whole group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import checkpoint_root, ship_package

_PID = "_pos_pid"
_LOCAL = "_pos_local"


def _number_rows(batches):
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    seen = 0
    for batch in batches:
        n = batch.num_rows
        pids = pa.array([pid] * n, type=pa.int32())
        local = pa.array(range(seen, seen + n), type=pa.int64())
        seen += n
        yield pa.RecordBatch.from_arrays(
            list(batch.columns) + [pids, local],
            names=list(batch.schema.names) + [_PID, _LOCAL],
        )


def dense_positions(df: DataFrame, order_cols: list, group_cols: list | None = None,
                    out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based rank of each row by ``order_cols`` within ``group_cols``.

    ``order_cols`` must start with the group columns and must order rows
    uniquely (add a key as the last column), so the result is deterministic.
    """
    spark = df.sparkSession
    ship_package(spark)
    group_cols = list(group_cols or [])
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols)
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LOCAL, T.LongType(), False),
    ])
    # materialise once in the shared checkpoint folder: range bounds come from a
    # sample, so a recomputation (say, after a lost executor) could number rows
    # differently from the counts below
    checkpoint_root(spark)
    numbered = ranged.mapInArrow(_number_rows, schema).checkpoint(eager=True)
    keys = [_PID] + group_cols
    runs = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    small = runs.select(*[F.col(k).alias("_r_" + k) for k in keys], "_offset", "_first")
    cond = [numbered[k].eqNullSafe(small["_r_" + k]) for k in keys]
    out_df = (
        numbered.join(small, cond, "inner")
        .withColumn(out, (F.col("_offset") + F.col(_LOCAL) - F.col("_first")).cast("long"))
        .drop("_offset", "_first", _PID, _LOCAL, *["_r_" + k for k in keys])
    )
    return out_df
