"""Written intermediate tables: they cut lineage and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import fresh_folder, ship_package

#: Most bits of a key filter; it is broadcast as half a million numbers of 64 bits.
FILTER_BITS = 1 << 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared workspace and read it from there."""
    spark = df.sparkSession
    ship_package(spark)
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(without, maybe)``: rows of ``df`` whose ``key`` is surely not in ``keys``, and the others.

    ``key`` and the one column of ``keys`` are longs, and none is null. A join with
    ``keys`` then has to shuffle the second part alone. The filter between them
    has a fixed size at most: beyond it, more rows than needed are in the second
    part, and none too few.
    """
    bits = min(FILTER_BITS, max(64, 1 << (32 * keys.count()).bit_length()))
    at = lambda value: F.pmod(F.xxhash64(value, F.lit(5)), F.lit(bits))
    word, mask = free_name(df, "word"), free_name(df, "mask")
    held = at(F.col(keys.columns[0]))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(held, F.lit(64)).cast("int"))
    known = keys.groupBy(F.shiftright(held, 6).alias(word)).agg(F.bit_or(bit).alias(mask))
    place = free_name(df, "place")
    marked = df.withColumn(place, at(key)).withColumn(word, F.shiftright(place, 6)).join(F.broadcast(known), word, "left")
    hit = F.coalesce(F.getbit(mask, F.pmod(place, F.lit(64)).cast("int")), F.lit(0)) == 1
    return marked.where(~hit).select(df.columns), marked.where(hit).select(df.columns)
