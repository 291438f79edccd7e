"""Mixing text sources to target shares of words, without sorting documents.

Every document has a place in its source, drawn from a hash of its id. Words
are summed by source and hash bucket; the bucket in which a source's budget
runs out is summed once more by finer buckets. What comes before the resulting
threshold is taken, a filter that needs neither a sort nor a shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import free_name, stored

#: Hash buckets of a source in either of the two histograms.
BUCKETS = 1024
WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST = 2.0


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(id_col: str, source_col: str) -> Column:
    """A document's place in its source: a whole number below ``BUCKETS`` squared."""
    return F.pmod(F.xxhash64(F.lit("mix"), id_col, source_col), F.lit(BUCKETS * BUCKETS))


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``source, source_size, target``: shares of ``total`` times all words.

    Sources in code point order, null last, have the weights in turn. A target
    ends at ``most`` times its source; what is left over goes to the others by
    weight. Sources full at the lowest level come first in the window, so one
    pass finds the level at which the rest share.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    full = Window.orderBy("fills", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills", F.col("cap") / F.col("weight"))
        .withColumn("full", F.sum("cap").over(full.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("sharing", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(total)) - F.col("full")) / F.col("sharing"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def mixing_plan(sized: DataFrame, weights: Sequence[int] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Per source its size, target, whole copies of each document and the threshold for one copy more.

    ``sized``: ``source``, ``size`` (words) and ``place``, read twice.
    """
    counts = stored(
        sized.groupBy("source", F.floor(F.col("place") / BUCKETS).alias("bucket")).agg(F.sum("size").alias("mass")), "source-buckets")
    sizes = counts.groupBy("source").agg(F.sum("mass").alias("source_size"))
    wanted = targets(sizes, weights, total, most).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
    wanted = stored(wanted.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))), "source-targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    def boundary(masses: DataFrame, budget: DataFrame, name: str) -> DataFrame:
        """The bucket of each source in which the budget runs out, and what is left for it."""
        before = F.sum("mass").over(Window.partitionBy("source").orderBy("bucket")) - F.col("mass")
        masses = masses.withColumn("before", before)
        return (
            masses.join(budget.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and rest < before + mass")
            .select("source", F.col("bucket").alias(name), (F.col("rest") - F.col("before")).alias("rest"), "mass"))

    coarse = stored(boundary(counts, wanted.select("source", "rest"), "coarse").drop("mass"), "source-boundary")
    inside = sized.join(coarse.select(F.col("source").alias("of"), "coarse"),
                        F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("place") / BUCKETS) == F.col("coarse")))
    masses = inside.groupBy("source", (F.col("place") % BUCKETS).alias("bucket")).agg(F.sum("size").alias("mass"))
    fine = boundary(masses, coarse.select("source", "rest"), "fine")
    # the last bucket is taken when that comes nearer to the target
    fine = fine.select("source", (F.col("fine") + F.when(F.col("rest") * 2 >= F.col("mass"), 1).otherwise(0)).alias("fine"))
    ends = coarse.join(fine, same(coarse, fine)).select(coarse["source"].alias("of"), (F.col("coarse") * BUCKETS + F.col("fine")).alias("threshold"))
    return stored(
        wanted.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mixing-plan")


def copies_taken(place_col: str = "place") -> Column:
    """How many times the mix holds a document, from its place and its source's plan."""
    return (F.col("copies") + F.when(F.col(place_col) < F.col("threshold"), 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                    place(id_col, source_col).alias("place")), "sized")


def mix_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: Sequence[int] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Per document ``doc_id, size, source_size, target, taken``: the words the mix takes from it.

    A null text has size 0. Null sources are one source, last in order. Equal
    ids in a source share one place and are taken together; the same rows give
    the same mix on every run. Other columns are not read.
    """
    sized = _sized(docs, id_col, text_col, source_col)
    plan = mixing_plan(sized, weights, total, most).withColumnRenamed("source", "of")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[int] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each as often as the mix takes it."""
    plan = mixing_plan(_sized(docs, id_col, text_col, source_col), weights, total, most)
    names = {c: free_name(docs, f"mix_{c}") for c in ("source", "copies", "threshold")}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    times = F.col(names["copies"]) + F.when(place(id_col, source_col) < F.col(names["threshold"]), 1).otherwise(0)
    rows = docs.join(plan, F.col(source_col).eqNullSafe(F.col(names["source"])))
    extra = free_name(docs, "mix_copy")
    return rows.withColumn(extra, F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(*docs.columns)
