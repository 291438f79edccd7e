"""Cell index over vectors: centroids, nearest-centroid cells and a cell-partitioned layout.

Centroids are fitted with MLlib's distributed k-means (repeated
nearest-centroid assignment and mean update); very many are fitted in two
levels, so that no task fits or holds them all. Each vector's cell is its
nearest centroid by Euclidean distance, ties to the smaller cell; appended
vectors are assigned with the saved centroids, so re-assigning gives the same
cells. The stored layout is partitioned by ``cell`` so that a search reads
only the cells it probes.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import ship_package
from vitrine.sources import files
from vitrine.sources.arrays import BLOCK_BYTES, SharedMatrix

# Most centroids fitted at once; more are fitted in two levels.
FLAT_CELLS = 4096
# Vectors per centroid from which k-means fits; a larger table gives a random sample of that size.
FIT_PER_CELL = 64
# Vectors per centroid from which the second level is fitted, and the centroids one of its tasks fits at most.
SAMPLE_PER_CELL = 32
GROUP_CELLS = 512
# Vectors compared with a block of centroids at once.
ASSIGN_ROWS = 1024


def default_cells(n_rows: int) -> int:
    """Rounded square root of the row count, at least 1."""
    return max(1, int(round(math.sqrt(max(n_rows, 1)))))


def _single(centers) -> np.ndarray:
    """Centroids rounded to single precision, so that a table of floats holds exactly those that cells were assigned by."""
    return np.stack(centers).astype(np.float32).astype(np.float64)


def fit_centroids(vectors: DataFrame, vector_col: str = "embedding", n_cells: int | None = None,
                  seed: int = 42, max_iter: int = 10, flat_cells: int = FLAT_CELLS) -> np.ndarray:
    """Fit ``n_cells`` centroids (default: rounded sqrt of the row count) with MLlib k-means.

    It fits on at most about ``FIT_PER_CELL`` vectors per centroid, drawn at random
    from a larger table. Above ``flat_cells``, k-means fits about the square root of that number, and
    each of those parts is divided further in tasks of its own.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n_rows = vectors.count()
    if n_cells is None:
        n_cells = default_cells(n_rows)
    if n_cells > flat_cells:
        return _fit_two_levels(vectors, vector_col, n_cells, seed, max_iter)
    if n_rows > FIT_PER_CELL * n_cells:
        vectors = vectors.where(F.rand(seed) < FIT_PER_CELL * n_cells / n_rows)
    feats = vectors.select(array_to_vector(F.col(vector_col)).alias("features"))
    model = KMeans(k=n_cells, seed=seed, maxIter=max_iter, featuresCol="features").fit(feats)
    return _single([np.asarray(c) for c in model.clusterCenters()])


def shares(sizes: np.ndarray, total: int) -> np.ndarray:
    """``total`` divided in proportion to ``sizes``: whole numbers, at least 1 each."""
    exact = sizes / sizes.sum() * (total - len(sizes))
    whole = np.floor(exact).astype(int)
    whole[np.argsort(whole - exact, kind="stable")[: total - len(sizes) - whole.sum()]] += 1
    return whole + 1


def _group_kernel(vector_col: str, seed: int, rounds: int):
    """``wanted`` centroids of one group of sampled vectors, by repeated assignment and mean update."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in rows[vector_col]])
        wanted = int(rows["wanted"].iloc[0])
        centers = x[np.random.default_rng(seed).choice(len(x), wanted, replace=len(x) < wanted)]
        for _ in range(rounds):
            own = ((centers * centers).sum(1)[None, :] - 2.0 * (x @ centers.T)).argmin(1)
            for c in np.unique(own):
                centers[c] = x[own == c].mean(0)
        return pd.DataFrame({"part": int(rows["part"].iloc[0]), "team": int(rows["team"].iloc[0]), "centroid": list(centers)})
    return run


def _fit_two_levels(vectors: DataFrame, vector_col: str, n_cells: int, seed: int, max_iter: int) -> np.ndarray:
    """Centroids fitted part by part, each part getting its share by its rows.

    A part that is due more than ``GROUP_CELLS`` centroids is dealt at random to
    several teams, so a third of all vectors in one part still makes small tasks.
    A team without any sampled vector keeps its part's centroid in place of its own.
    """
    roots = fit_centroids(vectors, vector_col, default_cells(n_cells), seed, max_iter)
    parts = assign_cells(vectors.select(vector_col), roots, vector_col).select(vector_col, F.col("cell").alias("part"))
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    held = sorted(sizes)
    due = dict(zip(held, shares(np.array([sizes[p] for p in held], dtype=float), n_cells)))
    teams = {p: -(-int(due[p]) // GROUP_CELLS) for p in held}
    plan = vectors.sparkSession.createDataFrame(
        [(p, teams[p], int(due[p]), min(1.0, SAMPLE_PER_CELL * int(due[p]) / sizes[p])) for p in held],
        "part int, teams int, due int, rate double")
    sample = (
        parts.join(F.broadcast(plan), "part").where(F.rand(seed) < F.col("rate"))
        .withColumn("team", F.floor(F.rand(seed + 1) * F.col("teams")).cast("int"))
        .withColumn("wanted", F.expr("due div teams + if(team < due % teams, 1, 0)")))
    fitted = sample.groupBy("part", "team").applyInPandas(
        _group_kernel(vector_col, seed, max_iter), "part int, team int, centroid array<double>").toPandas()
    found = {key: list(rows["centroid"]) for key, rows in fitted.groupby(["part", "team"])}
    centers = []
    for p in held:
        for team in range(teams[p]):
            wanted = int(due[p]) // teams[p] + (team < int(due[p]) % teams[p])
            centers += found.get((p, team), [roots[p]] * wanted)
    return _single(centers)


def _assign_kernel(shared: SharedMatrix):
    def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(x))
        best, cell = np.full(len(x), np.inf), np.zeros(len(x), dtype=np.int64)
        for start, cent in shared.blocks():
            d2 = (x * x).sum(1)[:, None] + (cent * cent).sum(1)[None, :] - 2.0 * (x @ cent.T)
            # exact distances for the two best cells settle near-ties
            top2 = np.sort(np.argsort(d2, axis=1, kind="stable")[:, :2], axis=1)
            exact = np.sqrt(((x[:, None, :] - cent[top2]) ** 2).sum(2))
            pick = exact.argmin(1)
            nearer = exact[rows, pick] < best
            best = np.where(nearer, exact[rows, pick], best)
            cell = np.where(nearer, start + top2[rows, pick], cell)
        return cell, best

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vecs in batches:
            found = [nearest(np.stack([np.asarray(v, dtype=np.float64) for v in vecs.iloc[i:i + ASSIGN_ROWS]]))
                     for i in range(0, len(vecs), ASSIGN_ROWS)]
            cell, distance = (np.concatenate(part) for part in zip(*found)) if found else ([], [])
            yield pd.DataFrame({"cell": pd.Series(cell, dtype="int32"), "cell_distance": pd.Series(distance, dtype="float64")})
    return run


def assign_cells(df: DataFrame, centroids: np.ndarray, vector_col: str = "embedding",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``cell`` (nearest centroid, ties to the smaller cell) and ``cell_distance``.

    Tasks hold ``block_bytes`` of centroids at a time, however many there are.
    """
    spark = df.sparkSession
    ship_package(spark)
    schema = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("cell_distance", T.DoubleType())])
    udf = F.pandas_udf(_assign_kernel(SharedMatrix(spark, centroids, block_bytes)), schema)
    return df.withColumn("_assign", udf(F.col(vector_col))).select("*", "_assign.*").drop("_assign")


def centroid_table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(np.asarray(centroids))]
    return spark.createDataFrame(rows, "cell int, centroid array<double>")


def load_centroids(centroid_df: DataFrame) -> np.ndarray:
    """Centroid matrix from a saved ``(cell, centroid)`` table (C rows)."""
    rows = sorted(centroid_df.select("cell", "centroid").collect(), key=lambda r: r["cell"])
    return np.stack([np.asarray(r["centroid"], dtype=np.float64) for r in rows])


def recall_by_cells(neighbours: DataFrame, cells: DataFrame, centroids: np.ndarray,
                    goal: float = 0.9) -> DataFrame:
    """Recall and share of rows read for 1, 2, 4, ... cells per search, up to all.

    ``neighbours`` holds the exact ``query_id, neighbor_id``. A search finds a
    true neighbour if and only if it reads its cell, so the place of that cell in
    the query's order of cells gives the recall for every number of cells at once.
    ``chosen`` marks the smallest number that reaches ``goal``.
    """
    ship_package(cells.sparkSession)
    n_cells = len(centroids)
    probes = [1 << i for i in range(n_cells.bit_length()) if 1 << i < n_cells] + [n_cells]
    sizes = np.zeros(n_cells)
    for row in cells.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]

    @F.pandas_udf("recall array<double>, share array<double>")
    def measure(vectors: pd.Series, found: pd.Series) -> pd.DataFrame:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
        far = (x * x).sum(1)[:, None] + (centroids * centroids).sum(1)[None, :] - 2.0 * (x @ centroids.T)
        order = np.argsort(far, axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        read = np.cumsum(sizes[order], axis=1) / sizes.sum()
        recall = [[float((place[i, near] < p).mean()) for p in probes] for i, near in enumerate(found)]
        return pd.DataFrame({"recall": recall, "share": list(read[:, np.array(probes) - 1])})

    near = neighbours.join(cells.select(F.col("id").alias("neighbor_id"), "cell"), "neighbor_id").groupBy(
        F.col("query_id").alias("id")).agg(F.collect_list("cell").alias("found"))
    measured = cells.select("id", "embedding").join(near, "id").select(measure("embedding", "found").alias("m"))
    per_probe = measured.select(F.posexplode(F.arrays_zip("m.recall", "m.share")).alias("i", "m")).groupBy("i").agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg("m.recall").alias("recall"), F.avg("m.share").alias("read_share"))
    nprobe = F.get(F.array(*[F.lit(p) for p in probes]), F.col("i"))
    enough = F.min(F.when(F.col("recall") >= goal, F.col("nprobe"))).over(Window.partitionBy())
    return per_probe.withColumn("nprobe", nprobe).select(
        "nprobe", "n_queries", "recall", "read_share", (F.col("nprobe") == enough).alias("chosen"))


def build_index(vectors: DataFrame, location: str, vector_col: str = "embedding", n_cells: int | None = None,
                seed: int = 42) -> tuple[np.ndarray, DataFrame]:
    """Fit centroids, save them to ``<location>/centroids`` and the vectors laid out by
    cell to ``<location>/cells``; return the centroids and the written cell table."""
    spark = vectors.sparkSession
    centroids = fit_centroids(vectors, vector_col, n_cells, seed)
    centroid_table(spark, centroids).write.mode("overwrite").parquet(f"{location}/centroids")
    assigned = assign_cells(vectors, centroids, vector_col)
    # rebalance by cell: adaptive execution splits a hot cell over several writers
    assigned.hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(f"{location}/cells")
    return centroids, spark.read.parquet(f"{location}/cells")


def load_index(spark: SparkSession, location: str) -> tuple[np.ndarray, DataFrame]:
    """Centroids and cell table of a saved index."""
    return load_centroids(spark.read.parquet(f"{location}/centroids")), spark.read.parquet(f"{location}/cells")


def append_to_index(vectors: DataFrame, location: str, vector_col: str = "embedding") -> DataFrame:
    """Assign the vectors whose ``id`` the index lacks with its saved centroids and append them.

    Rows already in the index keep their cell; appending twice adds nothing.
    """
    centroids, cells = load_index(vectors.sparkSession, location)
    vectors = vectors.join(cells.select("id"), "id", "left_anti").select(*vectors.columns)
    assigned = assign_cells(vectors, centroids, vector_col)
    assigned.hint("rebalance", "cell").write.mode("append").partitionBy("cell").parquet(f"{location}/cells")
    return assigned


# Distinct vectors of an overfull cell from which its parts are fitted.
SPLIT_SAMPLE = 4096


def _parts_kernel(limit: int, vector_col: str, seed: int = 42):
    """The centroids of the parts of one overfull cell; one centroid if all its vectors are equal."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.asarray(v, dtype=np.float64) for v in rows[vector_col]])
        draw = np.random.default_rng(seed)
        wanted = min(len(x), max(2, math.ceil(2 * int(rows["n"].iloc[0]) / limit)))
        centers = x[draw.choice(len(x), wanted, replace=False)]
        for _ in range(12):
            own = ((x * x).sum(1)[:, None] + (centers * centers).sum(1)[None, :] - 2.0 * (x @ centers.T)).argmin(1)
            centers = np.stack([x[own == c].mean(0) for c in np.unique(own)])
        if len(centers) == 1 and len(x) > 1:  # one point and the one farthest from it always differ
            centers = np.stack([x[0], x[((x - x[0]) ** 2).sum(1).argmax()]])
        return pd.DataFrame({"cell": int(rows["cell"].iloc[0]), "part": range(len(centers)), "centroid": list(_single(list(centers)))})
    return run


def split_cells(spark: SparkSession, location: str, target: str, limit: int | None = None,
                vector_col: str = "embedding") -> tuple[np.ndarray, DataFrame]:
    """Copy the index at ``location`` to ``target`` with no cell above ``limit`` rows; returns its centroids and cells.

    Overfull cells get several centroids in place of one, fitted on a sample of
    their distinct vectors, until none is left; only a cell of equal vectors may
    stay above the limit (twice the rounded square root of the row count, by
    default). Rows of other cells are compared with the new centroids alone.
    Searches read the old index until ``target`` is complete. A balanced index is
    copied as it is.
    """
    ship_package(spark)
    centroids, rows = load_index(spark, location)
    columns = rows.columns
    limit = limit or 2 * default_cells(rows.count())
    solid: set[int] = set()
    step = 0
    while True:
        sizes = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().where(F.col("count") > limit).collect() if r["cell"] not in solid}
        if not sizes:
            break
        full = F.col("cell").isin(list(sizes))
        some = Window.partitionBy("cell").orderBy(F.xxhash64(vector_col))
        n = F.element_at(F.create_map(*[F.lit(int(x)) for pair in sizes.items() for x in pair]), F.col("cell").cast("int"))
        sample = (
            rows.where(full).select(F.col("cell").cast("int").alias("cell"), vector_col).distinct()
            .withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= SPLIT_SAMPLE).drop("rank").withColumn("n", n))
        parts = sample.groupBy("cell").applyInPandas(_parts_kernel(limit, vector_col), "cell int, part int, centroid array<double>").collect()
        several = {p["cell"] for p in parts if p["part"] > 0}
        solid |= set(sizes) - several
        changed = []
        for part in sorted((p for p in parts if p["cell"] in several), key=lambda p: (p["cell"], p["part"])):
            if part["part"]:
                centroids = np.vstack([centroids, part["centroid"]])
                changed.append(len(centroids) - 1)
            else:
                centroids[part["cell"]] = part["centroid"]
                changed.append(part["cell"])
        if not changed:
            break
        split = F.col("cell").isin(list(several))
        again = assign_cells(rows.where(split).drop("cell", "cell_distance"), centroids, vector_col).select(*columns)
        near = assign_cells(rows.where(~split).withColumnsRenamed({"cell": "own", "cell_distance": "away"}), centroids[changed], vector_col)
        offered = F.get(F.array(*[F.lit(c) for c in changed]), F.col("cell"))
        nearer = (F.col("cell_distance") < F.col("away")) | ((F.col("cell_distance") == F.col("away")) & (offered < F.col("own")))
        kept = near.withColumns({"cell": F.when(nearer, offered).otherwise(F.col("own")).cast("int"),
                                 "cell_distance": F.least("cell_distance", "away")}).select(*columns)
        again.unionByName(kept).write.parquet(f"{target}/_step-{step}")
        rows = spark.read.parquet(f"{target}/_step-{step}")
        step += 1
    centroid_table(spark, centroids).write.parquet(f"{target}/centroids")
    rows.hint("rebalance", "cell").write.partitionBy("cell").parquet(f"{target}/cells")
    for done in range(step):
        files.delete_tree(spark, f"{target}/_step-{done}")
    return load_index(spark, target)


def cell_sizes(centroids: np.ndarray, cells: DataFrame) -> DataFrame:
    """``cell, centroid, n_rows`` of an index, empty cells included."""
    held = cells.groupBy(F.col("cell").cast("int").alias("cell")).agg(F.count("*").alias("n_rows"))
    return centroid_table(cells.sparkSession, centroids).join(held, "cell", "left").select(
        "cell", F.col("centroid").cast("array<float>").alias("centroid"), F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"))
