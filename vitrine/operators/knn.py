"""Nearest-neighbour and radius search over vector tables.

Three physical strategies, chosen by the sizes of the two sides:

* **Broadcast scan** -- a query set of bounded size (checked against
  ``MAX_BROADCAST_BYTES``) is shipped to every task once; each Arrow batch of
  candidates is one matrix product, and only the best few candidates per
  query leave the task. No candidate row is shuffled.
* **Broadcast candidates** -- many queries against few candidates, as when
  a few new vectors are offered to a whole store: the candidates travel, every
  query is answered where it lies, and no query row is shuffled.
* **File scan** -- beyond these bounds the candidates lie in Parquet files of the
  shared folder, and every task reads them, block by block, past the queries it
  holds. No vector is copied per query or shuffled, and a task's memory depends
  on neither side. An *approximate* search reads files laid out by cell
  (``operators.ann``), and of those only the cells nearest to its queries.

Per-task results are merged with a per-query ``row_number() <= k`` window, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle. Distances are exact Euclidean
distances in double: matrix products in single precision only shortlist, and
every reported distance is recomputed from the coordinates. Ties order by the smaller
candidate key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.vectors import l2_distance
from vitrine.session import fresh_folder, ship_package
from vitrine.sources import files
from vitrine.sources.arrays import BLOCK_BYTES, SharedMatrix

# Largest query set, in bytes of float64 coordinates, shipped whole to every task.
MAX_BROADCAST_BYTES = 64 << 20
# Candidates and queries that a task compares at once.
BLOCK_ROWS = 1024
CHUNK_QUERIES = 10_000
# Pairs whose exact distances are computed at once.
PAIR_ROWS = 8192
# Candidates an approximate search reads per query, per neighbour asked for.
APPROX_BUDGET_PER_K = 24
# Directions in which a radius search compares vectors first, and the share of pairs up to which those left are measured one by one.
MAIN_AXES = 192
_FEW_PAIRS = 1 / 128
# Bound on the rounding error of squared distances from single-precision products, relative to the squared norms.
_SHORTLIST_SLACK = 2e-4


@dataclass(frozen=True)
class Side:
    """Column names of one side of a search: key, vector and optional path."""
    key: str
    vector: str
    path: str | None = None


RESULT_SCHEMA = T.StructType([
    T.StructField("query_key", T.LongType()),
    T.StructField("neighbor_key", T.LongType()),
    T.StructField("neighbor_path", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])


_RESULT_ARROW = pa.schema([("query_key", pa.int64()), ("neighbor_key", pa.int64()),
                           ("neighbor_path", pa.string()), ("distance", pa.float64())])


# ------------------------------------------------------------------ kernels

def arrow_matrix(column) -> np.ndarray:
    """Matrix, in the stored precision, from an Arrow list column whose rows all have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros((0, 0))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, len(flat) // n)


def _distances(qm, cm, qi, ci) -> np.ndarray:
    """Distances in double of the pairs ``(qi, ci)``, a bounded number at a time."""
    out = np.empty(len(qi))
    for at in range(0, len(qi), PAIR_ROWS):
        diff = qm[qi[at:at + PAIR_ROWS]].astype(np.float64) - cm[ci[at:at + PAIR_ROWS]]
        out[at:at + PAIR_ROWS] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


class _Centred:
    """Queries ready for many comparisons.

    Distances do not depend on the origin, but rounding errors grow with the
    distance from it, so all vectors are taken relative to the queries' mean.
    After ``find_axes``, vectors can also be compared by fewer numbers: see ``shortened``.
    """

    axes = None

    def __init__(self, matrix: np.ndarray):
        self.origin = matrix.mean(0, dtype=np.float64) if len(matrix) else np.zeros(matrix.shape[1])
        self.single = np.empty(matrix.shape, dtype=np.float32)
        self.squares = np.empty(len(matrix))
        for at in range(0, len(matrix), BLOCK_ROWS):
            part = matrix[at:at + BLOCK_ROWS] - self.origin
            self.squares[at:at + BLOCK_ROWS] = np.einsum("ij,ij->i", part, part)
            with np.errstate(over="ignore"):  # such queries are compared in double
                self.single[at:at + BLOCK_ROWS] = part

    def find_axes(self, matrix: np.ndarray, main_axes: int = MAIN_AXES) -> None:
        """Find the directions in which the queries vary most, unless their vectors are short anyway."""
        if len(matrix) and 2 * main_axes < matrix.shape[1] and self.squares.max() < 1e30:
            self.axes = np.linalg.eigh((self.single.T @ self.single).astype(np.float64))[1][:, -main_axes:]
            self.short = np.concatenate([self.shortened(matrix[at:at + BLOCK_ROWS] - self.origin, self.squares[at:at + BLOCK_ROWS])
                                         for at in range(0, len(matrix), BLOCK_ROWS)])

    def shortened(self, part: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Centred vectors by the directions in which the queries vary most, and the length of what is left.

        Lengths stay the same and distances never grow, so pairs that are too far apart here are too far apart in full.
        """
        main = part @ self.axes
        rest = np.sqrt(np.maximum(squares - np.einsum("ij,ij->i", main, main), 0.0))
        return np.column_stack([main, rest]).astype(np.float32)


def _best_pairs(qm, cm, k, same, radius=None, limit=None, centred: _Centred | None = None, rows=None):
    """Shortlist pairs by expanded squared distance, then recompute them exactly.

    Compares all queries ``qm``, or those in ``rows``, with the candidates ``cm``.
    Returns (query_index, candidate_index, distance) arrays: for ``radius``
    every pair closer than it, else each query's k nearest plus near ties.
    ``limit`` holds per query a distance beyond which no candidate matters.
    ``same`` lists (query_indexes, candidate_indexes) that do not pair.
    """
    centred = centred or _Centred(qm)
    q2 = centred.squares if rows is None else centred.squares[rows]
    if len(q2) == 0 or cm.shape[0] == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0)
    c = cm - centred.origin
    c2 = np.einsum("ij,ij->i", c, c)
    if rows is not None:
        qm = qm[rows]
    if q2.max() + c2.max() < 1e30:
        kind, q = np.float32, centred.single if rows is None else centred.single[rows]
    else:
        kind, q = np.float64, qm - centred.origin

    def compared(q, c):
        """Squared distances without the query's own norm."""
        far = q @ (-2.0 * c).astype(kind).T
        far += c2.astype(kind)
        for queries, columns in same or ():
            far[np.ix_(queries, columns)] = np.inf
        return far

    slack = _SHORTLIST_SLACK * (q2 + c2.max()) + 1e-30
    if radius is not None:
        limit = np.full(len(q2), float(radius))
    elif limit is None:
        limit = np.full(len(q2), np.inf)
    bound = limit ** 2 - q2 + slack
    near = None
    if radius is not None and centred.axes is not None and kind is np.float32:
        short = centred.short if rows is None else centred.short[rows]
        near = np.flatnonzero(compared(short, centred.shortened(c, c2)) <= bound.astype(kind)[:, None])
    if near is None or len(near) > _FEW_PAIRS * len(q2) * len(c2):
        far = compared(q, c)
        free = np.flatnonzero(np.isinf(limit))
        if len(free):
            kk = min(k, cm.shape[0])
            bound[free] = np.partition(far[free], kk - 1, axis=1)[:, kk - 1] + 2 * slack[free]
        near = np.flatnonzero(far <= np.minimum(bound, np.finfo(kind).max).astype(kind)[:, None])
    qi, ci = np.divmod(near, cm.shape[0])
    dist = _distances(qm, cm, qi, ci)
    ok = dist < radius if radius is not None else dist <= limit[qi]
    return qi[ok], ci[ok], dist[ok]


class _Asked:
    """Some queries and what was found for them so far: the ``k`` nearest, or every candidate within ``radius``."""

    def __init__(self, keys, matrix, paths, k: int, radius):
        self.keys, self.matrix, self.k, self.radius = keys, matrix, k, radius
        self.centred = _Centred(matrix)
        if radius is not None:
            self.centred.find_axes(matrix)
        self.codes, self.code_of = None, {}
        if paths is not None:
            self.codes = np.array([-1 if p is None else self.code_of.setdefault(p, len(self.code_of)) for p in paths], dtype=np.int64)
        if radius is None:
            self.distance = np.full((len(keys), k), np.inf)
            self.ids = np.full((len(keys), k), np.iinfo(np.int64).max)
            self.paths = np.full((len(keys), k), None, dtype=object)

    def _same(self, codes, paths) -> list:
        """The rows of ``codes`` and of ``paths`` that share a path."""
        theirs = np.array([self.code_of.get(p, -1) if p is not None else -1 for p in paths], dtype=np.int64)
        shared = np.intersect1d(codes, theirs)
        return [(np.flatnonzero(codes == x), np.flatnonzero(theirs == x)) for x in shared if x >= 0]

    def offer(self, ids, matrix, paths, rows=None):
        """Compare candidates with all queries, or those in ``rows``; yields the pairs of a radius search."""
        rows = np.arange(len(self.keys)) if rows is None else rows
        whole = len(rows) == len(self.keys)
        same = None if self.codes is None else self._same(self.codes if whole else self.codes[rows], paths)
        limit = None if self.radius is not None else self.distance[rows, -1]
        qi, ci, dist = _best_pairs(self.matrix, matrix, self.k, same, self.radius, limit, self.centred, None if whole else rows)
        if self.radius is not None:
            yield _found(self.keys[rows[qi]], ids[ci], paths[ci], dist)
        elif len(qi):
            self._keep(rows[qi], dist, ids[ci], paths[ci])

    def _keep(self, rows, dist, ids, paths) -> None:
        """Merge found pairs into their queries' ``k`` best (distance, then key)."""
        touched, new = np.unique(rows, return_inverse=True)
        row = np.r_[np.repeat(np.arange(len(touched)), self.k), new]
        dist = np.r_[self.distance[touched].ravel(), dist]
        ids = np.r_[self.ids[touched].ravel(), ids]
        paths = np.r_[self.paths[touched].ravel(), paths]
        order = np.lexsort((ids, dist, row))
        counts = np.bincount(row)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        best = order[rank < self.k].reshape(len(touched), self.k)
        self.distance[touched], self.ids[touched], self.paths[touched] = dist[best], ids[best], paths[best]

    def answers(self):
        """The ``k`` nearest of all candidates offered."""
        if self.radius is None:
            row, place = np.nonzero(np.isfinite(self.distance))
            yield _found(self.keys[row], self.ids[row, place], self.paths[row, place], self.distance[row, place])


def _found(keys, ids, paths, dist) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(paths, pa.string()), pa.array(dist, pa.float64())],
        schema=_RESULT_ARROW)


def _rows(batch, side: Side):
    """Keys, matrix and paths of an Arrow batch or table."""
    keys = batch.column(side.key).to_numpy().astype(np.int64)
    paths = np.array(batch.column(side.path).to_pylist(), dtype=object) if side.path else np.full(len(keys), None, dtype=object)
    return keys, arrow_matrix(batch.column(side.vector)), paths


def _pieces(batches, size: int):
    return (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size))


def _blocks(rows: tuple, size: int):
    return (tuple(part[at:at + size] for part in rows) for at in range(0, len(rows[0]), size))


# --------------------------------------------------------- broadcast scan

def _collect_queries(queries: DataFrame, q: Side, max_bytes: int):
    """Ship a bounded query set to the driver once; ``None`` when it is too large."""
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(q.vector)).alias("d")).first()
    if size["n"] * (size["d"] or 0) * 8 > max_bytes:
        return None
    cols = [q.key, q.vector] + ([q.path] if q.path else [])
    return _rows(queries.select(*cols).toArrow(), q)


def _scan_kernel(bc, c: Side, k: int, radius, exclude: bool):
    """The shipped queries' neighbours among a task's candidates; one emission per task for the ``k`` nearest."""
    def run(batches):
        asked = [_Asked(keys, matrix, paths if exclude else None, k, radius) for keys, matrix, paths in _blocks(bc.value, CHUNK_QUERIES)]
        for piece in _pieces(batches, BLOCK_ROWS):
            rows = _rows(piece, c)
            for part in asked:
                yield from part.offer(*rows)
        for part in asked:
            yield from part.answers()
    return run


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table that arrives in fewer partitions than the cluster has cores.

    Large inputs already come in many splits and pass through unchanged; a
    small table held in one file would otherwise run its heavy per-row work
    in a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def _answer_kernel(bc, q: Side, k: int, radius, exclude: bool):
    """Each query row's neighbours among the shipped candidates, a bounded slice of queries at a time."""
    def run(batches):
        for piece in _pieces(batches, CHUNK_QUERIES):
            keys, matrix, paths = _rows(piece, q)
            asked = _Asked(keys, matrix, paths if exclude else None, k, radius)
            for block in _blocks(bc.value, BLOCK_ROWS):
                yield from asked.offer(*block)
            yield from asked.answers()
    return run


def _scan_queries(candidates_local, queries: DataFrame, q: Side, k: int, radius, exclude: bool) -> DataFrame:
    bc = queries.sparkSession.sparkContext.broadcast(candidates_local)
    cols = [q.key, q.vector] + ([q.path] if q.path else [])
    return spread(queries.select(*cols)).mapInArrow(_answer_kernel(bc, q, k, radius, exclude), RESULT_SCHEMA)


def _broadcast_scan(queries_local, candidates: DataFrame, c: Side, k: int, radius, exclude: bool) -> DataFrame:
    spark = candidates.sparkSession
    bc = spark.sparkContext.broadcast(queries_local)
    cols = [c.key, c.vector] + ([c.path] if c.path else [])
    return spread(candidates.select(*cols)).mapInArrow(_scan_kernel(bc, c, k, radius, exclude), RESULT_SCHEMA)


# -------------------------------------------------------------- file scan

def _distances_to_cells(qm: np.ndarray, shared: SharedMatrix, lengths: np.ndarray):
    """Each query's distances to all centroids, for a bounded slice of queries at a time."""
    step = max(1, BLOCK_BYTES // (8 * len(lengths)))
    for part in (qm[start:start + step].astype(np.float64) for start in range(0, len(qm), step)):
        d2 = (part * part).sum(1)[:, None] + lengths[None, :] - 2.0 * shared.products(part)
        yield from np.sqrt(np.maximum(d2, 0.0))


def _probes(shared: SharedMatrix, counts: np.ndarray, nprobe: int | None, budget: int):
    """A function from queries to the rows that read each cell: ``{cell: rows}``."""
    def run(qm: np.ndarray) -> dict[int, np.ndarray]:
        lengths = np.concatenate([(block * block).sum(1) for _, block in shared.blocks()])
        near = []
        for row in _distances_to_cells(qm, shared, lengths):
            order = np.argsort(row, kind="stable")
            enough = nprobe or max(int(np.searchsorted(np.cumsum(counts[order]), budget)) + 1, math.ceil(math.sqrt(len(order))))
            near.append(order[:enough])
        cells, rows = np.concatenate(near), np.repeat(np.arange(len(near)), [len(n) for n in near])
        order = np.argsort(cells, kind="stable")
        held, first = np.unique(cells[order], return_index=True)
        return dict(zip(held.tolist(), np.split(rows[order], first[1:])))
    return run


def _cell_kernel(bc, c: Side, k: int, exclude: bool):
    """The shipped queries' nearest among a task's candidates, each compared with the queries that read its cell."""
    def run(batches):
        asked = [(_Asked(keys, matrix, paths if exclude else None, k, None), readers) for (keys, matrix, paths), readers in bc.value]
        for piece in _pieces(batches, BLOCK_ROWS):
            (ids, matrix, paths), cells = _rows(piece, c), piece.column("cell").to_numpy()
            for cell in np.unique(cells).tolist():
                held = cells == cell
                for part, readers in asked:
                    if cell in readers:
                        yield from part.offer(ids[held], matrix[held], paths[held], readers[cell])
        for part, _ in asked:
            yield from part.answers()
    return run


def _scan_cells(queries_local, cells: DataFrame, c: Side, k: int, exclude: bool, centroids: np.ndarray,
                nprobe: int | None, budget: int) -> DataFrame:
    """Approximate neighbours of a shipped query set; cells that no query reads are left out of the scan."""
    spark = cells.sparkSession
    counts = np.zeros(len(centroids))
    for row in cells.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    probes = _probes(SharedMatrix(spark, centroids), counts, nprobe, budget)
    asked = [(block, probes(block[1])) for block in _blocks(queries_local, CHUNK_QUERIES)]
    probed = sorted({cell for _, readers in asked for cell in readers})
    if len(probed) < len(centroids):
        cells = cells.where(F.col("cell").isin(probed))
    cols = [c.key, c.vector] + ([c.path] if c.path else []) + ["cell"]
    return spread(cells.select(*cols)).mapInArrow(_cell_kernel(spark.sparkContext.broadcast(asked), c, k, exclude), RESULT_SCHEMA)


def _file_kernel(bc_files, q: Side, c: Side, k: int, radius, exclude: bool, block_rows: int, chunk_queries: int, probes=None,
                 above: bool = False):
    """Each query row's neighbours among candidates in files (``{cell: paths}``), read past a slice of queries at a time.

    ``above`` leaves out blocks in which no candidate has a larger key than some query.
    """
    columns = [name for name in (c.key, c.vector, c.path) if name]

    def run(batches):
        for piece in _pieces(batches, chunk_queries):
            keys, matrix, paths = _rows(piece, q)
            asked = _Asked(keys, matrix, paths if exclude else None, k, radius)
            readers = probes(matrix) if probes else {None: None}
            for cell, rows in readers.items():
                for path in bc_files.value.get(cell, ()):
                    system, name = files.file_system(path)
                    with system.open_input_file(name) as source:
                        for block in pq.ParquetFile(source).iter_batches(block_rows, columns=columns):
                            if above and pc.max(block.column(c.key)).as_py() <= keys.min():
                                continue
                            yield from asked.offer(*_rows(block, c), rows)
            yield from asked.answers()
    return run


def _indexed_join(queries: DataFrame, q: Side, candidates: DataFrame, c: Side, k: int, radius, exclude: bool,
                  block_rows: int, chunk_queries: int, centroids: np.ndarray | None = None, nprobe: int | None = None,
                  budget: int = 0, saved: str | None = None, above: bool = False) -> DataFrame:
    """Neighbours among candidates that tasks read from files: all of them, or with ``centroids`` the nearest cells.

    ``saved`` names the folder where the candidates already lie by cell.
    """
    spark = candidates.sparkSession
    folder, probes = saved or fresh_folder(spark, "candidates"), None
    if centroids is not None and "cell" not in candidates.columns:
        from vitrine.operators import ann
        candidates = ann.assign_cells(candidates, centroids, c.vector)
    if not saved:
        columns = [name for name in (c.key, c.vector, c.path, "cell" if centroids is not None else None) if name]
        writer = candidates.select(*columns)
        writer = writer.write if centroids is None else writer.hint("rebalance", "cell").write.partitionBy("cell")
        writer.option("parquet.block.size", 16 << 20).parquet(folder)
    held: dict = {}
    for path in sorted(files.file_sizes(spark, folder)):
        cell = None if centroids is None else int(path.rpartition("/cell=")[2].partition("/")[0])
        held.setdefault(cell, []).append(path)
    if centroids is not None:
        counts = np.zeros(len(centroids))
        for row in spark.read.parquet(folder).groupBy("cell").count().collect():
            counts[row["cell"]] = row["count"]
        probes = _probes(SharedMatrix(spark, centroids), counts, nprobe, budget)
    if queries is candidates and q == c and not saved and centroids is None:
        queries = spark.read.parquet(folder)  # a table searched in itself is made once
    cols = [q.key, q.vector] + ([q.path] if q.path else [])
    kernel = _file_kernel(spark.sparkContext.broadcast(held), q, c, k, radius, exclude, block_rows, chunk_queries, probes, above)
    return spread(queries.select(*cols)).mapInArrow(kernel, RESULT_SCHEMA)


# ------------------------------------------------------------ public API

def top_k(raw: DataFrame, k: int) -> DataFrame:
    """Keep each query's ``k`` nearest: rank 1 first, ties to the smaller key."""
    w = Window.partitionBy("query_key").orderBy(F.col("distance"), F.col("neighbor_key"))
    return raw.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def nearest(queries: DataFrame, q: Side, candidates: DataFrame, c: Side, k: int = 19, exclude_same_path: bool = False,
            centroids: np.ndarray | None = None, mode: str = "exact", nprobe: int | None = None,
            candidate_budget: int | None = None,
            max_broadcast_bytes: int = MAX_BROADCAST_BYTES, block_rows: int = BLOCK_ROWS,
            chunk_queries: int = CHUNK_QUERIES, saved: str | None = None) -> DataFrame:
    """The ``k`` candidates nearest each query, as ``query_key, rank, neighbor_key, neighbor_path, distance``.

    ``exclude_same_path`` drops every candidate whose path equals the
    query's. ``mode='approximate'`` always reads candidates by cell: per query,
    the ``nprobe`` nearest cells of ``centroids`` or, by default, the nearest
    cells until they hold ``candidate_budget`` rows (``APPROX_BUDGET_PER_K * k``)
    and at least the square root of the cell count, so a few large cells cannot
    exhaust the budget alone. Few queries are
    broadcast to a scan of those cells; many read them from files, in the folder
    ``saved`` if the candidates lie there by cell. ``'exact'`` broadcasts the queries if they fit,
    else the candidates if those fit, else every task reads all candidates from
    files.
    """
    ship_package(candidates.sparkSession)
    if mode not in ("exact", "approximate"):
        raise ValueError("mode must be 'exact' or 'approximate'")
    if mode == "exact":
        local = _collect_queries(queries, q, max_broadcast_bytes)
        if local is not None:
            return top_k(_broadcast_scan(local, candidates, c, k, None, exclude_same_path), k)
        local = None if queries is candidates else _collect_queries(candidates, c, max_broadcast_bytes)
        if local is not None:
            return top_k(_scan_queries(local, queries, q, k, None, exclude_same_path), k)
        return top_k(_indexed_join(queries, q, candidates, c, k, None, exclude_same_path, block_rows, chunk_queries), k)
    if centroids is None:
        from vitrine.operators import ann
        centroids = ann.fit_centroids(candidates, c.vector)
    local = _collect_queries(queries, q, max_broadcast_bytes) if "cell" in candidates.columns else None
    if local is not None:
        return top_k(_scan_cells(local, candidates, c, k, exclude_same_path, centroids, nprobe,
                                 candidate_budget or APPROX_BUDGET_PER_K * k), k)
    return top_k(_indexed_join(queries, q, candidates, c, k, None, exclude_same_path, block_rows, chunk_queries, centroids,
                               nprobe, candidate_budget or APPROX_BUDGET_PER_K * k, saved), k)


def within_radius(queries: DataFrame, q: Side, candidates: DataFrame, c: Side, radius: float,
                  exclude_same_path: bool = False, max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                  block_rows: int = BLOCK_ROWS, chunk_queries: int = CHUNK_QUERIES, above: bool = False) -> DataFrame:
    """Every (query, candidate) pair closer than ``radius``: ``query_key, neighbor_key, neighbor_path, distance``.

    ``above`` keeps only candidates with a larger key than the query's, so a
    table searched in itself gives each pair once, for about half the work if
    it is stored by key.
    """
    ship_package(candidates.sparkSession)
    local = _collect_queries(queries, q, max_broadcast_bytes)
    few = None if local is not None or queries is candidates else _collect_queries(candidates, c, max_broadcast_bytes)
    if local is not None:
        found = _broadcast_scan(local, candidates, c, 0, radius, exclude_same_path)
    elif few is not None:
        found = _scan_queries(few, queries, q, 0, radius, exclude_same_path)
    else:
        found = _indexed_join(queries, q, candidates, c, 0, radius, exclude_same_path, block_rows, chunk_queries, above=above)
    return found.where("query_key < neighbor_key") if above else found


def nearest_to_one(candidates: DataFrame, c: Side, query_vector, k: int = 19, exclude_path: str | None = None) -> DataFrame:
    """Single-query search as a built-in plan: distance expression + ``orderBy().limit()``
    (a per-task top-k, ``TakeOrderedAndProject``)."""
    qv = F.array(*[F.lit(float(x)) for x in query_vector])
    df = candidates
    if exclude_path is not None and c.path:
        df = df.where(F.col(c.path) != F.lit(exclude_path))
    return (df.withColumn("distance", l2_distance(F.col(c.vector), qv))
            .orderBy(F.col("distance"), F.col(c.key)).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("distance"), F.col(c.key))).cast("int")))
