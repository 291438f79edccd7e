"""The ingest command and its pieces: manifest -> fetch -> image folder -> log and statistics.

``run_ingest`` is the whole job. It saves the manifest columns
(``images_src``), files each 200 body at ``<root>/<category>/<id>.jpg``,
saves the download log (``downloads``), derives ``download_stats`` and
``category_stats`` from the *saved* log (never re-fetching), and exports the
category counts to ``<root>/df_categories.csv``.

The ``(spark, data_dir)`` jobs replay a recorded fetch log
(``url_responses``) as the transport, so a run is repeatable without a
network; ``run_ingest`` accepts a live transport instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.paths import has_image_extension, strip_root, target_path
from vitrine.operators import ingest as ing
from vitrine.session import fresh_folder
from vitrine.sources import files
from vitrine.sources.tables import TableStore, read_table

logger = logging.getLogger(__name__)

# Where the catalogue's image folder lives, as named in file listings.
CATALOG_IMAGE_ROOT = "file:/mnt/catalog/images"
CSV_NAME = "df_categories.csv"


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """The source manifest: a CSV (optionally ``.zst`` compressed) with a header.

    Every column is read as a string, so ids such as ``007`` keep their zeros.
    Quoted values may hold line breaks and doubled quotes; an empty value is null.
    """
    rows = ing.project_manifest(spark.read.csv(
        path, header=True, inferSchema=False, multiLine=True, escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])


def load_manifest(spark: SparkSession, path: str, tables: TableStore) -> DataFrame:
    """Replace table ``images_src`` with the rows of a manifest CSV and log their number."""
    loaded = tables.save(read_manifest_csv(spark, path), "images_src")
    logger.info("%d manifest rows loaded from %s", loaded.count(), path)
    return loaded


def export_category_csv(spark: SparkSession, stats: DataFrame, root: str, name: str = CSV_NAME) -> str:
    """Write ``stats`` as exactly one CSV file ``<root>/<name>`` with a header, replacing any earlier one."""
    staging = f"{root.rstrip('/')}/_{name}.staging"
    (stats.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    parts = [p for p in files.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    target = f"{root.rstrip('/')}/{name}"
    if parts:
        files.rename(spark, parts[0], target, replace=True)
    else:
        files.write_text(spark, target, ",".join(stats.columns) + "\n")
    files.delete_tree(spark, staging)
    return target


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema("category_name string, count long").csv(path))


def run_ingest(spark: SparkSession, manifest: DataFrame, answers: DataFrame | None, image_root: str,
               tables: TableStore, make_transport=None) -> DataFrame:
    """The whole ingest job; returns the saved download log.

    With ``make_transport`` the job fetches live: images already filed are
    left out, every other URL is requested once and its answer saved, and the
    saved bodies are filed. Otherwise ``answers`` is a recorded response table
    (``recorded_responses``). Rows whose category or id cannot name a file are
    kept in the table ``quarantine``.
    """
    src = tables.save(ing.project_manifest(manifest), "images_src")
    tables.save(src.where(ing.invalid_target()), "quarantine")
    filed, missing = None, src
    if make_transport is not None:
        filed = tables.save(ing.filed_targets(src, image_root), "filed")
        missing = src.where(~ing.invalid_target()).join(filed, ["category_name", "image_id"], "left_anti")
        answers = tables.save(ing.fetch_urls(missing, make_transport), "responses")
    answers = answers.select("image_url", "http_code", "error", "body")
    ing.write_files(ing.files_to_write(missing, answers, image_root))
    log = tables.save(ing.download_log(src, answers, filed), "downloads")
    tables.save(ing.download_stats(log), "download_stats")
    stats = tables.save(ing.category_stats(log), "category_stats")
    export_category_csv(spark, stats, image_root)
    return log


def run_resume(spark: SparkSession, manifest: DataFrame, answers: DataFrame, listing: DataFrame,
               listing_root: str, image_root: str, tables: TableStore) -> DataFrame:
    """Restart after a stop: targets already in ``listing`` count as success without a
    fetch; other rows use ``answers``; new bodies never replace existing files."""
    src = ing.project_manifest(manifest)
    existing = (
        src.withColumn("_target", target_path(listing_root, F.col("category_name"), F.col("image_id")))
        .join(listing.select(F.col("path").alias("_target")), "_target", "left_semi")
        .select("category_name", "image_id")
    )
    missing = src.join(existing.distinct(), ["category_name", "image_id"], "left_anti")
    answers = answers.select("image_url", "http_code", "error", "body")
    ing.write_files(ing.files_to_write(missing, answers, image_root), replace=False)
    log = tables.save(ing.download_log(src, answers, existing), "downloads")
    tables.save(ing.download_stats(log), "download_stats")
    tables.save(ing.category_stats(log), "category_stats")
    return log


def _replay_log(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """The saved log of a replayed first run without its files, for statistics."""
    run_dir = fresh_folder(spark, "ingest-log")
    answers = ing.recorded_responses(read_table(spark, data_dir, "url_responses").withColumn("body", F.lit(None)), 1)
    log = ing.download_log(read_table(spark, data_dir, "image_manifest"), answers)
    return run_dir, TableStore(spark, root=f"{run_dir}/tables").save(log, "downloads")


def dataset_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ingest run replaying the first fetch attempt; returns the download log."""
    run_dir = fresh_folder(spark, "ingest")
    answers = ing.recorded_responses(read_table(spark, data_dir, "url_responses"), attempt=1)
    return run_ingest(spark, read_table(spark, data_dir, "image_manifest"), answers, f"{run_dir}/images",
                      TableStore(spark, root=f"{run_dir}/tables"))


def download_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per status, read from the saved log of a fresh run."""
    return ing.download_stats(_replay_log(spark, data_dir)[1])


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful downloads per category, read from the saved log."""
    return ing.category_stats(_replay_log(spark, data_dir)[1])


def category_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported ``df_categories.csv`` read back."""
    run_dir, log = _replay_log(spark, data_dir)
    return read_category_csv(spark, export_category_csv(spark, ing.category_stats(log), f"{run_dir}/images"))


def download_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restarted ingest over the folder an earlier run left (``image_files``)."""
    run_dir = fresh_folder(spark, "resume")
    tables = TableStore(spark, root=f"{run_dir}/tables")
    manifest = read_table(spark, data_dir, "image_manifest")
    answers = ing.recorded_responses(read_table(spark, data_dir, "url_responses"), attempt=None)
    listing = read_table(spark, data_dir, "image_files").select("path")
    return run_resume(spark, manifest, answers, listing, CATALOG_IMAGE_ROOT, f"{run_dir}/images", tables)


def quarantine_manifest(manifest: DataFrame, tables: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write failing manifest rows to ``manifest_quarantine``; return (quarantined, rows to fetch)."""
    bad = tables.save(ing.validate_manifest(manifest), "manifest_quarantine")
    rows = ing.project_manifest(manifest)
    cond = [rows[c].eqNullSafe(bad[c]) for c in ing.MANIFEST_COLUMNS]
    return bad, rows.join(bad.select(*ing.MANIFEST_COLUMNS).distinct(), cond, "left_anti")


def checked_ingest(spark: SparkSession, manifest: DataFrame, answers: DataFrame | None, image_root: str,
                   tables: TableStore, make_transport=None) -> tuple[DataFrame, DataFrame]:
    """Put failing manifest rows aside and ingest the others; returns the failing rows and the download log."""
    bad, good = quarantine_manifest(manifest, tables)
    return bad, run_ingest(spark, good, answers, image_root, tables, make_transport)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows that cannot be fetched or filed, with the reason; only the others are fetched (by replaying the first attempt)."""
    run_dir = fresh_folder(spark, "checked-ingest")
    answers = ing.recorded_responses(read_table(spark, data_dir, "url_responses"), attempt=1)
    return checked_ingest(spark, read_table(spark, data_dir, "image_manifest"), answers, f"{run_dir}/images",
                          TableStore(spark, root=f"{run_dir}/tables"))[0]


def image_url_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each image host answered over all recorded attempts, to plan the next fetch."""
    return ing.url_health(read_table(spark, data_dir, "url_responses"))


def relative_paths(listing: DataFrame, root: str) -> DataFrame:
    return listing.select("path", strip_root(F.col("path"), root).alias("image_path"))


def relative_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys (path relative to the image root) of every listed file."""
    return relative_paths(read_table(spark, data_dir, "image_files"), CATALOG_IMAGE_ROOT)


def corpus_files(listing: DataFrame, root: str) -> DataFrame:
    """The listed files that are images in a class folder under ``root``, with their ``image_path``."""
    return listing.withColumn("image_path", strip_root(F.col("path"), root)).where(
        F.col("image_path").contains("/") & has_image_extension("image_path"))


def scan_image_folder(listing: DataFrame, root: str) -> DataFrame:
    """Image files in a class folder under ``root``: ``image_path, category_name, length, content``.

    ``listing`` has the columns of Spark's ``binaryFile`` source (``path``,
    ``length``, ``content``); files directly in the root and other extensions
    are left out.
    """
    return (
        corpus_files(listing, root)
        .select("image_path", F.substring_index("image_path", "/", 1).alias("category_name"), "length", "content")
    )


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """List an image folder on disk with the ``binaryFile`` source, recursively."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return scan_image_folder(listing, root)


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus from the catalogue's image-folder listing."""
    return scan_image_folder(read_table(spark, data_dir, "image_files"), CATALOG_IMAGE_ROOT)


# ----------------------------------------------------- results stated in SQL

IMAGE_URL_HEALTH_SQL = r"""
WITH hosts AS (
  SELECT *, lower(regexp_replace(regexp_replace(regexp_extract(image_url, '^.*?://([^/?#]*)', 1, 's'), '^.*@', '', 's'), ':[0-9]+$', '')) AS host
  FROM url_responses),
outcomes AS (
  SELECT *, CASE WHEN http_code = 200 THEN 'answered' WHEN http_code IS NULL AND error ILIKE '%timed out%' THEN 'timed_out'
            ELSE 'failed' END AS outcome FROM hosts)
SELECT host, count(DISTINCT image_url) AS urls, count(*) AS attempts, count(*) FILTER (outcome = 'answered') AS answered,
       count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'timed_out') AS timed_out,
       count(DISTINCT image_url) - count(DISTINCT image_url) FILTER (outcome = 'answered') AS to_fetch
FROM outcomes GROUP BY host
"""

_UNSAFE_SQL = ("(category_name IS NULL OR category_name = '' OR category_name = '..' OR contains(category_name, '/') "
               "OR image_id IS NULL OR image_id = '' OR image_id = '..' OR contains(image_id, '/'))")

DATASET_ETL_SQL = f"""
WITH a AS (SELECT image_url, any_value(http_code) AS http_code, any_value(error) AS error
           FROM url_responses WHERE attempt = 1 GROUP BY image_url),
m AS (SELECT CAST(category_name AS VARCHAR) AS category_name, CAST(image_id AS VARCHAR) AS image_id,
             CAST(image_url AS VARCHAR) AS image_url FROM image_manifest),
o AS (SELECT m.*, CASE WHEN {_UNSAFE_SQL} THEN 'failed_invalid_path'
                       WHEN m.image_url IS NULL OR a.image_url IS NULL THEN 'failed_no_response'
                       WHEN a.http_code = 200 THEN 'success'
                       WHEN a.http_code IS NOT NULL THEN 'error_' || CAST(a.http_code AS VARCHAR)
                       ELSE 'failed_' || coalesce(a.error, '') END AS own
      FROM m LEFT JOIN a ON m.image_url = a.image_url),
w AS (SELECT DISTINCT category_name, image_id FROM o WHERE own = 'success')
SELECT o.category_name, o.image_id, o.image_url,
       CASE WHEN own = 'failed_invalid_path' THEN own WHEN w.image_id IS NOT NULL THEN 'success' ELSE own END AS status
FROM o LEFT JOIN w ON o.category_name = w.category_name AND o.image_id = w.image_id
"""

DOWNLOAD_STATS_SQL = f"SELECT status, count(image_id) AS count FROM ({DATASET_ETL_SQL}) GROUP BY status"

CATEGORY_STATS_SQL = (f"SELECT category_name, count(image_id) AS count FROM ({DATASET_ETL_SQL}) "
                      "WHERE status = 'success' GROUP BY category_name")

MANIFEST_VALIDATION_SQL = """
WITH m AS (SELECT CAST(category_name AS VARCHAR) AS category_name, CAST(image_id AS VARCHAR) AS image_id,
                  CAST(image_url AS VARCHAR) AS image_url FROM image_manifest),
u AS (SELECT category_name, image_id, count(DISTINCT image_url) AS urls FROM m
      WHERE image_url IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT m.category_name, m.image_id, m.image_url,
    CASE WHEN m.category_name IS NULL OR m.category_name = '' THEN 'null_category'
         WHEN m.category_name = '..' OR contains(m.category_name, '/') THEN 'unsafe_category'
         WHEN m.image_id IS NULL OR m.image_id = '' THEN 'null_id'
         WHEN m.image_id = '..' OR contains(m.image_id, '/') THEN 'unsafe_id'
         WHEN m.image_url IS NULL OR m.image_url = '' THEN 'null_url'
         WHEN coalesce(u.urls, 0) > 1 THEN 'duplicate_target' END AS reason
  FROM m LEFT JOIN u ON m.category_name IS NOT DISTINCT FROM u.category_name
                    AND m.image_id IS NOT DISTINCT FROM u.image_id) WHERE reason IS NOT NULL
"""

RELATIVE_PATH_SQL = """
SELECT path, CASE WHEN starts_with(path, 'file:/mnt/catalog/images/')
                  THEN substr(path, length('file:/mnt/catalog/images/') + 1) END AS image_path
FROM image_files
"""

DOWNLOAD_RESUME_SQL = f"""
WITH a AS (SELECT image_url, http_code, error FROM (
             SELECT *, row_number() OVER (PARTITION BY image_url ORDER BY attempt DESC, fetched_at DESC) AS rn
             FROM url_responses) WHERE rn = 1),
m AS (SELECT CAST(category_name AS VARCHAR) AS category_name, CAST(image_id AS VARCHAR) AS image_id,
             CAST(image_url AS VARCHAR) AS image_url FROM image_manifest),
o AS (SELECT m.*, CASE WHEN {_UNSAFE_SQL} THEN 'failed_invalid_path'
                       WHEN f.path IS NOT NULL THEN 'success'
                       WHEN m.image_url IS NULL OR a.image_url IS NULL THEN 'failed_no_response'
                       WHEN a.http_code = 200 THEN 'success'
                       WHEN a.http_code IS NOT NULL THEN 'error_' || CAST(a.http_code AS VARCHAR)
                       ELSE 'failed_' || coalesce(a.error, '') END AS own
      FROM m LEFT JOIN a ON m.image_url = a.image_url
      LEFT JOIN (SELECT DISTINCT path FROM image_files) f
        ON f.path = 'file:/mnt/catalog/images/' || m.category_name || '/' || m.image_id || '.jpg'),
w AS (SELECT DISTINCT category_name, image_id FROM o WHERE own = 'success')
SELECT o.category_name, o.image_id, o.image_url,
       CASE WHEN own = 'failed_invalid_path' THEN own WHEN w.image_id IS NOT NULL THEN 'success' ELSE own END AS status
FROM o LEFT JOIN w ON o.category_name = w.category_name AND o.image_id = w.image_id
"""

IMAGE_FOLDER_SCAN_SQL = """
SELECT * FROM (
  SELECT substr(path, length('file:/mnt/catalog/images/') + 1) AS image_path,
         split_part(substr(path, length('file:/mnt/catalog/images/') + 1), '/', 1) AS category_name, length, content
  FROM image_files WHERE starts_with(path, 'file:/mnt/catalog/images/'))
WHERE contains(image_path, '/')
  AND regexp_matches(lower(image_path), '\\.(jpg|jpeg|png|ppm|bmp|pgm|tif|tiff|webp)$')
"""
