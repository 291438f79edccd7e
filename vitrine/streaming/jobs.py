"""Structured Streaming versions of the incremental jobs.

Every job reads its table as a stream of new rows, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped) and writes through
``foreachBatch`` into a ``BatchLog`` or a ``CurrentTable`` (so a replayed
micro-batch adds nothing twice). The table of current vectors is merged with
each batch. Other results that depend on rows arriving later -- a run's
early-stopping state, whether a target succeeded on any row -- are resolved
when the log is read, so late and out-of-order rows are always accounted for.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrine.operators import ingest as ing
from vitrine.operators import knn
from vitrine.operators import samples as smp
from vitrine.session import fresh_folder, ship_package
from vitrine.sources.tables import read_table, table_path
from vitrine.streaming.sinks import BatchLog, CurrentTable, latest_by_batch

PATIENCE = 5


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A catalogue table read as a stream of new rows (its file matched through a one-file glob)."""
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def run_to_end(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- downloads

LOG_SCHEMA = "category_name string, image_id string, image_url string, status string"


def stream_downloads(stream: DataFrame, answers: DataFrame, image_root: str, state_dir: str) -> DataFrame:
    """Fetch manifest rows as they arrive; returns the resolved download log."""
    spark = stream.sparkSession
    log = BatchLog(spark, f"{state_dir}/downloads", LOG_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ing.project_manifest(batch)
        ing.write_files(ing.files_to_write(rows, answers, image_root), replace=False)
        log.commit(ing.download_log(rows, answers), batch_id)

    run_to_end(stream, handle, f"{state_dir}/checkpoint")
    return ing.resolve_targets(log.read().drop("batch"))


def download_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the manifest, replaying the first recorded fetch attempt."""
    state = fresh_folder(spark, "download-stream")
    answers = ing.recorded_responses(read_table(spark, data_dir, "url_responses"), attempt=1)
    answers = answers.select("image_url", "http_code", "error", "body")
    return stream_downloads(table_stream(spark, data_dir, "image_manifest"), answers, f"{state}/images", state)


# ------------------------------------------------------------ vector store

STORE_SCHEMA = "id long, image_path string, embedding array<float>, created_at timestamp"


def stream_current_vectors(stream: DataFrame, state_dir: str, parts: int = 64) -> DataFrame:
    """Keep a table of the current (latest valid) vector per path as store rows arrive in any order."""
    latest = lambda rows: smp.latest_per_path(rows).select("id", "image_path", "embedding", "created_at")
    table = CurrentTable(stream.sparkSession, f"{state_dir}/current", STORE_SCHEMA, "image_path", latest, parts)
    run_to_end(stream, lambda batch, batch_id: table.upsert(latest(batch), batch_id), f"{state_dir}/checkpoint")
    return table.read()


def embedding_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "store-stream")
    return stream_current_vectors(table_stream(spark, data_dir, "image_embeddings"), state)


# ---------------------------------------------------------------- searches

ANSWER_SCHEMA = "query_id long, rank int, id long, distance double"


def stream_searches(stream: DataFrame, store: DataFrame, state_dir: str, k: int = 19) -> DataFrame:
    """Answer each arriving query against the static store exactly once."""
    spark = stream.sparkSession
    log = BatchLog(spark, f"{state_dir}/answers", ANSWER_SCHEMA)
    candidates = smp.valid_rows(store).select("id", "image_path", "embedding")

    def handle(batch: DataFrame, batch_id: int) -> None:
        queries = smp.valid_rows(batch).select("query_id", "embedding")
        found = knn.nearest(queries, knn.Side("query_id", "embedding"), candidates,
                            knn.Side("id", "embedding", "image_path"), k)
        log.commit(found.select(F.col("query_key").alias("query_id"), "rank",
                                F.col("neighbor_key").alias("id"), "distance"), batch_id)

    run_to_end(stream, handle, f"{state_dir}/checkpoint")
    return log.read().drop("batch")


def search_query_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "search-stream")
    store = read_table(spark, data_dir, "image_embeddings")
    return stream_searches(table_stream(spark, data_dir, "search_queries"), store, state)


# -------------------------------------------------------- training monitor

SUMMARY_SCHEMA = "run_id string, n_epochs long, best_epoch int, best_val_accuracy double, stop_epoch int"


def summarize_run(epochs: dict[int, tuple], patience: int = PATIENCE) -> tuple:
    """Early-stopping summary of one run from ``epoch -> (logged_at, val_accuracy)``."""
    best_before = None
    streak = 0
    stop = None
    best_epoch, best_val = None, None
    for epoch in sorted(epochs):
        val = epochs[epoch][1]
        improves = val is not None and (best_before is None or val > best_before)
        streak = 0 if improves else streak + 1
        if stop is None and not improves and streak == patience:
            stop = epoch
        if val is not None:
            if best_val is None or val > best_val:
                best_val, best_epoch = val, epoch
            best_before = val if best_before is None else max(best_before, val)
    return len(epochs), best_epoch, best_val, stop


def _monitor(patience: int):
    def update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        epochs = {}
        if state.exists:
            for e, logged, val in json.loads(state.get[0]):
                epochs[int(e)] = (logged, val)
        for pdf in frames:
            for e, logged, val in zip(pdf["epoch"], pdf["logged_at"], pdf["val_accuracy"]):
                stamp = pd.Timestamp(logged).value
                val = None if pd.isna(val) else float(val)
                if int(e) not in epochs or stamp >= epochs[int(e)][0]:
                    epochs[int(e)] = (stamp, val)
        state.update((json.dumps([[e, t, v] for e, (t, v) in epochs.items()]),))
        n, best_epoch, best_val, stop = summarize_run(epochs, patience)
        yield pd.DataFrame({"run_id": [key[0]], "n_epochs": [n],
                            "best_epoch": pd.array([best_epoch], dtype="Int32"),
                            "best_val_accuracy": [best_val], "stop_epoch": pd.array([stop], dtype="Int32")})
    return update


def stream_training_monitor(stream: DataFrame, state_dir: str, patience: int = PATIENCE) -> DataFrame:
    """Per-run early-stopping state, revised whenever a run logs (or re-logs) an epoch."""
    spark = stream.sparkSession
    ship_package(spark)
    log = BatchLog(spark, f"{state_dir}/summaries", SUMMARY_SCHEMA)
    summaries = stream.select("run_id", "epoch", "logged_at", "val_accuracy").groupBy("run_id").applyInPandasWithState(
        _monitor(patience), SUMMARY_SCHEMA, "epochs string", "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch, batch_id)

    run_to_end(summaries, handle, f"{state_dir}/checkpoint", mode="update")
    return latest_by_batch(log.read(), ["run_id"]).select("run_id", "n_epochs", "best_epoch", "best_val_accuracy",
                                                         "stop_epoch")


def training_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fresh_folder(spark, "monitor-stream")
    return stream_training_monitor(table_stream(spark, data_dir, "train_history"), state)
