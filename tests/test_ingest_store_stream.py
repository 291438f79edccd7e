"""Ingest with a stub transport, store appends, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from vitrine.plans.ingest import export_category_csv, read_category_csv, run_ingest
from vitrine.sources.tables import TableStore
from vitrine.streaming import jobs as streams


def stub_transport():
    """Answers by key: key % 20 == 0 -> 404, 1 -> 500, 2 -> raises, else 200 with bytes (made up for the test)."""
    def make():
        def get(url):
            key = int(url.rsplit("/", 1)[-1])
            if key % 20 == 0:
                return 404, None
            if key % 20 == 1:
                return 500, None
            if key % 20 == 2:
                raise TimeoutError("timeout")
            return 200, f"img{key}".encode()
        return get
    return make


def _manifest(spark, n=100):
    rows = [(f"type {k % 3}", f"{k:06d}", f"stub://img/{k}") for k in range(n)]
    rows += [("type 0", "000007", "stub://img/7"), (None, "000999", "stub://img/999"), ("..", "x", "stub://img/5")]
    return spark.createDataFrame(rows, "category_name string, image_id string, image_url string")


def test_live_fetch_asks_once_for_what_is_missing(spark):
    work = tempfile.mkdtemp(prefix="live-")
    asked = tempfile.mkdtemp(prefix="asked-")

    answers = stub_transport()

    def counting():
        get = answers()

        def noted(url):
            handle, _ = tempfile.mkstemp(prefix=url.rsplit("/", 1)[-1] + "-", dir=asked)
            os.close(handle)
            return get(url)
        return noted

    rows = [(f"50% off, new+{k}", "1", "stub://img/7") for k in range(30)] + [("a", "2", "stub://img/0"), ("..", "3", "stub://img/9")]
    manifest = spark.createDataFrame(rows, "category_name string, image_id string, image_url string")
    for run, requests in enumerate((["0", "7"], ["0", "0", "7"])):
        tables = TableStore(spark, root=f"{work}/tables{run}")
        log = run_ingest(spark, manifest, None, f"{work}/images", tables, make_transport=counting)
        assert sorted(name.split("-")[0] for name in os.listdir(asked)) == requests
        assert log.where("status = 'success'").count() == 30 == len([d for d in os.listdir(f"{work}/images") if d.startswith("50%")])
        assert [r.image_id for r in tables.load("quarantine").collect()] == ["3"]


def test_csv_export_keeps_awkward_names(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    names = ["Cups, Glass", 'Say "hi"', " padded ", "_under", "Crème/x"]
    stats = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "category_name string, count long")
    export_category_csv(spark, stats, work)
    export_category_csv(spark, stats, work)
    assert sorted(os.listdir(work)) == ["df_categories.csv"]
    assert sorted(map(tuple, read_category_csv(spark, f"{work}/df_categories.csv").collect())) == \
        sorted(map(tuple, stats.collect()))


def test_stream_restart_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, state = f"{root}/landing", f"{root}/state"
    rng = np.random.default_rng(0)
    schema = "id long, image_path string, embedding array<float>, created_at timestamp"
    base = dt.datetime(2025, 1, 1)
    rows = [(i, f"c/{i % 7}.jpg", rng.normal(size=768).astype(np.float32).tolist(), base + dt.timedelta(days=i))
            for i in range(30)]
    spark.createDataFrame(rows[:15], schema).write.parquet(f"{landing}/part1")

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)

    streams.stream_current_vectors(stream(), state)
    spark.createDataFrame(rows[15:], schema).write.parquet(f"{landing}/part2")
    current = streams.stream_current_vectors(stream(), state)
    got = {r.image_path: r.id for r in current.collect()}
    assert got == {f"c/{p}.jpg": max(i for i in range(30) if i % 7 == p) for p in range(7)}
