"""Odd tables (nulls, repeated rows, repeated keys) and reruns of publishing jobs."""

from __future__ import annotations

import os

import duckdb
import pytest
from tests.conftest import TABLES, data_root
from wirelens.plans import archive, store, words


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    yield con
    con.close()


def test_article_ingest_rerun_keeps_each_key_once(spark, sf01):
    first = sorted(archive.article_ingest(spark, sf01).collect())
    second = archive.article_ingest(spark, sf01)
    assert sorted(second.collect()) == first
    assert second.groupBy("source_file", "news_no").count().where("count > 1").count() == 0


def test_ingest_keeps_rejects_apart(spark, sf01):
    path = archive.ingest_articles(spark, sf01)
    quarantine = archive.ingested(spark, path, "unclosed_record", "missing_title", "missing_body")
    rejects = archive.rejected_records(spark, sf01)
    assert sorted(quarantine.select(*rejects.columns).collect(), key=str) == sorted(rejects.collect(), key=str)
    untold = archive.ingested(spark, path, "missing_body").select("source_file", "news_no", "title")
    assert sorted(untold.collect()) == sorted(archive.missing_body_report(spark, sf01).collect())
    assert "PartitionFilters: [isnotnull(status" in untold._jdf.queryExecution().executedPlan().toString()


def test_store_upsert_is_idempotent(spark, sf01):
    one = {(r.source_file, r.news_no): (r.title, r.body) for r in store.article_store_upsert(spark, sf01).collect()}
    two = {(r.source_file, r.news_no): (r.title, r.body) for r in store.article_store_upsert(spark, sf01).collect()}
    assert one == two
