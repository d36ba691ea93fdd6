"""Whole jobs: written tables equal the operators, reruns change nothing, restarts heal."""

from __future__ import annotations

import os
import tempfile

from pitwall.plans import ingest_job, reports
from pitwall.sources import feed
from pitwall.sources.tables import Tables
from tests.conftest import rows_equal


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_job_writes_the_ingest_tables_and_reruns_identically(spark, sf_dir):
    payloads = Tables(spark, sf_dir).feed_payloads
    out = tempfile.mkdtemp(prefix="ingest-")
    first = rows(ingest_job.ingest_feed(payloads, out))
    pairs = {"schedule": feed.ingest_schedule, "race_results": feed.ingest_race_results,
             "qualifying_results": feed.ingest_qualifying,
             "driver_standings": feed.ingest_driver_standings,
             "constructor_standings": feed.ingest_constructor_standings,
             "current_drivers": feed.ingest_current_drivers}
    for table, op in pairs.items():
        ok, why = rows_equal(rows(ingest_job.typed_table(spark, out, table)), rows(op(payloads)))
        assert ok, (table, why)
    report = {r[0]: r for r in first}
    assert len(report) == payloads.select("payload_id").distinct().count()
    written = sum(r[-1] for r in first)
    total = sum(ingest_job.typed_table(spark, out, t).count() for t in feed.TYPED_TABLES)
    assert written == total
    assert all(r[-1] == 0 for r in first if not r[-2])
    assert all(r[-2] is False for r in first if r[6] == "failed")
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() == sum(1 for r in first if r[6] == "failed")
    second = rows(ingest_job.ingest_feed(payloads, out))
    ok, why = rows_equal(first, second)
    assert ok, why


def test_race_weekend_writes_its_tables(spark, sf_dir):
    t = Tables(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="weekend-")
    summary = reports.race_weekend_analysis(t.laps, t.telemetry, out)
    assert summary.count() > 0
    for table in ("clean_laps", "tyre_by_lap", "lap_trace", "fastest_lap_telemetry"):
        assert spark.read.parquet(os.path.join(out, table)).count() > 0
    assert os.path.isdir(os.path.join(out, "clean_laps")) and any(
        d.startswith("year=") for d in os.listdir(os.path.join(out, "clean_laps")))
