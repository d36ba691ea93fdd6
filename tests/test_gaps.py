"""Ingestion and stores on gaps: missing endpoints, empty batches, odd bodies, stopped writes.

All payloads and rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest_job, registry
from pitwall.sources import feed
from pitwall.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 1)


def payload(pid, endpoint, body, source="results_api", rnd=None, status=200):
    return (pid, source, endpoint, 1, 2026, rnd, T0, status, body if isinstance(body, str | None) else json.dumps(body))


def payloads(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["feed_payloads"])


def schedule(*races):
    return {"MRData": {"RaceTable": {"Races": [{"round": "1", "raceName": "GP"} | race for race in races]}}}


def test_a_feed_with_one_endpoint_leaves_typed_tables_without_rows(spark, tmp_path):
    df = payloads(spark, payload(1, "schedule", schedule({"date": "2026-03-01"})), payload(2, "results", None, status=503))
    report = {r["payload_id"]: r for r in ingest_job.ingest_feed(df, str(tmp_path)).collect()}
    assert (report[1]["outcome"], report[1]["rows_written"], report[2]["outcome"]) == ("ok", 1, "failed")
    assert {t: ingest_job.typed_table(spark, str(tmp_path), t).count() for t in feed.TYPED_TABLES} == {
        t: int(t == "schedule") for t in feed.TYPED_TABLES}


def test_large_bodies_and_repeated_keys_parse(spark):
    race = '{"round":"1","raceName":"GP","note":"' + "x" * 80 + '"},'
    body = F.concat(F.lit('{"MRData":{"RaceTable":{"Races":['), F.repeat(F.lit(race), F.col("id").cast("int")),
                    F.lit('{"round":"2"}]}}}'))
    large = spark.range(160_000, 160_001).select(body.alias("large")).join(
        payloads(spark, payload(1, "schedule", ""))).withColumn("body", F.col("large")).drop("large")
    assert large.select(F.length("body")).first()[0] > 18_000_000
    assert feed.ingest_schedule(large).count() == 160_001
    twice = payloads(spark, payload(1, "schedule", '{"a":1,"a":2,"MRData":{"RaceTable":{"Races":[{"round":"1"}]}}}'),
                     payload(2, "drivers", '[{"name_acronym":"AAA","full_name":null,"x":1,"x":2}]', source="timing_api"))
    assert {r["outcome"] for r in feed.ingest_status(twice).collect()} == {"ok"}
    assert feed.ingest_schedule(twice).count() == 1
    assert feed.ingest_current_drivers(twice).collect()[0].asDict() == {
        "series": 1, "driver": "AAA", "full_name": None, "team": "", "number": None}


@pytest.mark.parametrize("text", ["2026", "2026-03", "2026-3-5", "2026-03-05T10:00", "2026-02-30", "2026-03-05\n"])
def test_only_whole_dates_are_dates(spark, text):
    rows = feed.ingest_schedule(payloads(spark, payload(1, "schedule", schedule({"date": text}, {"date": "2026-03-05"})))).collect()
    assert [r["race_date"] for r in rows] == [None, dt.date(2026, 3, 5)]


def test_position_with_a_line_end_is_no_number(spark):
    body = {"MRData": {"RaceTable": {"Races": [{"round": "1", "Results": [{"position": "1\n"}, {"position": "2"}]}]}}}
    assert [r["position"] for r in feed.ingest_race_results(payloads(spark, payload(1, "results", body))).collect()] == [None, 2]


def test_standings_without_a_round_keep_their_rows(spark):
    body = {"MRData": {"StandingsTable": {"StandingsLists": [{
        "DriverStandings": [{"position": "1", "Driver": {"code": "AAA"}}],
        "ConstructorStandings": [{"position": "1", "Constructor": {"name": "Team"}}]}]}}}
    df = payloads(spark, payload(1, "driverStandings", body), payload(2, "constructorStandings", body))
    for query in (feed.ingest_driver_standings, feed.ingest_constructor_standings, feed.constructor_standings_latest):
        assert [(r["round"], r["position"]) for r in query(df).collect()] == [(None, 1)]


def test_reused_model_is_logged_and_keeps_its_age(spark, tmp_path):
    models = registry.ModelRegistry(spark, str(tmp_path))
    fitted = registry.now_utc() - dt.timedelta(days=5)
    models.log(run_at=fitted, version="v1", status="promoted", promoted=True, accuracy=0.9, rows=10)
    models.log(version="v2", status="flagged", promoted=False, accuracy=0.5)
    models.log_reuse(models.fresh_promoted(), registry.now_utc(), rows=12)
    latest = models.fresh_promoted()
    assert (latest["version"], latest["status"], latest["rows"], latest["accuracy"]) == ("v1", "reused", 12, 0.9)
    assert latest["fitted_at"] == fitted and len(models.runs()) == 3
    assert models.fresh_promoted(max_age_days=4) is None
