"""Feed ingestion on payloads built here, covering the odd cases one by one.

Every payload below is made up for the test; names, teams and numbers are invented.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitwall.sources import feed
from pitwall.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def payload(pid, endpoint, body, series=1, year=2026, rnd=None, status=200, minutes=0,
            source="results_api"):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (pid, source, endpoint, series, year, rnd, T0 + dt.timedelta(minutes=minutes), status, text)


def races(*items):
    return {"MRData": {"RaceTable": {"Races": list(items)}}}


def race(rnd, results=None, quali=None, name="Alpha Grand Prix", circuit="Alpha Ring"):
    out = {"round": str(rnd), "raceName": name, "date": f"2026-0{rnd}-10",
           "Circuit": {"circuitName": circuit, "Location": {"country": "Nowhere"}}}
    if results is not None:
        out["Results"] = results
    if quali is not None:
        out["QualifyingResults"] = quali
    return out


def result(code, position, grid="1", points="25", status="Finished", laps="50"):
    entry = {"position": position, "grid": grid, "points": points, "status": status, "laps": laps,
             "Constructor": {"name": "Team A"}, "Driver": {"givenName": "G", "familyName": code}}
    if code is not None:
        entry["Driver"]["code"] = code
    return entry


@pytest.fixture(scope="module")
def landed(spark):
    rows = [
        # results: an older full payload, a newer one correcting round 1, a failed and a truncated one
        payload(1, "results", races(race(1, [result("AAA", "1"), result("BBB", "R", points="0")]))),
        payload(2, "results", races(race(1, [result("AAA", "2"), result("BBB", "1")]),
                                    race(2, [result(None, "W", grid="0")]), race(3, [])), minutes=5),
        payload(3, "results", None, status=429, minutes=9),
        payload(4, "results", '{"MRData": {"RaceTable": {"Races": [', minutes=10),
        payload(2, "results", races(race(1, [result("AAA", "2"), result("BBB", "1")]),
                                    race(2, [result(None, "W", grid="0")]), race(3, [])), minutes=5),
        # schedule: an empty list and a list that is not an array
        payload(5, "schedule", races(), series=2),
        payload(6, "schedule", {"MRData": {"RaceTable": {"Races": {"round": "1"}}}}, series=3),
        # standings: the first list only; an empty list of lists
        payload(7, "driverStandings", {"MRData": {"StandingsTable": {"StandingsLists": [
            {"round": "2", "DriverStandings": [
                {"position": "1", "points": "43", "wins": "1",
                 "Driver": {"code": "BBB", "givenName": "Bea", "familyName": "Bravo"},
                 "Constructors": [{"name": "Team A"}, {"name": "Team B"}]}]},
            {"round": "9", "DriverStandings": []}]}}}, rnd=2),
        payload(8, "driverStandings", {"MRData": {"StandingsTable": {"StandingsLists": []}}}, rnd=3),
        # timing feed: missing, null and empty acronyms; absent versus null names; repeated codes
        payload(9, "drivers", [
            {"name_acronym": "AAA", "full_name": "Ann Alpha", "team_name": "Team A", "driver_number": 7},
            {"name_acronym": "AAA", "full_name": "Second Record", "team_name": "X", "driver_number": 8},
            {"name_acronym": None, "full_name": "No Code"},
            {"name_acronym": "", "full_name": "Empty Code"},
            {"full_name": "Absent Code"},
            {"name_acronym": "CCC", "full_name": None},
            {"name_acronym": "ccc", "team_name": "Team C", "driver_number": "12"},
        ], source="timing_api", year=2026),
    ]
    return spark.createDataFrame(rows, SCHEMAS["feed_payloads"])


def test_outcomes(landed):
    got = {r.payload_id: r.outcome for r in feed.ingest_status(landed).collect()}
    assert got == {1: "ok", 2: "ok", 3: "failed", 4: "failed", 5: "empty", 6: "failed", 7: "ok",
                   8: "empty", 9: "ok"}


def test_latest_usable_payload_wins_and_positions_parse(landed):
    rows = sorted((r["round"], r.driver, r.position, r.grid, r.points)
                  for r in feed.ingest_race_results(landed).collect())
    assert rows == [(1, "AAA", 2, 1, 25.0), (1, "BBB", 1, 1, 25.0), (2, None, None, 0, 25.0)]
    assert feed.latest_completed_round(landed).collect()[0].latest_round == 2


def test_empty_and_malformed_lists_give_no_rows(landed):
    assert feed.ingest_schedule(landed.where("series > 1")).count() == 0


def test_standings_read_the_first_list_only(landed):
    rows = feed.ingest_driver_standings(landed).collect()
    assert [(r["round"], r.driver, r.full_name, r.constructor, r.points, r.wins) for r in rows] == \
        [(2, "BBB", "Bea Bravo", "Team A", 43.0, 1)]


def test_current_drivers_first_record_per_code(landed):
    got = {r.driver: (r.full_name, r.team, r.number) for r in feed.ingest_current_drivers(landed).collect()}
    assert got == {"AAA": ("Ann Alpha", "Team A", 7), "CCC": (None, "", None), "ccc": ("", "Team C", 12)}


BROKEN = ["<html>502</html>", "{body}<html>502</html>", "{body}{body}", "{body},", "{body}]", "{body},1],[2", "[{body}", "", "NaN"]


@pytest.mark.parametrize("broken", [*BROKEN, "single quotes"])
def test_a_broken_newer_body_never_beats_a_good_older_one(spark, broken):
    standings = {"Driver": {"givenName": "G", "familyName": "AAA", "code": "AAA"}, "Constructor": {"name": "Team"}, "position": "1"}
    lists = {"MRData": {"StandingsTable": {"StandingsLists": [
        {"round": "1", "DriverStandings": [standings], "ConstructorStandings": [standings]}]}}}
    good = {
        "schedule": races(race(1)), "results": races(race(1, [result("AAA", "1")])),
        "qualifying": races(race(1, quali=[result("AAA", "1")])), "driverStandings": lists, "constructorStandings": lists,
        "drivers": {"MRData": {"DriverTable": {"Drivers": [standings["Driver"]]}}}}
    rows = []
    for endpoint, body in [*good.items(), ("drivers", [{"name_acronym": "AAA"}])]:
        source = "timing_api" if isinstance(body, list) else "results_api"
        text = json.dumps(body)
        worse = text.replace('"', "'") if broken == "single quotes" else broken.replace("{body}", text)
        rows += [payload(len(rows), endpoint, text, source=source), payload(len(rows) + 1, endpoint, worse, source=source, minutes=5)]
    landed = spark.createDataFrame(rows, SCHEMAS["feed_payloads"])
    assert {r.payload_id % 2: r.outcome for r in feed.ingest_status(landed).collect()} == {0: "ok", 1: "failed"}
    for table in feed.TYPED_TABLES:
        assert [r.payload_id % 2 for r in feed.tagged_rows(landed, table).collect()] == [0], table
    assert feed.latest_completed_round(landed).first()["latest_round"] == 1
