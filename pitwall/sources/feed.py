"""Typed tables from landed feed payloads.

Landed responses sit in one table, ``feed_payloads``: source, endpoint,
series, year, optional round, fetch time, HTTP status and the raw JSON body.
Every body is read with a declared schema (no inference), and every typed
table is built from the *latest usable* payload of its grain: HTTP 200, a
body that parses as JSON, latest by fetch time, then by payload id.

Choosing the latest payload is a grouped ``max`` over (fetched_at,
payload_id) structs followed by a semi-join, so it pre-aggregates on every
map task and never gathers one grain's payloads in a single task; only the
chosen bodies are fully parsed and exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions import racing as R
from pitwall.sources.tables import SCHEMAS

RESULTS_API = "results_api"
TIMING_API = "timing_api"

_DRIVER = "struct<code: string, givenName: string, familyName: string>"
_CIRCUIT = "struct<circuitName: string, Location: struct<country: string>>"
_RESULT = (
    f"struct<position: string, grid: string, points: string, status: string, laps: string, "
    f"Driver: {_DRIVER}, Constructor: struct<name: string>>"
)
_QUALI = (
    f"struct<position: string, Driver: {_DRIVER}, Constructor: struct<name: string>, "
    f"Q1: string, Q2: string, Q3: string>"
)
_RACE = (
    f"struct<round: string, raceName: string, date: string, Circuit: {_CIRCUIT}, "
    f"Results: array<{_RESULT}>, QualifyingResults: array<{_QUALI}>>"
)
_DRIVER_STANDING = (
    f"struct<position: string, points: string, wins: string, Driver: {_DRIVER}, "
    f"Constructors: array<struct<name: string>>>"
)
_TEAM_STANDING = "struct<position: string, points: string, wins: string, Constructor: struct<name: string>>"
_STANDINGS_LIST = (
    f"struct<round: string, DriverStandings: array<{_DRIVER_STANDING}>, "
    f"ConstructorStandings: array<{_TEAM_STANDING}>>"
)
# Declared schema of every results_api body: races, standings lists and the driver list.
RESULTS_API_SCHEMA = (
    f"MRData struct<RaceTable: struct<Races: array<{_RACE}>>, "
    f"StandingsTable: struct<StandingsLists: array<{_STANDINGS_LIST}>>, "
    f"DriverTable: struct<Drivers: array<{_DRIVER}>>>"
)


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload id; a payload landed twice is the same row.

    Only applied to rows already narrowed down (chosen payloads, status rows
    without bodies), so bodies of the whole landing zone are never shuffled.
    """
    return payloads.dropDuplicates(["payload_id"])


def parses(body: Column) -> Column:
    """Whether the whole body is one JSON value, of any size and with repeated keys or without.

    The JSON reader stops behind the first value it finds. So the body is read
    as the first item of a list whose second and last one is the body's digest,
    which is only reached if nothing but one value comes before it.
    """
    digest = F.md5(body)
    items = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == digest), F.lit(False))


def typed_table() -> Column:
    """Name of the typed table that a payload's endpoint feeds, or null."""
    return F.coalesce(*[F.when((F.col("source") == source) & (F.col("endpoint") == endpoint), F.lit(table))
                        for table, (source, endpoint, _) in TYPED_TABLES.items()])


def fetched(payloads: DataFrame, table: str | None = None) -> DataFrame:
    """Payloads fetched well that feed one typed ``table``, or any."""
    feeds = typed_table()
    return payloads.where((feeds.isNotNull() if table is None else feeds == table) & (F.col("http_status") == 200))


def usable(payloads: DataFrame, table: str | None = None) -> DataFrame:
    """Payloads that a typed table can be built from: fetched well, and JSON of the right kind.

    Those of one ``table``, or of any.
    """
    listed = (typed_table() != "current_drivers") | F.json_array_length("body").isNotNull()
    return fetched(payloads, table).where(parses(F.col("body")) & listed)


def chosen(payloads: DataFrame, table: str) -> DataFrame:
    """The latest usable payload per grain of a typed table, by fetch time then payload id, one row each.

    The choice is made on metadata only (the aggregation never carries a
    body); the chosen ids are then semi-joined back, so only the winning
    rows, bodies included, travel further. Rows with one id are copies, so a
    winner is known by its id, and bodies are checked once, for the choice.
    """
    grain = TYPED_TABLES[table][2]
    best = usable(payloads, table).groupBy(*grain).agg(F.max(F.struct("fetched_at", "payload_id")).alias("_b"))
    keys = best.select(F.col("_b.payload_id").alias("payload_id"))
    return distinct_payloads(fetched(payloads, table).join(keys, "payload_id", "left_semi"))


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_j", F.from_json("body", RESULTS_API_SCHEMA).getField("MRData"))


def _races(payloads: DataFrame) -> DataFrame:
    return _parsed(payloads).select("payload_id", "series", "year",
                                    F.posexplode("_j.RaceTable.Races").alias("_race_idx", "_race"))


def _schedule_rows(payloads: DataFrame) -> DataFrame:
    return _races(payloads).select(
        "payload_id", "series", "year", R.text_to_int("_race.round").alias("round"),
        F.col("_race.raceName").alias("gp_name"),
        F.col("_race.Circuit.circuitName").alias("circuit"),
        F.col("_race.Circuit.Location.country").alias("country"),
        R.text_to_date("_race.date").alias("race_date"),
    )


def ingest_schedule(payloads: DataFrame) -> DataFrame:
    """One typed row per scheduled race of each season's latest usable schedule."""
    return typed_rows(payloads, "schedule")


def _race_results_rows(payloads: DataFrame) -> DataFrame:
    res = _races(payloads).select("payload_id", "series", "year", "_race",
                       F.posexplode("_race.Results").alias("_idx", "_r"))
    return res.select(
        "payload_id", "series", "year", R.text_to_int("_race.round").alias("round"),
        F.col("_race.raceName").alias("gp_name"), F.col("_race.Circuit.circuitName").alias("circuit"),
        F.col("_r.Driver.code").alias("driver"), F.col("_r.Constructor.name").alias("constructor"),
        R.text_to_int("_r.grid").alias("grid"), R.digits_to_int("_r.position").alias("position"),
        R.text_to_double("_r.points").alias("points"), F.col("_r.status").alias("status"),
        R.text_to_int("_r.laps").alias("laps"),
    )


RESULT_COLUMNS = ["series", "year", "round", "gp_name", "circuit", "driver", "constructor",
                  "grid", "position", "points", "status", "laps"]
QUALIFYING_COLUMNS = ["series", "year", "round", "gp_name", "circuit", "position", "driver",
                      "constructor", "q1", "q2", "q3"]


def ingest_race_results(payloads: DataFrame) -> DataFrame:
    """Typed race results, one row per entrant and race, from each season's latest payload."""
    return typed_rows(payloads, "race_results")


def _qualifying_rows(payloads: DataFrame) -> DataFrame:
    res = _races(payloads).select("payload_id", "series", "year", "_race",
                       F.posexplode("_race.QualifyingResults").alias("_idx", "_q"))
    return res.select(
        "payload_id", "series", "year", R.text_to_int("_race.round").alias("round"),
        F.col("_race.raceName").alias("gp_name"), F.col("_race.Circuit.circuitName").alias("circuit"),
        R.digits_to_int("_q.position").alias("position"), F.col("_q.Driver.code").alias("driver"),
        F.col("_q.Constructor.name").alias("constructor"),
        F.col("_q.Q1").alias("q1"), F.col("_q.Q2").alias("q2"), F.col("_q.Q3").alias("q3"),
    )


def ingest_qualifying(payloads: DataFrame, round: int | None = None) -> DataFrame:
    """Typed qualifying results from each season's latest payload; optionally one round."""
    rows = typed_rows(payloads, "qualifying_results")
    if round is not None:
        rows = rows.where(F.col("round") == round)
    return rows


def _standings(payloads: DataFrame, field: str) -> DataFrame:
    first = _parsed(payloads).select("payload_id", "series", "year",
                                     F.get(F.col("_j.StandingsTable.StandingsLists"), 0).alias("_list"))
    return first.select("payload_id", "series", "year", R.text_to_int("_list.round").alias("round"),
                        F.explode(f"_list.{field}").alias("_e"))


def _driver_standing_rows(payloads: DataFrame) -> DataFrame:
    return _standings(payloads, "DriverStandings").select(
        "payload_id", "series", "year", "round", R.text_to_int("_e.position").alias("position"),
        F.col("_e.Driver.code").alias("driver"),
        F.concat_ws(" ", "_e.Driver.givenName", "_e.Driver.familyName").alias("full_name"),
        F.get(F.col("_e.Constructors"), 0).getField("name").alias("constructor"),
        R.text_to_double("_e.points").alias("points"), R.text_to_int("_e.wins").alias("wins"),
    )


def ingest_driver_standings(payloads: DataFrame) -> DataFrame:
    """Driver championship table per season snapshot."""
    return typed_rows(payloads, "driver_standings")


def _constructor_standing_rows(payloads: DataFrame) -> DataFrame:
    return _standings(payloads, "ConstructorStandings").select(
        "payload_id", "series", "year", "round", R.text_to_int("_e.position").alias("position"),
        F.col("_e.Constructor.name").alias("constructor"),
        R.text_to_double("_e.points").alias("points"), R.text_to_int("_e.wins").alias("wins"),
    )


def ingest_constructor_standings(payloads: DataFrame) -> DataFrame:
    """Constructor championship table per season snapshot."""
    return typed_rows(payloads, "constructor_standings")


def constructor_standings_latest(payloads: DataFrame, n: int | None = None) -> DataFrame:
    """Each season's highest-round constructors' table, in the feed's order."""
    rows = ingest_constructor_standings(payloads)
    last = rows.groupBy(F.col("series").alias("_s"), F.col("year").alias("_y")).agg(F.max("round").alias("_last"))
    rows = rows.join(last, (F.col("series") == F.col("_s")) & (F.col("year") == F.col("_y"))
                     & F.col("round").eqNullSafe(F.col("_last")), "left_semi")
    if n is not None:
        rows = rows.where(F.col("position") <= n)
    return rows.select("series", "year", "round", "position", "constructor", "points", "wins")


def _season_driver_rows(payloads: DataFrame) -> DataFrame:
    rows = _parsed(payloads).select("payload_id", "series", "year",
                                    F.posexplode("_j.DriverTable.Drivers").alias("list_index", "_d"))
    return rows.select("payload_id", "series", "year", "list_index", F.col("_d.code").alias("code"),
                       F.concat_ws(" ", "_d.givenName", "_d.familyName").alias("full_name"))


def season_drivers(payloads: DataFrame) -> DataFrame:
    """The feed's driver list per season: code and full name, in array order."""
    return typed_rows(payloads, "season_drivers")


def _current_driver_rows(payloads: DataFrame) -> DataFrame:
    # Records are read as maps rather than structs: an absent key must become
    # '' while a JSON null stays NULL. Of a repeated key the last value counts.
    recs = payloads.select("payload_id", "series",
                           F.posexplode(F.from_json("body", "array<string>")).alias("_idx", "_record"))
    recs = recs.withColumn("_entries", F.map_entries(F.from_json("_record", "map<string,string>")))

    def entry(name: str) -> Column:
        return F.try_element_at(F.filter("_entries", lambda e: e["key"] == name), F.lit(-1))

    def field(name: str) -> Column:
        return F.when(entry(name).isNull(), F.lit("")).otherwise(entry(name)["value"])

    coded = recs.select(
        "payload_id", "series", "_idx", entry("name_acronym")["value"].alias("driver"),
        field("full_name").alias("full_name"), field("team_name").alias("team"),
        entry("driver_number")["value"].try_cast("int").alias("number"),
    ).where(F.col("driver").isNotNull() & (F.col("driver") != ""))
    first = coded.groupBy("payload_id", "series", "driver").agg(
        F.min(F.struct("_idx", "full_name", "team", "number")).alias("_f"))
    return first.select("payload_id", "series", "driver", F.col("_f.full_name").alias("full_name"),
                        F.col("_f.team").alias("team"), F.col("_f.number").alias("number"))


def ingest_current_drivers(payloads: DataFrame) -> DataFrame:
    """Current entrants per series from the timing feed's latest session driver list."""
    return typed_rows(payloads, "current_drivers")


# Where each endpoint's list sits in its body.
_LIST_FIELDS: dict[str, tuple[str, str]] = {
    "schedule": ("RaceTable", "Races"),
    "results": ("RaceTable", "Races"),
    "qualifying": ("RaceTable", "Races"),
    "driverStandings": ("StandingsTable", "StandingsLists"),
    "constructorStandings": ("StandingsTable", "StandingsLists"),
    "drivers": ("DriverTable", "Drivers"),
}


def _list_length(body: Column, source: Column, endpoint: Column) -> Column:
    """Length of the endpoint's list in a body; NULL when missing or not an array."""
    length = F.when((source == TIMING_API) & (endpoint == "drivers"), F.json_array_length(body))
    for name, (table, items) in _LIST_FIELDS.items():
        found = F.from_json(body, f"MRData struct<{table}: struct<{items}: array<string>>>")["MRData"][table][items]
        length = length.when((source == RESULTS_API) & (endpoint == name), F.size(found))
    return length


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: its metadata, outcome and, for failures, the reason.

    Outcomes are computed on every landed row where it sits; only the small
    outcome rows, without bodies, are shuffled to drop repeated landings.
    """
    size = _list_length(F.col("body"), F.col("source"), F.col("endpoint"))
    # size() of a NULL list is -1 under the legacy setting and NULL otherwise.
    good = (F.col("http_status") == 200) & parses(F.col("body")) & size.isNotNull() & (size >= 0)
    outcome = F.when(~F.coalesce(good, F.lit(False)), F.lit("failed")).when(
        size == 0, F.lit("empty")).otherwise(F.lit("ok"))
    reason = (F.when(F.col("http_status") != 200, F.format_string("http status %d", F.col("http_status")))
              .when(F.col("body").isNull(), F.lit("no body"))
              .when(~parses(F.col("body")), F.lit("body is not valid JSON"))
              .otherwise(F.lit("expected list missing or not an array")))
    return distinct_payloads(payloads.select(
        "payload_id", "source", "endpoint", "series", "year", "round", "fetched_at", "http_status",
        outcome.alias("outcome"), F.when(outcome == "failed", reason).alias("reason")))


def ingest_status(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: ok (list with rows), empty (list without rows) or failed."""
    return payload_outcomes(payloads).drop("reason")


def latest_completed_round(payloads: DataFrame) -> DataFrame:
    """Highest round with a non-empty Results list in each season's latest results payload."""
    races = _parsed(chosen(payloads, "race_results")).select(
        "series", "year", F.explode_outer("_j.RaceTable.Races").alias("_race"))
    done = F.when(F.coalesce(F.size("_race.Results"), F.lit(0)) > 0, R.text_to_int("_race.round"))
    return (races.groupBy("series", "year")
            .agg(F.coalesce(F.max(done), F.lit(0)).alias("latest_round")))


def roster_code_mismatches(roster: DataFrame, payloads: DataFrame, year: int = 2026) -> DataFrame:
    """Roster entries whose guessed code differs from the feed's code for the same name."""
    listed = season_drivers(payloads.where(F.col("year") == year))
    last = (listed.groupBy("series", "full_name")
            .agg(F.max_by("code", "list_index").alias("actual")))
    joined = roster.join(last, (roster.series == last.series) & (roster.name == last.full_name))
    return (joined.where(F.col("actual").isNotNull() & (F.col("actual") != "")
                         & (F.col("actual") != F.col("code")))
            .select(roster.series, "name", F.col("code").alias("guessed"), "actual"))


# ------------------------------------------------------------ job helpers

#: Typed tables of the ingestion job: name -> (source, endpoint, grain of the payload choice).
TYPED_TABLES: dict[str, tuple[str, str, list[str]]] = {
    "schedule": (RESULTS_API, "schedule", ["series", "year"]),
    "race_results": (RESULTS_API, "results", ["series", "year"]),
    "qualifying_results": (RESULTS_API, "qualifying", ["series", "year"]),
    "driver_standings": (RESULTS_API, "driverStandings", ["series", "year", "round"]),
    "constructor_standings": (RESULTS_API, "constructorStandings", ["series", "year", "round"]),
    "season_drivers": (RESULTS_API, "drivers", ["series", "year"]),
    "current_drivers": (TIMING_API, "drivers", ["series"]),
}


#: What the choice between payloads needs to know of each.
PAYLOAD_KEYS = ["payload_id", "series", "year", "round", "fetched_at"]

# Typed tables are stored one folder per season (per series for the current
# driver list), the grain at which a new winning payload replaces rows.
PARTITIONS = {table: (["series"] if table == "current_drivers" else ["year", "series"])
              for table in TYPED_TABLES}
TYPED_COLUMNS = {
    "schedule": ["series", "year", "round", "gp_name", "circuit", "country", "race_date"],
    "race_results": RESULT_COLUMNS,
    "qualifying_results": QUALIFYING_COLUMNS,
    "driver_standings": ["series", "year", "round", "position", "driver", "full_name", "constructor",
                         "points", "wins"],
    "constructor_standings": ["series", "year", "round", "position", "constructor", "points", "wins"],
    "season_drivers": ["series", "year", "list_index", "code", "full_name"],
    "current_drivers": ["series", "driver", "full_name", "team", "number"],
}


#: How each table's rows, tagged with payload_id, are read from the payloads chosen for it.
_READERS = {
    "schedule": _schedule_rows,
    "race_results": _race_results_rows,
    "qualifying_results": _qualifying_rows,
    "driver_standings": _driver_standing_rows,
    "constructor_standings": _constructor_standing_rows,
    "season_drivers": _season_driver_rows,
    "current_drivers": _current_driver_rows,
}
STANDINGS = ("driver_standings", "constructor_standings")


def payload_rows(payloads: DataFrame, table: str) -> DataFrame:
    """A typed table's rows in ``payloads``, each tagged with the payload it came from."""
    return _READERS[table](payloads)


def latest_snapshots(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Standings ``rows`` without those that a later one of ``payloads`` gives for the same snapshot.

    A payload describes one snapshot, which need not be that of the round it
    was asked for, so two chosen payloads may describe the same one.
    """
    dated = rows.select("payload_id", "series", "year", "round").distinct().join(
        payloads.select("payload_id", "fetched_at"), "payload_id")
    winners = (dated.groupBy("series", "year", "round").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_w"))
               .select(F.col("_w.payload_id").alias("payload_id")))
    return rows.join(winners, "payload_id", "left_semi")


def tagged_rows(payloads: DataFrame, table: str) -> DataFrame:
    """A typed table built from all landed ``payloads``, rows tagged with their payload."""
    picked = chosen(payloads, table)
    rows = payload_rows(picked, table)
    return latest_snapshots(rows, picked) if table in STANDINGS else rows


def typed_rows(payloads: DataFrame, table: str) -> DataFrame:
    return tagged_rows(payloads, table).select(*TYPED_COLUMNS[table])


def typed_schema(spark: SparkSession, table: str) -> StructType:
    """Schema of a typed table with its payload tag, for tables that may have no rows."""
    return payload_rows(spark.createDataFrame([], SCHEMAS["feed_payloads"]), table).schema


def candidates(payloads: DataFrame) -> DataFrame:
    """Metadata of every usable payload, with the ``table`` that it feeds."""
    return usable(payloads).select(typed_table().alias("table"), *PAYLOAD_KEYS)


def chosen_payloads(payloads: DataFrame) -> DataFrame:
    """Metadata of every payload chosen for a typed table, with the ``table``."""
    return latest_candidates(candidates(payloads))


def latest_candidates(rows: DataFrame) -> DataFrame:
    """The latest payload of each table and grain among candidates."""
    def in_grain(column: str) -> Column:
        tables = [t for t, (_, _, grain) in TYPED_TABLES.items() if column in grain]
        return F.when(F.col("table").isin(tables), F.col(column)).alias(f"_{column}")

    best = rows.groupBy("table", "series", in_grain("year"), in_grain("round")).agg(
        F.max(F.struct("fetched_at", "payload_id", "year", "round")).alias("_b"))
    return best.select("table", "_b.payload_id", "series", "_b.year", "_b.round", "_b.fetched_at")
