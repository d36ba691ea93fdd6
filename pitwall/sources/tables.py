"""Declared schemas of the stored tables and a reader that applies them.

Each table is one Parquet dataset (a file or a folder of part files) named
after the table below a base folder. Reading through :func:`read_table`
keeps the column set and types fixed, so a stray extra column or an
inferred type never leaks into a job, and Catalyst can still prune columns
and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "circuits": (
        "circuit_id bigint, circuit_name string, locality string, country string, "
        "latitude double, longitude double, length_m int, layout_class string"
    ),
    "race_calendar": (
        "series int, year int, round int, gp_name string, circuit string, "
        "country string, race_date date"
    ),
    "race_results": (
        "series int, year int, round int, gp_name string, circuit string, driver string, "
        "constructor string, grid int, position int, points double, status string, laps int"
    ),
    "qualifying_results": (
        "series int, year int, round int, gp_name string, circuit string, position int, "
        "driver string, constructor string, q1 string, q2 string, q3 string"
    ),
    "qualifying_weather": "record_id bigint, series int, year int, round int, weather string",
    "driver_standings": (
        "series int, year int, round int, position int, driver string, full_name string, "
        "constructor string, points double, wins int"
    ),
    "roster": (
        "series int, code string, name string, team string, team_color string, number int, "
        "roster_order int, is_rookie boolean, is_new_team boolean, code_confirmed boolean"
    ),
    "laps": (
        "series int, year int, round int, session_type string, driver string, lap_number int, "
        "lap_time_ms bigint, compound string, tyre_life int, stint int, speed_i1 double, "
        "speed_i2 double, speed_fl double, speed_st double, is_personal_best boolean"
    ),
    "telemetry": (
        "series int, year int, round int, session_type string, driver string, lap_number int, "
        "time_ms bigint, speed double, rpm double, gear int, throttle double, brake boolean, "
        "drs int, distance double"
    ),
    "feed_payloads": (
        "payload_id bigint, source string, endpoint string, series int, year int, round int, "
        "fetched_at timestamp, http_status int, body string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives below a local ``base_dir``: ``<name>.parquet`` or ``<name>/``."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared column set and types."""
    try:
        df = spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    except AnalysisException:
        df = spark.read.parquet(os.path.join(base_dir, name))
    wanted = [p.strip().split(" ") for p in SCHEMAS[name].split(",")]
    return df.select(*[F.col(col).cast(typ).alias(col) for col, typ in wanted])


class Tables:
    """Lazy access to the stored tables of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
