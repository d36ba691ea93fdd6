"""Race and qualifying feature tables for the two prediction models.

Every feature is computed for all series, seasons and drivers at once. The
rolling features follow one convention: a window over a driver's (or team's)
previous *rows*, current row excluded, running across season boundaries, so
the first row has no value.

Shuffle layout: windows keyed by a superset of an earlier window's keys are
placed right after it, so Spark reuses the existing hash partitioning and
only re-sorts. The race table needs two shuffles (driver, then team) plus
the de-duplication; the qualifying table likewise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R

RACE_FEATURES = [
    "grid", "grid_squared", "driver_rolling_points", "driver_rolling_wins",
    "driver_rolling_podiums", "driver_circuit_avg_pos", "constructor_avg_points",
    "constructor_dnf_rate", "circuit_type_code", "round", "year",
]
QUALIFYING_FEATURES = [
    "driver_5race_avg_quali_pos", "driver_quali_pos_std", "constructor_quali_pace_score",
    "circuit_type_code", "is_wet", "round", "year",
]


# ---------------------------------------------------------------- race side

def labelled_results(race_results: DataFrame) -> DataFrame:
    """Distinct stored results that carry a position, a grid slot and a driver."""
    return (race_results.dropDuplicates()
            .where(F.col("position").isNotNull() & F.col("grid").isNotNull()
                   & F.col("driver").isNotNull()))


def with_labels(rows: DataFrame) -> DataFrame:
    """Add win, podium, points-from-position, grid terms, places gained and DNF."""
    return rows.select(
        "*",
        (F.col("position") == 1).cast("int").alias("won"),
        (F.col("position") <= 3).cast("int").alias("podium"),
        R.points_for_position("position").alias("points_scored"),
        (F.col("grid") * F.col("grid")).alias("grid_squared"),
        (F.col("grid") - F.col("position")).alias("positions_gained"),
        R.dnf_flag("status").alias("dnf"),
    )


def result_labels(race_results: DataFrame) -> DataFrame:
    rows = with_labels(labelled_results(race_results))
    return rows.select("series", "year", "round", "circuit", "driver", "constructor", "grid",
                       "position", "status", "won", "podium", "points_scored", "grid_squared",
                       "positions_gained", "dnf")


def _driver_window():
    return Window.partitionBy("series", "driver").orderBy("year", "round", "position")


def add_driver_form(rows: DataFrame) -> DataFrame:
    """Mean points over the previous 5 rows; win and podium rates over the previous 10."""
    w = _driver_window()
    return rows.select(
        "*",
        F.avg("points_scored").over(w.rowsBetween(-5, -1)).alias("rolling_points"),
        F.avg("won").over(w.rowsBetween(-10, -1)).alias("rolling_win_rate"),
        F.avg("podium").over(w.rowsBetween(-10, -1)).alias("rolling_podium_rate"),
    )


def add_driver_circuit_avg(rows: DataFrame) -> DataFrame:
    """Mean finish of the driver at the circuit over all their races there (current included)."""
    w = Window.partitionBy("series", "driver", "circuit")
    return rows.select("*", F.avg("position").over(w).alias("circuit_avg_pos"))


def add_constructor_dnf_rate(rows: DataFrame) -> DataFrame:
    """Team DNF rate over its previous 10 rows, walking driver by driver, then by time."""
    w = (Window.partitionBy("series", "constructor")
         .orderBy("driver", "year", "round", "position").rowsBetween(-10, -1))
    return rows.select("*", F.avg("dnf").over(w).alias("constructor_dnf_rate"))


def add_constructor_race_points(rows: DataFrame) -> DataFrame:
    """Mean points_scored of the team in the same race, current row included."""
    w = Window.partitionBy("series", "constructor", "year", "round")
    return rows.select("*", F.avg("points_scored").over(w).alias("constructor_avg_points"))


def driver_form(race_results: DataFrame) -> DataFrame:
    rows = add_driver_form(with_labels(labelled_results(race_results)))
    return rows.select("series", "year", "round", "driver", "position", "rolling_points",
                       "rolling_win_rate", "rolling_podium_rate")


def driver_circuit_avg(race_results: DataFrame) -> DataFrame:
    rows = add_driver_circuit_avg(labelled_results(race_results))
    return rows.select("series", "year", "round", "driver", "circuit", "position",
                       "circuit_avg_pos")


def constructor_race_points(race_results: DataFrame) -> DataFrame:
    rows = add_constructor_race_points(with_labels(labelled_results(race_results)))
    return rows.select("series", "year", "round", "driver", "constructor", "points_scored",
                       "constructor_avg_points")


def constructor_dnf_rate(race_results: DataFrame) -> DataFrame:
    rows = add_constructor_dnf_rate(with_labels(labelled_results(race_results)))
    return rows.select("series", "year", "round", "driver", "constructor", "dnf",
                       "constructor_dnf_rate")


def circuit_layouts(circuits: DataFrame) -> DataFrame:
    """The fixed circuit list as a small dimension: exact name to layout type.

    The list does not grow with the data (a few dozen venues), so Spark sends
    it to every task of a join by its size.
    """
    return circuits.select(F.col("circuit_name").alias("_layout_name"),
                           F.col("layout_class").alias("_layout_class"))


def with_circuit_type(rows: DataFrame, circuits: DataFrame, circuit_col: str = "circuit") -> DataFrame:
    """Attach circuit_type (exact name match, else unknown) and its fixed code."""
    joined = rows.join(circuit_layouts(circuits),
                       F.col(circuit_col) == F.col("_layout_name"), "left")
    ctype = F.coalesce(F.col("_layout_class"), F.lit("unknown"))
    return (joined.withColumn("circuit_type", ctype)
            .withColumn("circuit_type_code", R.circuit_type_code(ctype))
            .drop("_layout_name", "_layout_class"))


def race_features(race_results: DataFrame, circuits: DataFrame) -> DataFrame:
    """The podium model's training table, one row per labelled result."""
    rows = with_labels(labelled_results(race_results))
    rows = add_driver_form(rows)
    rows = add_driver_circuit_avg(rows)
    rows = add_constructor_dnf_rate(rows)
    rows = add_constructor_race_points(rows)
    rows = with_circuit_type(rows, circuits)
    return rows.select(
        "series", "grid", "grid_squared",
        F.col("rolling_points").alias("driver_rolling_points"),
        F.col("rolling_win_rate").alias("driver_rolling_wins"),
        F.col("rolling_podium_rate").alias("driver_rolling_podiums"),
        F.col("circuit_avg_pos").alias("driver_circuit_avg_pos"),
        "constructor_avg_points", "constructor_dnf_rate", "circuit_type_code",
        "round", "year", "won", "podium", "position", "driver", "constructor", "circuit",
    )


def features_before_race(race_results: DataFrame, circuits: DataFrame) -> DataFrame:
    """The podium model's features with nothing in them from the row's own race or later ones.

    Form and circuit record of the driver, and points and retirements of the
    team, are summed per race first; windows then run over earlier races only,
    so two rows of one race never see each other.
    """
    rows = with_labels(labelled_results(race_results))

    def earlier(key: list[str], **sums: tuple[str, int | None]) -> DataFrame:
        """Mean of a column over the last so many earlier races (None: all) of each ``key``."""
        races = rows.groupBy(*key, "year", "round").agg(
            F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_{name}") for name, (c, _) in sums.items()])
        order = Window.partitionBy(*key).orderBy("year", "round")
        means = []
        for name, (_, last) in sums.items():
            w = order.rowsBetween(Window.unboundedPreceding if last is None else -last, -1)
            means.append((F.sum(f"_{name}").over(w) / F.sum("_n").over(w)).alias(name))
        return races.select(*key, "year", "round", *means)

    driver, team = ["series", "driver"], ["series", "constructor"]
    joined = (
        rows.join(earlier(driver, driver_rolling_points=("points_scored", 5), driver_rolling_wins=("won", 10),
                          driver_rolling_podiums=("podium", 10)), [*driver, "year", "round"], "left")
        .join(earlier([*driver, "circuit"], driver_circuit_avg_pos=("position", None)),
              [*driver, "circuit", "year", "round"], "left")
        .join(earlier(team, constructor_avg_points=("points_scored", 5), constructor_dnf_rate=("dnf", 10)),
              [*team, "year", "round"], "left"))
    return with_circuit_type(joined, circuits).select(
        "series", *RACE_FEATURES, "won", "podium", "position", "driver", "constructor", "circuit")


def era_weights(race_results: DataFrame, weights: dict[int, float] | None = None) -> DataFrame:
    """Training weight per stored race, by season."""
    return (race_results.select("series", "year", "round").distinct()
            .select("series", "year", "round", R.era_weight("year", weights).alias("era_weight")))


def circuit_type_lookup(race_calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    rows = with_circuit_type(race_calendar.select("series", "year", "round", "circuit"), circuits)
    return rows.select("series", "year", "round", "circuit", "circuit_type", "circuit_type_code")


def circuit_type_keywords(race_calendar: DataFrame) -> DataFrame:
    names = race_calendar.select("circuit").where(F.col("circuit").isNotNull()).distinct()
    return names.select("circuit", R.keyword_circuit_type("circuit").alias("circuit_type"))


# ----------------------------------------------------------- qualifying side

def qualifying_times(qualifying_results: DataFrame) -> DataFrame:
    """Segment times in seconds and the best of the three, per distinct classified row."""
    rows = qualifying_results.dropDuplicates().where(F.col("position").isNotNull())
    q1, q2, q3 = (R.lap_text_to_seconds(c) for c in ("q1", "q2", "q3"))
    rows = rows.select("*", q1.alias("q1_s"), q2.alias("q2_s"), q3.alias("q3_s"))
    return rows.withColumn("best_s", F.least("q1_s", "q2_s", "q3_s"))


def qualifying_rows(qualifying_results: DataFrame) -> DataFrame:
    return qualifying_times(qualifying_results).where(F.col("driver").isNotNull())


def add_gap_to_pole(rows: DataFrame) -> DataFrame:
    """Percentage gap of the best lap to the session's best lap; 0 without a time."""
    pole = F.min("best_s").over(Window.partitionBy("series", "year", "round"))
    gap = F.try_divide(F.col("best_s") - F.col("pole_s"), F.col("pole_s")) * 100
    return rows.withColumn("pole_s", pole).withColumn("gap_pct", F.coalesce(gap, F.lit(0.0)))


def add_qualifying_form(rows: DataFrame) -> DataFrame:
    w = (Window.partitionBy("series", "driver").orderBy("year", "round", "position")
         .rowsBetween(-5, -1))
    return rows.select("*", F.avg("position").over(w).alias("avg_pos"),
                       F.stddev_samp("position").over(w).alias("pos_std"))


def add_constructor_pace(rows: DataFrame) -> DataFrame:
    """Team mean gap per session, then its mean over the team's previous five driver rows.

    Both windows are partitioned by (series, constructor): the session mean is
    a range frame over a single (year, round) ordering key, so the team's rows
    are shuffled once for both.
    """
    team = Window.partitionBy("series", "constructor")
    session_key = F.col("year").cast("long") * 100000 + F.col("round")
    rows = rows.withColumn("_session_key", session_key)
    rows = rows.withColumn(
        "team_gap", F.avg("gap_pct").over(team.orderBy("_session_key").rangeBetween(0, 0)))
    ordered = team.orderBy("year", "round", "driver").rowsBetween(-5, -1)
    return rows.withColumn("pace_score", F.avg("team_gap").over(ordered)).drop("_session_key")


def gap_to_pole(qualifying_results: DataFrame) -> DataFrame:
    rows = add_gap_to_pole(qualifying_rows(qualifying_results))
    return rows.select("series", "year", "round", "driver", "constructor", "position", "best_s",
                       "gap_pct")


def qualifying_form(qualifying_results: DataFrame) -> DataFrame:
    rows = add_qualifying_form(qualifying_rows(qualifying_results))
    return rows.select("series", "year", "round", "driver", "position", "avg_pos", "pos_std")


def constructor_qualifying_pace(qualifying_results: DataFrame) -> DataFrame:
    rows = add_constructor_pace(add_gap_to_pole(qualifying_rows(qualifying_results)))
    return rows.select("series", "year", "round", "driver", "constructor", "team_gap",
                       "pace_score")


def qualifying_features(qualifying_results: DataFrame, circuits: DataFrame) -> DataFrame:
    """The qualifying ranker's training table, one row per classified qualifier."""
    rows = add_gap_to_pole(qualifying_rows(qualifying_results))
    rows = add_qualifying_form(rows)
    rows = add_constructor_pace(rows)
    rows = with_circuit_type(rows, circuits)
    return rows.select(
        "series",
        F.col("avg_pos").alias("driver_5race_avg_quali_pos"),
        F.col("pos_std").alias("driver_quali_pos_std"),
        F.col("pace_score").alias("constructor_quali_pace_score"),
        "circuit_type_code", F.lit(0).alias("is_wet"), "round", "year", "position", "driver",
        "constructor", "circuit",
    )
