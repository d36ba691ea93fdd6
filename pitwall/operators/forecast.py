"""Championship odds by simulating the rest of every season many times.

For every standings snapshot (series, year, round), each scenario runs the
remaining calendar rounds: every driver scores max(0, strength + noise),
the order of scores (ties to the better standings position) awards
championship points plus one for the winner, and the title goes to the
highest final total (ties again to the better standings position).

Layout: each snapshot's field (one entry per driver, so bounded by the size
of a championship field) is packed into arrays, and the snapshot is split
into blocks of scenarios with ``explode`` (no join). ``mapInPandas`` runs a
block as a dense NumPy array of shape (scenarios, races, drivers), which
replaces a per-race window sort over scenarios x races x drivers rows, and
returns titles won and summed final points per driver; a partial
aggregation adds the blocks up. Work spreads over (snapshot, block) pieces
of bounded size, whatever the number of snapshots or scenarios, and many
pieces share one Arrow batch.

Noise is drawn from a generator seeded by (seed, series, year, round,
block), so results do not depend on partitioning, task order or retries,
and in antithetic pairs, which narrows the Monte Carlo error of the odds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.standings import SNAPSHOT, attach, strength_expr
from pitwall.session import ship_package

DEFAULT_SCENARIOS = 10000
DEFAULT_SIGMA = 0.15
SCENARIOS_PER_BLOCK = 1000

_BLOCK_SCHEMA = ("series int, year int, round int, block int, titles array<bigint>, "
                 "final_sum array<double>")


def antithetic_normal(rng: np.random.Generator, sigma: float, shape: tuple[int, ...]) -> np.ndarray:
    """Normal noise drawn in antithetic pairs: the second half is the first half negated.

    Every scenario is still an exact N(0, sigma) draw, so the odds stay
    unbiased; because a driver's final total only grows with their own noise
    and shrinks with their rivals', pairing each draw with its mirror image
    lowers the variance of the estimated odds for the same number of seasons.
    """
    half = (shape[0] + 1) // 2
    first = rng.normal(0.0, sigma, size=(half, *shape[1:]))
    return np.concatenate([first, -first[: shape[0] - half]], axis=0)


def simulate_block(points: np.ndarray, strength: np.ndarray, races: int, count: int, sigma: float,
                   award: np.ndarray, rng: np.random.Generator,
                   member: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Titles won and summed final points per contestant over ``count`` simulated seasons.

    ``points`` are the contestants' points in standings order and ``strength``
    that of the drivers. ``member`` gives the contestant that each driver
    scores for, -1 for none; by default every driver scores alone. A stable
    sort on the negated score breaks equal scores, and ``argmax`` breaks equal
    totals, in favour of the better-placed one.
    """
    drivers = len(strength)
    finals = np.tile(points, (count, 1))
    if races > 0 and drivers > 0:
        noise = antithetic_normal(rng, sigma, (count, races, drivers)) if sigma > 0 else 0.0
        scores = np.broadcast_to(np.maximum(0.0, strength[None, None, :] + noise),
                                 (count, races, drivers))
        order = np.argsort(-scores, axis=2, kind="stable")
        places = np.empty_like(order)
        np.put_along_axis(places, order, np.arange(drivers)[None, None, :], axis=2)
        table = np.zeros(drivers)
        table[:min(drivers, len(award))] = award[:drivers]
        won = table[places].sum(axis=1)
        if member is not None:
            won = won @ (member[:, None] == np.arange(len(points)))
        finals = finals + won
    titles = np.bincount(np.argmax(finals, axis=1), minlength=len(points)) if len(points) else np.zeros(0)
    return titles.astype(np.int64), finals.sum(axis=0)


def _fields(standings: DataFrame, race_calendar: DataFrame, *extra: str) -> DataFrame:
    """One row per standings snapshot: races left and its drivers (with ``extra`` columns) in order."""
    snaps = attach(standings, SNAPSHOT, F.max("points").alias("_best")).withColumn(
        "strength", strength_expr(F.col("points"), F.col("_best")))
    # Remaining races per snapshot: calendar rounds of the season after the snapshot's round.
    rounds = race_calendar.select("series", "year", F.col("round").alias("_cal_round")).distinct()
    keys = snaps.select(*SNAPSHOT).distinct()
    remaining = (keys.join(rounds, ["series", "year"], "left")
                 .groupBy(*SNAPSHOT)
                 .agg(F.count_if(F.col("_cal_round") > F.col("round")).alias("races_left")))
    # The array is bounded by the size of a championship field.
    field = snaps.groupBy(*SNAPSHOT).agg(F.array_sort(F.collect_list(
        F.struct("position", "driver", "points", "strength", *extra))).alias("_field"))
    return field.join(remaining, SNAPSHOT)


def _simulated(fields: DataFrame, n: int, sigma: float, seed: int, per_block: int) -> DataFrame:
    """Titles and summed final points per snapshot and place ``_i`` in its array ``points``.

    ``fields`` has races_left, points, strength and member (see
    ``simulate_block``) per snapshot. The noise depends on the seed, the
    snapshot and the block of scenarios only, so forecasts for drivers and for
    teams see the same seasons.
    """
    blocks = max(1, -(-n // per_block))
    work = fields.select(*SNAPSHOT, "races_left", "points", "strength", "member",
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # The input is tiny but each row is CPU-heavy: spread it over every core
    # with an explicit partition count, which adaptive execution keeps.
    slots = 2 * work.sparkSession.sparkContext.defaultParallelism
    work = work.repartition(slots, "series", "year", "round", "block")
    award = np.array([float(p) for p in R.POINTS_BY_POSITION])
    award[0] += R.WINNER_BONUS

    def run(batches):
        for pdf in batches:
            titles, finals = [], []
            cols = zip(pdf["series"], pdf["year"], pdf["round"], pdf["block"], pdf["races_left"],
                       pdf["points"], pdf["strength"], pdf["member"])
            for series, year, rnd, block, races, points, strength, member in cols:
                count = min(per_block, n - int(block) * per_block)
                rng = np.random.default_rng([seed, int(series), int(year), int(rnd), int(block)])
                t, f = simulate_block(np.asarray(points, dtype=float), np.asarray(strength, dtype=float),
                                      int(races), count, sigma, award, rng,
                                      None if member is None else np.asarray(member))
                titles.append(t)
                finals.append(f)
            yield pd.DataFrame({"series": pdf["series"], "year": pdf["year"], "round": pdf["round"],
                                "block": pdf["block"], "titles": titles, "final_sum": finals})

    ship_package(work.sparkSession)
    sims = work.mapInPandas(run, _BLOCK_SCHEMA)
    each = sims.select(*SNAPSHOT, F.posexplode(F.arrays_zip("titles", "final_sum")).alias("_i", "_v"))
    return each.groupBy(*SNAPSHOT, "_i").agg(F.sum("_v.titles").alias("_titles"),
                                             F.sum("_v.final_sum").alias("_final"))


def title_forecast(standings: DataFrame, race_calendar: DataFrame, n: int = DEFAULT_SCENARIOS,
                   sigma: float = DEFAULT_SIGMA, seed: int = 42,
                   per_block: int = SCENARIOS_PER_BLOCK) -> DataFrame:
    """Drivers' title odds and mean final points per standings snapshot."""
    fields = _fields(standings, race_calendar)
    totals = _simulated(fields.select(*SNAPSHOT, "races_left", F.col("_field.points").alias("points"),
                                      F.col("_field.strength").alias("strength"),
                                      F.lit(None).cast("array<int>").alias("member")), n, sigma, seed, per_block)
    named = fields.select(*SNAPSHOT, F.posexplode("_field").alias("_i", "_d"))
    return named.join(totals, [*SNAPSHOT, "_i"]).select(
        *SNAPSHOT, F.col("_d.driver").alias("driver"), F.col("_d.points").alias("current_points"),
        R.round_even(F.col("_titles") / F.lit(float(n)) * 100, 1).alias("wdc_probability"),
        R.round_even(F.col("_final") / F.lit(float(n)), 1).alias("avg_final_points"),
    )


def constructor_title_forecast(constructors: DataFrame, standings: DataFrame, race_calendar: DataFrame,
                               n: int = DEFAULT_SCENARIOS, sigma: float = DEFAULT_SIGMA, seed: int = 42,
                               per_block: int = SCENARIOS_PER_BLOCK) -> DataFrame:
    """Teams' title odds from the drivers' simulated seasons.

    ``constructors`` is the typed constructors' table; a team adds the points
    of all drivers listed under exactly its name. Snapshots without drivers'
    standings are left out.
    """
    teams = constructors.groupBy(*SNAPSHOT).agg(F.array_sort(F.collect_list(
        F.struct("position", "constructor", "points"))).alias("_teams"))
    fields = _fields(standings, race_calendar, "constructor").join(teams, SNAPSHOT)
    member = F.transform("_field.constructor", lambda name: F.coalesce(
        F.array_position(F.col("_teams.constructor"), name), F.lit(0)).cast("int") - 1)
    totals = _simulated(fields.select(*SNAPSHOT, "races_left", F.col("_teams.points").alias("points"),
                                      F.col("_field.strength").alias("strength"), member.alias("member")),
                        n, sigma, seed, per_block)
    named = fields.select(*SNAPSHOT, F.posexplode("_teams").alias("_i", "_t"))
    return named.join(totals, [*SNAPSHOT, "_i"]).select(
        *SNAPSHOT, "_t.position", "_t.constructor", F.col("_t.points").alias("current_points"),
        R.round_even(F.col("_titles") / F.lit(float(n)) * 100, 1).alias("wcc_probability"),
        R.round_even(F.col("_final") / F.lit(float(n)), 1).alias("avg_final_points"),
    )
