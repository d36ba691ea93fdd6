"""Versioned model storage with an append-only run log.

Layout below a registry folder::

    versions/<version>/     one saved PipelineModel per fit, never overwritten
    runs/                   Parquet run log, one small file appended per run

The model in service is the one named by the latest run-log row with
``promoted = true``. A new fit is saved first, then evaluated, and only then
promoted (or flagged), so a worse model never replaces a good one.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = (
    "run_at timestamp, model string, version string, status string, promoted boolean, "
    "years array<int>, rows bigint, sessions bigint, train_rows bigint, test_rows bigint, "
    "accuracy double, pole_accuracy double, top3_accuracy double, era_weights string"
)
RUN_FIELDS = [p.strip().split(" ")[0] for p in RUN_SCHEMA.split(", ")]
STALE_AFTER_DAYS = 7
QUALITY_TOLERANCE = 0.03

# Saved versions never change, so a model loaded once is reused by later
# queries of the same process.
_LOADED: dict[str, PipelineModel] = {}


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def runs_path(self) -> str:
        return os.path.join(self.root, "runs")

    def version_path(self, version: str) -> str:
        return os.path.join(self.root, "versions", version)

    def save(self, model: PipelineModel) -> str:
        version = now_utc().strftime("%Y%m%dT%H%M%S%f")
        model.write().save(self.version_path(version))
        _LOADED[self.version_path(version)] = model
        return version

    def load(self, version: str) -> PipelineModel:
        path = self.version_path(version)
        if path not in _LOADED:
            _LOADED[path] = PipelineModel.load(path)
        return _LOADED[path]

    def runs(self) -> list[Row]:
        """The run log, oldest first (a small metadata table)."""
        try:
            df = self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)
            df.schema
        except AnalysisException:
            return []
        return sorted(df.collect(), key=lambda r: (r["run_at"], r["version"] or ""))

    def log(self, **values) -> Row:
        row = {name: values.get(name) for name in RUN_FIELDS}
        row["run_at"] = row["run_at"] or now_utc()
        df = self.spark.createDataFrame([tuple(row[n] for n in RUN_FIELDS)], RUN_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.runs_path)
        return Row(**row)

    def promoted(self) -> Row | None:
        """The latest promoted run, with the time its model was fitted as ``fitted_at``.

        A run that reuses a model is logged too, but the model's age counts
        from the first run of its version.
        """
        try:
            runs = self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)
        except AnalysisException:
            return None
        by_version = runs.where("promoted AND version IS NOT NULL").groupBy("version").agg(
            F.min("run_at").alias("fitted_at"), F.max_by(F.struct(*RUN_FIELDS), "run_at").alias("run"))
        return by_version.select("run.*", "fitted_at").orderBy(F.desc("run_at"), F.desc("version")).first()

    def fresh_promoted(self, max_age_days: int = STALE_AFTER_DAYS) -> Row | None:
        """The promoted run if its model was fitted within ``max_age_days``; else None (stale)."""
        row = self.promoted()
        if row is None or now_utc() - row["fitted_at"] > dt.timedelta(days=max_age_days):
            return None
        return row

    def log_reuse(self, row: Row, run_at: dt.datetime, **current) -> Row:
        """Log a run that kept the model of ``row``, with its figures and the ``current`` counts."""
        figures = {name: row[name] for name in RUN_FIELDS}
        return self.log(**figures | current | {"run_at": run_at, "status": "reused", "promoted": True})

    def passes_gate(self, metric: str, value: float, tolerance: float = QUALITY_TOLERANCE) -> bool:
        """Promote when nothing was promoted before or the metric held within the tolerance."""
        row = self.promoted()
        if row is None or row[metric] is None:
            return True
        return value >= row[metric] - tolerance


def era_weights_text(weights: dict[int, float] | None) -> str:
    return json.dumps({str(k): v for k, v in sorted((weights or {}).items())})

