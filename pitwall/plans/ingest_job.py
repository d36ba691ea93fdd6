"""The ingestion job: landed payloads to typed tables, a quarantine and a report.

Steps, all over the whole payload table:

1. classify every distinct payload as ok, empty or failed;
2. write failed payloads, with their reason, to ``quarantine``;
3. write each typed table (schedule, race results, qualifying, driver and
   constructor standings, season driver lists, current drivers) from the
   payloads chosen for it, the latest usable one per grain, one folder per
   season (per series for the current driver list);
4. return one row per payload: outcome, whether it was used, and how many
   rows it contributed.

Tables are written in overwrite mode at fixed paths and computed from the
whole input each time, so a second run over the same input writes the same
tables, and a run stopped halfway is completed by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources import feed

REPORT_COLUMNS = ["payload_id", "source", "endpoint", "series", "year", "round", "outcome", "used",
                  "rows_written"]


def payload_report(payloads: DataFrame, written_counts: DataFrame) -> DataFrame:
    """Per payload: outcome, used flag and rows contributed (``written_counts``: payload_id, n)."""
    status = feed.ingest_status(payloads)
    used = feed.chosen_payloads(payloads).select("payload_id", F.lit(True).alias("_used")).distinct()
    return (status.join(used, "payload_id", "left").join(written_counts, "payload_id", "left")
            .select("payload_id", "source", "endpoint", "series", "year", "round", "outcome",
                    F.coalesce("_used", F.lit(False)).alias("used"),
                    F.when(F.col("_used"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("rows_written")))


def ingest_feed(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Write typed tables and the quarantine below ``out_dir``; return the per-payload report."""
    spark = payloads.sparkSession
    quarantine = feed.payload_outcomes(payloads).where(F.col("outcome") == "failed")
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    counts = []
    for table in feed.TYPED_TABLES:
        rows = feed.tagged_rows(payloads, table)
        path = os.path.join(out_dir, table)
        rows.write.mode("overwrite").partitionBy(*feed.PARTITIONS[table]).parquet(path)
        written = spark.read.schema(rows.schema).parquet(path)  # declared: a table without rows has no file to infer from
        counts.append(written.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n")))
    per_payload = counts[0]
    for c in counts[1:]:
        per_payload = per_payload.unionByName(c)
    per_payload = per_payload.groupBy("payload_id").agg(F.sum("n").alias("n"))
    return payload_report(payloads, per_payload)


def typed_table(spark, out_dir: str, table: str) -> DataFrame:
    """A written typed table (one folder per season) without its payload tag."""
    rows = spark.read.schema(feed.typed_schema(spark, table)).parquet(os.path.join(out_dir, table))
    return rows.select(*feed.TYPED_COLUMNS[table])
