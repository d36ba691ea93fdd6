"""Small intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pitwall.session import job_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table written below the session's workspace.

    Unlike a checkpoint, a table has a known size when a later join is planned,
    so Spark sends it to all tasks if it is small and shuffles it otherwise.
    """
    path = job_dir(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
