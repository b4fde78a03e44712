"""Intermediate tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapdiff.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to a new folder below the checkpoint folder and read back,
    so that later steps and lost executors do not work them out again."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
