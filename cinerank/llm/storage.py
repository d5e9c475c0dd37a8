"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinerank.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work nor lose it with an executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
