"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    The files lie under ``spark.checkpoint.dir``, so a lost executor costs
    nothing that was already computed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
