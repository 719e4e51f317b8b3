"""Named Parquet tables in a folder, and reads that tolerate a missing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset with a fixed schema; a dataset that does not exist yet
    reads as zero rows with that schema instead of failing."""
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
        df.schema  # resolve now so a missing path is caught here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
