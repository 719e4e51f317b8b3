"""One stored copy of every distinct offer, kept up to date run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.schemas import OFFER_COLUMNS, OFFER_SCHEMA
from farelens.session import work_dir
from farelens.sources.history import write_partition
from farelens.sources.tables import read_or_empty, read_table

# Merged offers lie in one part per search date: a run mostly holds recent searches, so few parts change.
PART = "search_day"
NO_DAY = "none"
MERGED_SCHEMA = T.StructType([*OFFER_SCHEMA.fields, T.StructField("run_id", T.StringType()), T.StructField("previous_run", T.StringType()), T.StructField(PART, T.StringType())])


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct offer with the latest run that has it (``run_id``) and the one before, as far as that is known."""
    return read_or_empty(spark, path, MERGED_SCHEMA).select(*OFFER_COLUMNS, "run_id", "previous_run")


def _parted(offers: DataFrame) -> DataFrame:
    return offers.withColumn(PART, F.coalesce(F.col("search_date").cast("string"), F.lit(NO_DAY)))


def merge_all(history: DataFrame, path: str) -> None:
    """Store the distinct offers of all runs anew."""
    merged = history.groupBy(*OFFER_COLUMNS).agg(F.max("run_id").alias("run_id"))
    write_partition(_parted(merged.withColumn("previous_run", F.lit(None).cast("string"))), path, PART, mode="static")


def merge_run(spark: SparkSession, offers: DataFrame, run_id: str, path: str) -> DataFrame:
    """Add a run, newer than those merged so far, and return its distinct offers with ``previous_run``, null for new ones.

    Only the parts that hold the run's search dates are read and written.  Adding the latest run again changes nothing.
    """
    new = _parted(offers.select(*OFFER_COLUMNS).distinct()).withColumn("run_id", F.lit(run_id))
    parts = [r[0] for r in new.select(PART).distinct().collect()]
    old = read_or_empty(spark, path, MERGED_SCHEMA).where(F.col(PART).isin(parts))
    before = F.when(F.col("run_id") == run_id, F.col("previous_run")).otherwise(F.col("run_id"))
    rows = old.select(*OFFER_COLUMNS, PART, "run_id", before.alias("before"), "previous_run").unionByName(new, allowMissingColumns=True)
    latest = F.max("run_id").alias("run_id")
    merged = rows.groupBy(*OFFER_COLUMNS, PART).agg(latest, F.max("before").alias("before"), F.max("previous_run").alias("previous_run"))
    touched = F.col("run_id") == run_id
    merged = merged.select(*OFFER_COLUMNS, "run_id", F.when(touched, F.col("before")).otherwise(F.col("previous_run")).alias("previous_run"), PART)
    staged = work_dir(spark, "merged-run")
    merged.write.parquet(staged)
    merged = spark.read.schema(merged.schema).parquet(staged)
    write_partition(merged, path, PART)
    return merged.where(touched).select(*OFFER_COLUMNS, "previous_run")


def update_merged_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all runs but the newest, then add the newest and show which of its offers are new."""
    history, path = read_table(spark, tables, "offer_snapshots"), work_dir(spark, "merged-offers")
    newest = history.agg(F.max("run_id")).first()[0]
    merge_all(history.where(F.col("run_id") != newest), path)
    return merge_run(spark, history.where(F.col("run_id") == newest), newest, path)


UPDATE_MERGED_OFFERS_SQL = f"""
WITH newest AS (SELECT max(run_id) AS run FROM offer_snapshots),
runs AS (SELECT DISTINCT {", ".join(OFFER_COLUMNS)}, run_id FROM offer_snapshots),
offers AS (SELECT {", ".join(OFFER_COLUMNS)}, max(run_id) FILTER (WHERE run_id < newest.run) AS previous_run, max(run_id) AS last_run, any_value(newest.run) AS newest_run
           FROM runs, newest GROUP BY {", ".join(OFFER_COLUMNS)})
SELECT {", ".join(OFFER_COLUMNS)}, previous_run FROM offers WHERE last_run = newest_run
"""
