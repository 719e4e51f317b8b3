"""Error rows: failed captures and whether their files also yielded offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_ROW_FIELDS = ("file_name", "error_code", "context", "page")
YES, NO = "SIM", "NÃO"


def collect_errors(df: DataFrame) -> DataFrame:
    """``errors``: up to two error rows per capture, both on page 1.

    One for a first-page rule match (with its context) and one for a
    landing-page match (with an empty context).
    """
    first = F.struct(F.col("file_name").alias("file_name"), F.col("error_code").alias("error_code"),
                     F.col("context").alias("context"), F.lit(1).cast("long").alias("page"))
    landing = F.struct(F.col("file_name").alias("file_name"), F.col("landing_error").alias("error_code"),
                       F.lit("").alias("context"), F.lit(1).cast("long").alias("page"))
    rows = F.filter(F.array(first, landing), lambda e: e["error_code"].isNotNull())
    return df.withColumn("errors", rows)


def flag_in_both(errors: DataFrame, offers: DataFrame, key: str = "file_name") -> DataFrame:
    """Set ``in_both`` to 'SIM' when the error's file has at least one offer.

    The offer side is reduced to its distinct file names first (a partial
    aggregate, so files repeated across many runs collapse before the
    shuffle); the join is a left outer join on the exact name.
    """
    names = offers.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn("_has", F.lit(True))
    flagged = errors.drop("in_both").join(names, on=key, how="left")
    return flagged.withColumn("in_both", F.when(F.col("_has"), F.lit(YES)).otherwise(F.lit(NO))).drop("_has")
