"""Questions about the offer history: cheapest vendors, fare levels, error rates.

Every aggregation here starts by collapsing repeated rows with a partial
(map-side) aggregate, so a capture republished in many cumulative snapshots,
or a hot route, shrinks to a few rows per task before any shuffle.  Doubles
are summed as decimals so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.text import route_from_name
from farelens.schemas import OFFER_COLUMNS
from farelens.session import checkpoint_root

EXACT_SUM = "decimal(38,10)"
LARGEST_EXACT = 1e18


def exact_sum(col: Column) -> Column:
    """Sum doubles through a decimal so the result is independent of row order;
    with values too large for one, as doubles."""
    return F.when(F.max(F.abs(col)) < LARGEST_EXACT, F.try_sum(col.try_cast(EXACT_SUM)).cast("double")).otherwise(F.sum(col))


def exact_avg(col: Column) -> Column:
    return F.when(F.max(F.abs(col)) < LARGEST_EXACT, F.try_avg(col.try_cast(EXACT_SUM)).cast("double")).otherwise(F.avg(col))


def remove_snapshot_repeats(offers: DataFrame, keys: Sequence[str] = OFFER_COLUMNS) -> DataFrame:
    """One row per distinct offer: its first run and how often it occurs."""
    return (offers.groupBy(*keys)
            .agg(F.min("run_id").alias("run_id"), F.count(F.lit(1)).alias("occurrences"))
            .select("run_id", *keys, "occurrences"))


def latest_run_offers(offers: DataFrame, key: str = "file_name") -> DataFrame:
    """Each capture's rows from the latest run that published it.

    The latest run per capture is a partial aggregate; the rows are then
    kept by a semi join on (capture, run), which spreads a capture repeated
    over many runs across partitions.
    """
    latest = offers.groupBy(key).agg(F.max("run_id").alias("run_id"))
    return offers.join(latest, on=[key, "run_id"], how="left_semi").select(*offers.columns)


def cheapest_offer_per_capture(offers: DataFrame) -> DataFrame:
    """Per capture: the lowest price, the vendors offering it, its route and
    the number of distinct (vendor, price) pairs."""
    pairs = (offers.select("file_name", F.upper("vendor").alias("vendor"), "price",
                           F.upper("route").alias("route"))
             .groupBy("file_name", "vendor", "price").agg(F.min("route").alias("route")))
    pairs = pairs.withColumn("min_price", F.min("price").over(Window.partitionBy("file_name")))
    return (pairs.groupBy("file_name")
            .agg(F.min("route").alias("route"), F.first("min_price").alias("min_price"),
                 F.array_sort(F.collect_set(F.when(F.col("price") == F.col("min_price"), F.col("vendor"))))
                 .alias("cheapest_vendors"),
                 F.count(F.lit(1)).alias("offers")))


def vendor_cheapest_share_by_route(offers: DataFrame) -> DataFrame:
    """Per route and vendor: in how many of the route's captures the vendor
    had the capture's lowest price (ties all win)."""
    base = (offers.where(F.col("route").isNotNull())
            .select("file_name", F.upper("route").alias("route"), F.upper("vendor").alias("vendor"), "price")
            .groupBy("file_name", "route", "vendor").agg(F.min("price").alias("best")))
    cap_min = base.groupBy("file_name").agg(F.min("best").alias("capture_min"))
    won = (base.join(cap_min, "file_name")
           .withColumn("won", F.col("best") == F.col("capture_min")))
    per_vendor = won.groupBy("route", "vendor").agg(F.count_if(F.col("won")).alias("captures_won"))
    per_route = base.groupBy("route").agg(F.count_distinct("file_name").alias("captures"))
    return (per_vendor.join(per_route, "route")
            .withColumn("share", F.col("captures_won") / F.col("captures"))
            .select("route", "vendor", "captures_won", "captures", "share"))


def advance_bucket(days: Column) -> Column:
    """Booking-window bucket of an advance in days."""
    return (F.when(days.isNull(), F.lit("unknown"))
            .when(days < 0, F.lit("negative"))
            .when(days <= 6, F.lit("0-6"))
            .when(days <= 13, F.lit("7-13"))
            .when(days <= 29, F.lit("14-29"))
            .when(days <= 59, F.lit("30-59"))
            .otherwise(F.lit("60+")))


def route_fare_by_advance_days(offers: DataFrame) -> DataFrame:
    """Fare level per route and booking-window bucket, over distinct offers."""
    distinct = remove_snapshot_repeats(offers).where(F.col("route").isNotNull())
    return (distinct.select(F.upper("route").alias("route"), advance_bucket(F.col("advance_days")).alias("advance_bucket"),
                            "price")
            .groupBy("route", "advance_bucket")
            .agg(F.count(F.lit(1)).alias("offers"), F.min("price").alias("min_price"),
                 exact_avg(F.col("price")).alias("avg_price")))


def daily_min_fare_by_route(offers: DataFrame) -> DataFrame:
    """Lowest fare per route and search day, with distinct capture and vendor counts."""
    return (offers.where(F.col("route").isNotNull() & F.col("search_date").isNotNull())
            .select(F.upper("route").alias("route"), "search_date", "price", "file_name",
                    F.upper("vendor").alias("vendor"))
            .groupBy("route", "search_date")
            .agg(F.min("price").alias("min_price"), F.count_distinct("file_name").alias("captures"),
                 F.count_distinct("vendor").alias("vendors")))


def error_rate_by_route(errors: DataFrame, offers: DataFrame) -> DataFrame:
    """Per route: files that failed, files with offers, files with both, and
    the share of failed files among all the route's files."""
    names = (errors.select("file_name", F.lit(True).alias("e"), F.lit(False).alias("o"))
             .unionByName(offers.select("file_name", F.lit(False).alias("e"), F.lit(True).alias("o")))
             .groupBy("file_name").agg(F.max("e").alias("e"), F.max("o").alias("o")))
    return (names.withColumn("route", route_from_name(F.col("file_name")))
            .groupBy("route")
            .agg(F.count_if("e").alias("error_files"), F.count_if("o").alias("offer_files"),
                 F.count_if(F.col("e") & F.col("o")).alias("both_files"), F.count(F.lit(1)).alias("_files"))
            .withColumn("error_share", F.col("error_files") / F.col("_files"))
            .select("route", "error_files", "offer_files", "both_files", "error_share"))


def approx_top_vendors(offers: DataFrame, n: int = 15) -> DataFrame:
    """The most frequent upper-cased vendors with their counts.

    Counting per vendor is a partial aggregate whose shuffle carries one row
    per vendor and task, so the count is exact at any history size (which
    is within every error bound).
    """
    return (offers.select(F.upper("vendor").alias("vendor"))
            .groupBy("vendor").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
            .orderBy(F.desc("approx_count"), F.asc_nulls_last("vendor"))
            .limit(n))


def approx_distinct_captures_by_route(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct captures per route (relative error ``rsd``)."""
    return (offers.where(F.col("route").isNotNull())
            .groupBy(F.upper("route").alias("route"))
            .agg(F.approx_count_distinct("file_name", rsd).cast("double").alias("distinct_captures")))


def approx_price_quantiles_by_route(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile price per route (rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (offers.where(F.col("route").isNotNull())
            .groupBy(F.upper("route").alias("route"))
            .agg(q.alias("q"))
            .select("route", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def find_duplicate_captures(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: path, the group's smallest
    path, and the group size.

    Content is reduced to a SHA-256 digest and its length inside the scan, so
    the shuffle carries digests rather than file bytes; the digests are
    checkpointed so the content is read and hashed once for both the group
    counts and the join back to paths.  A group holding a large share of all
    files is split by adaptive skew-join handling.
    """
    checkpoint_root(files.sparkSession)
    keyed = (files.where(F.length("content") > 0)
             .select("path", F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("length"))
             .checkpoint(eager=True))
    groups = (keyed.groupBy("digest", "length")
              .agg(F.min("path").alias("original_path"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return keyed.join(groups, ["digest", "length"]).select("path", "original_path", "copies")
