"""Fare-monitoring questions beyond the published tables.

All of them start from distinct offers (repeats across cumulative snapshots
collapsed map-side) or from parsed captures, then aggregate; windows run
only over already-aggregated rows whose groups are bounded by the number of
search days of one flight or the offers of one capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators.analytics import exact_avg, remove_snapshot_repeats
from farelens.plans.captures import INBOX, parse_inbox
from farelens.sources.captures import scan_captures
from farelens.sources.tables import read_table

LOCAL_TZ = "America/Sao_Paulo"


def fare_drops(offers: DataFrame) -> DataFrame:
    """Searches where a flight's lowest fare fell below the previous search's.

    A flight is a route and flight date; for each search date the lowest
    price over distinct offers is compared with the lowest price of the
    flight's previous search date.
    """
    daily = (remove_snapshot_repeats(offers)
             .where(F.col("route").isNotNull() & F.col("flight_date").isNotNull() & F.col("search_date").isNotNull())
             .groupBy(F.upper("route").alias("route"), "flight_date", "search_date")
             .agg(F.min("price").alias("min_price")))
    w = Window.partitionBy("route", "flight_date").orderBy("search_date")
    return (daily.withColumn("previous_search_date", F.lag("search_date").over(w))
            .withColumn("previous_min_price", F.lag("min_price").over(w))
            .where(F.col("min_price") < F.col("previous_min_price"))
            .withColumn("drop", F.col("previous_min_price") - F.col("min_price"))
            .withColumn("drop_share", F.col("drop") / F.col("previous_min_price"))
            .select("route", "flight_date", "search_date", "previous_search_date", "previous_min_price",
                    "min_price", "drop", "drop_share"))


def vendor_rank_profile(offers: DataFrame) -> DataFrame:
    """Per route and vendor: distinct offers, and how many ranked first, in the
    top three, or last within their capture."""
    distinct = remove_snapshot_repeats(offers).where(F.col("route").isNotNull() & F.col("price_rank").isNotNull())
    ranked = distinct.withColumn("_last", F.max("price_rank").over(Window.partitionBy("file_name")))
    return (ranked.groupBy(F.upper("route").alias("route"), F.upper("vendor").alias("vendor"))
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_if(F.col("price_rank") == 1).alias("ranked_first"),
                 F.count_if(F.col("price_rank") <= 3).alias("ranked_top3"),
                 F.count_if(F.col("price_rank") == F.col("_last")).alias("ranked_last"))
            .withColumn("first_share", F.col("ranked_first") / F.col("offers")))


MEDIAN_ACCURACY = 10000


def capture_minima(offers: DataFrame) -> DataFrame:
    """Each capture's lowest price over distinct offers, with its route and search date."""
    return (remove_snapshot_repeats(offers).where(F.col("route").isNotNull())
            .groupBy("file_name")
            .agg(F.min(F.upper("route")).alias("route"), F.min("search_date").alias("search_date"),
                 F.min("price").alias("min_price")))


def route_price_trend(offers: DataFrame) -> DataFrame:
    """Per route and week of search (Monday start): captures, the lowest capture
    minimum and the approximate median capture minimum.

    The median is a quantile sketch (bounded memory per group), so a route
    holding a large share of all captures is summarised like any other.
    """
    minima = capture_minima(offers).where(F.col("search_date").isNotNull())
    week = F.date_trunc("week", F.col("search_date")).cast("date")
    return (minima.groupBy("route", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("captures"), F.min("min_price").alias("lowest_fare"),
                 F.percentile_approx("min_price", 0.5, MEDIAN_ACCURACY).alias("median_fare")))


def vendor_price_spread(offers: DataFrame) -> DataFrame:
    """Per capture: the cheapest price, the approximate median over its distinct
    (vendor, price) offers, and how far the median lies above the cheapest."""
    pairs = (offers.select("file_name", F.upper("vendor").alias("vendor"), "price", F.upper("route").alias("route"))
             .groupBy("file_name", "vendor", "price").agg(F.min("route").alias("route")))
    return (pairs.groupBy("file_name")
            .agg(F.min("route").alias("route"), F.count(F.lit(1)).alias("offers"),
                 F.min("price").alias("min_price"),
                 F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("median_price"))
            .withColumn("spread", F.col("median_price") - F.col("min_price"))
            .withColumn("spread_share", F.when(F.col("median_price") > 0, F.col("spread") / F.col("median_price"))))


def capture_delays(parsed: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per route: days between each capture's search date and the local date
    it was last modified (arrived), as count, mean, maximum and late share
    (more than one day)."""
    arrival = F.to_date(F.from_utc_timestamp(F.col("modification_time"), tz))
    delays = parsed.select("route", F.datediff(arrival, F.col("search_date")).alias("delay_days"))
    # Captures without a search date have a null delay, which every aggregate
    # skips; filtering them first would re-run the parse inside the filter.
    return (delays.groupBy("route")
            .agg(F.count("delay_days").alias("captures"), exact_avg(F.col("delay_days")).alias("avg_delay_days"),
                 F.max("delay_days").alias("max_delay_days"),
                 (F.count_if(F.col("delay_days") > 1) / F.count("delay_days")).alias("late_share"))
            .where(F.col("captures") > 0))


_KEYS = ("file_name, airline, time1, time2, time3, flight_type, flight_date, search_date, vendor, price, route, "
         "advance_days, price_rank")

FARE_DROP_BY_FLIGHT_SQL = f"""
WITH d AS (SELECT {_KEYS} FROM offer_snapshots GROUP BY {_KEYS}),
daily AS (SELECT upper(route) AS route, flight_date, search_date, min(price) AS min_price FROM d
          WHERE route IS NOT NULL AND flight_date IS NOT NULL AND search_date IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, lag(search_date) OVER (PARTITION BY route, flight_date ORDER BY search_date) AS previous_search_date,
             lag(min_price) OVER (PARTITION BY route, flight_date ORDER BY search_date) AS previous_min_price FROM daily)
SELECT route, flight_date, search_date, previous_search_date, previous_min_price, min_price,
       previous_min_price - min_price AS drop, (previous_min_price - min_price) / previous_min_price AS drop_share
FROM w WHERE min_price < previous_min_price
"""

VENDOR_RANK_PROFILE_SQL = f"""
WITH d AS (SELECT {_KEYS} FROM offer_snapshots WHERE route IS NOT NULL AND price_rank IS NOT NULL GROUP BY {_KEYS}),
r AS (SELECT *, max(price_rank) OVER (PARTITION BY file_name) AS last_rank FROM d)
SELECT upper(route) AS route, upper(vendor) AS vendor, count(*) AS offers,
       count(*) FILTER (WHERE price_rank = 1) AS ranked_first, count(*) FILTER (WHERE price_rank <= 3) AS ranked_top3,
       count(*) FILTER (WHERE price_rank = last_rank) AS ranked_last,
       (count(*) FILTER (WHERE price_rank = 1)) / count(*) AS first_share
FROM r GROUP BY 1, 2
"""


def fare_drop_by_flight(spark: SparkSession, tables: str) -> DataFrame:
    """Fare drops between consecutive searches of the same flight in the offer history."""
    return fare_drops(read_table(spark, tables, "offer_snapshots"))


def vendor_rank_profile_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """How often each vendor ranks first, top three or last, per route."""
    return vendor_rank_profile(read_table(spark, tables, "offer_snapshots"))


def route_price_trend_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly fare level per route from the offer history."""
    return route_price_trend(read_table(spark, tables, "offer_snapshots"))


def vendor_price_spread_by_capture(spark: SparkSession, tables: str) -> DataFrame:
    """How much the typical vendor price exceeds the cheapest, per capture."""
    return vendor_price_spread(read_table(spark, tables, "offer_snapshots"))


def late_capture_delay(spark: SparkSession, tables: str, inbox: str = INBOX) -> DataFrame:
    """How long inbox captures take to arrive after their search, per route."""
    files = scan_captures(read_table(spark, tables, "capture_files"), inbox)
    return capture_delays(parse_inbox(files))
