"""Jobs over the published offer and error history.

Each job reads its tables from a tables folder and returns one DataFrame.
Where the result can be stated as plain SQL, a DuckDB query over the same
tables (as views named after them) sits next to the job; the tests run both
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import analytics as an
from farelens.operators import errors as er
from farelens.operators import merge as mg
from farelens.operators import offers as of
from farelens.operators import profile as pr
from farelens.rules import DEFAULT_RULES
from farelens.schemas import OFFER_COLUMNS, OFFER_HISTORY_COLUMNS, OFFER_HISTORY_SCHEMA
from farelens.session import work_dir
from farelens.sources import history as hs
from farelens.sources.tables import read_or_empty, read_table

NEW_RUN_ID = "2026-02-01_09-00-00"
_ROUTES = ", ".join(f"'{r}'" for r in DEFAULT_RULES.published_routes)
_OFFER_COLS = ", ".join(OFFER_COLUMNS)


def _offers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "offer_snapshots")


def _errors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "error_snapshots")


def _stored_order(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


TOP_COUNTS_SQL = """
SELECT vendor, count(*) AS row_count FROM offer_snapshots
GROUP BY vendor ORDER BY row_count DESC, vendor ASC NULLS LAST LIMIT 15
"""


def top_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 most frequent vendor values, exactly as stored."""
    return pr.top_counts(_offers(spark, tables), "vendor", 15)


TOP_SUMS_SQL = """
SELECT route, coalesce(sum(CASE WHEN isnan(price) THEN NULL ELSE price END), 0)::DOUBLE AS price_sum
FROM offer_snapshots GROUP BY route ORDER BY price_sum DESC, route ASC NULLS LAST LIMIT 30
"""


def top_sums(spark: SparkSession, tables: str) -> DataFrame:
    """The 30 routes (as stored) with the largest total offered price."""
    return pr.top_sums(_offers(spark, tables), "route", "price", 30, name="price_sum")


REMOVE_SNAPSHOT_REPEATS_SQL = f"""
SELECT min(run_id) AS run_id, {_OFFER_COLS}, count(*) AS occurrences
FROM offer_snapshots GROUP BY {_OFFER_COLS}
"""


def remove_snapshot_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Offers repeated across cumulative snapshots collapsed to one row with their first run."""
    return an.remove_snapshot_repeats(_offers(spark, tables))


LATEST_RUN_OFFERS_SQL = """
SELECT o.* FROM offer_snapshots o
JOIN (SELECT file_name, max(run_id) AS run_id FROM offer_snapshots GROUP BY file_name) m
  ON o.file_name = m.file_name AND o.run_id = m.run_id
"""


def latest_run_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's offers from the latest run that published it."""
    return an.latest_run_offers(_offers(spark, tables))


CHEAPEST_OFFER_PER_CAPTURE_SQL = """
WITH p AS (SELECT file_name, upper(vendor) AS vendor, price, upper(route) AS route FROM offer_snapshots),
m AS (SELECT file_name, min(price) AS min_price, min(route) AS route,
             count(DISTINCT (vendor, price)) AS offers FROM p GROUP BY file_name)
SELECT m.file_name, m.route, m.min_price,
       list_sort(list_distinct(list(p.vendor) FILTER (WHERE p.price = m.min_price))) AS cheapest_vendors,
       m.offers
FROM m JOIN p USING (file_name) GROUP BY m.file_name, m.route, m.min_price, m.offers
"""


def cheapest_offer_per_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Per capture: lowest price, the vendors offering it, route and distinct offers."""
    return an.cheapest_offer_per_capture(_offers(spark, tables))


VENDOR_CHEAPEST_SHARE_BY_ROUTE_SQL = """
WITH b AS (SELECT file_name, upper(route) AS route, upper(vendor) AS vendor, price
           FROM offer_snapshots WHERE route IS NOT NULL),
cm AS (SELECT file_name, min(price) AS m FROM b GROUP BY file_name),
rc AS (SELECT route, count(DISTINCT file_name) AS captures FROM b GROUP BY route),
w AS (SELECT b.route, b.vendor, count(DISTINCT CASE WHEN b.price = cm.m THEN b.file_name END) AS captures_won
      FROM b JOIN cm USING (file_name) GROUP BY b.route, b.vendor)
SELECT w.route, w.vendor, w.captures_won, rc.captures, w.captures_won / rc.captures AS share
FROM w JOIN rc USING (route)
"""


def vendor_cheapest_share_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """How often each vendor holds the capture's lowest price, per route."""
    return an.vendor_cheapest_share_by_route(_offers(spark, tables))


ROUTE_FARE_BY_ADVANCE_DAYS_SQL = f"""
WITH d AS (SELECT {_OFFER_COLS} FROM offer_snapshots GROUP BY {_OFFER_COLS})
SELECT upper(route) AS route,
       CASE WHEN advance_days IS NULL THEN 'unknown' WHEN advance_days < 0 THEN 'negative'
            WHEN advance_days <= 6 THEN '0-6' WHEN advance_days <= 13 THEN '7-13'
            WHEN advance_days <= 29 THEN '14-29' WHEN advance_days <= 59 THEN '30-59' ELSE '60+' END
         AS advance_bucket,
       count(*) AS offers, min(price) AS min_price, avg(price) AS avg_price
FROM d WHERE route IS NOT NULL GROUP BY 1, 2
"""


def route_fare_by_advance_days(spark: SparkSession, tables: str) -> DataFrame:
    """Fare level per route by booking-window bucket, over distinct offers."""
    return an.route_fare_by_advance_days(_offers(spark, tables))


DAILY_MIN_FARE_BY_ROUTE_SQL = """
SELECT upper(route) AS route, search_date, min(price) AS min_price,
       count(DISTINCT file_name) AS captures, count(DISTINCT upper(vendor)) AS vendors
FROM offer_snapshots WHERE route IS NOT NULL AND search_date IS NOT NULL GROUP BY 1, 2
"""


def daily_min_fare_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest fare per route and search day with capture and vendor counts."""
    return an.daily_min_fare_by_route(_offers(spark, tables))


ERROR_RATE_BY_ROUTE_SQL = """
WITH e AS (SELECT DISTINCT file_name FROM error_snapshots),
o AS (SELECT DISTINCT file_name FROM offer_snapshots),
a AS (SELECT coalesce(e.file_name, o.file_name) AS file_name, e.file_name IS NOT NULL AS is_e,
             o.file_name IS NOT NULL AS is_o FROM e FULL OUTER JOIN o ON e.file_name = o.file_name)
SELECT upper(regexp_extract(file_name, '^[^_.\\-]*', 0)) AS route,
       count(*) FILTER (WHERE is_e) AS error_files, count(*) FILTER (WHERE is_o) AS offer_files,
       count(*) FILTER (WHERE is_e AND is_o) AS both_files,
       (count(*) FILTER (WHERE is_e)) / count(*) AS error_share
FROM a GROUP BY 1
"""


def error_rate_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Per route: failed files, files with offers, both, and the failure share."""
    return an.error_rate_by_route(_errors(spark, tables), _offers(spark, tables))


def approx_top_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 most frequent upper-cased vendors over the whole history."""
    return an.approx_top_vendors(_offers(spark, tables), 15)


def approx_distinct_captures_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct captures per upper-cased route."""
    return an.approx_distinct_captures_by_route(_offers(spark, tables))


def approx_price_quantiles_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th-percentile price per upper-cased route."""
    return an.approx_price_quantiles_by_route(_offers(spark, tables))


FILTER_ROUTES_SQL = f"SELECT * FROM offer_snapshots WHERE upper(route) IN ({_ROUTES})"


def filter_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Offers on the published routes, whatever their letter case."""
    return of.filter_routes(_offers(spark, tables), DEFAULT_RULES.published_routes)


def uppercase_strings(spark: SparkSession, tables: str) -> DataFrame:
    """The error table with every text value upper-cased."""
    return of.uppercase_strings(_errors(spark, tables))


REQUIRE_COMPLETE_SQL = """
SELECT * FROM offer_export_text
WHERE """ + " AND ".join(
    f"regexp_matches(coalesce({c}, ''), '[^\\s\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
    f"\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]')"
    for c in ("file_name", "airline", "flight_type", "flight_date", "search_stamp", "vendor", "price", "route",
              "advance_days", "price_rank", "updated_at"))


def require_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Exported rows whose eleven columns all hold a non-blank value."""
    df = read_table(spark, tables, "offer_export_text")
    return of.require_complete(df, df.columns)


CONFORM_SCHEMA_SQL = """
SELECT NULL::VARCHAR AS run_id, file_name, airline, time1, time2, NULL::VARCHAR AS time3, flight_type,
       flight_date, search_date, vendor, price::DOUBLE AS price, route, NULL::BIGINT AS advance_days, price_rank
FROM offer_snapshots_v1
"""


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Older-layout offers projected onto the current history schema."""
    return of.conform_schema(read_table(spark, tables, "offer_snapshots_v1"), OFFER_HISTORY_SCHEMA)


APPEND_OFFER_HISTORY_SQL = f"""
SELECT * FROM offer_snapshots
UNION ALL
SELECT '{NEW_RUN_ID}' AS run_id, file_name, airline, time1, time2, NULL::VARCHAR AS time3, flight_type,
       flight_date, search_date, vendor, price::DOUBLE AS price, route, NULL::BIGINT AS advance_days, price_rank
FROM offer_snapshots_v1
"""


def append_offer_history(spark: SparkSession, tables: str) -> DataFrame:
    """The history store after appending the conformed older-layout batch as a new run.

    The history is loaded into a store partitioned by run, the batch is
    appended as run 2026-02-01_09-00-00, and the store is read back.
    """
    store = hs.HistoryStore(work_dir(spark, "history"))
    store.append_offers(_offers(spark, tables))
    batch = of.conform_schema(read_table(spark, tables, "offer_snapshots_v1"), OFFER_HISTORY_SCHEMA)
    store.append_offers(batch, run_id=NEW_RUN_ID)
    return store.read_offers(spark).select(*OFFER_HISTORY_COLUMNS)


READ_OFFER_HISTORY_SQL = "SELECT * FROM offer_snapshots"


def read_offer_history(spark: SparkSession, tables: str) -> DataFrame:
    """The offer history written as a store partitioned by run and read back with its fixed schema."""
    store = hs.HistoryStore(work_dir(spark, "history"))
    store.append_offers(_offers(spark, tables))
    store.append_errors(_errors(spark, tables))
    return store.read_offers(spark)


PREVIEW_SQL = ("SELECT run_id, file_name, airline, time1, time2, time3, flight_type, flight_date, "
               "search_date, vendor, price, route FROM offer_snapshots")


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first twelve columns of the offer history."""
    return pr.preview(_offers(spark, tables))


FLAG_ERRORS_IN_BOTH_SQL = """
SELECT e.run_id, e.file_name, e.error_code, e.context, e.page,
       CASE WHEN o.file_name IS NOT NULL THEN 'SIM' ELSE 'NÃO' END AS in_both
FROM error_snapshots e LEFT JOIN (SELECT DISTINCT file_name FROM offer_snapshots) o ON e.file_name = o.file_name
"""


def flag_errors_in_both(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored error with ``in_both`` recomputed against all stored offers."""
    flagged = er.flag_in_both(_errors(spark, tables), _offers(spark, tables))
    return flagged.select("run_id", "file_name", "error_code", "context", "page", "in_both")


PUBLISH_CURRENT_OFFERS_SQL = f"SELECT {_OFFER_COLS} FROM offer_snapshots WHERE upper(route) IN ({_ROUTES})"


def publish_current_offers(spark: SparkSession, tables: str) -> DataFrame:
    """The consolidated current offers, written and read back.

    The history goes into a store, the current offers (published routes)
    overwrite the consolidated dataset and the flagged error history is
    written beside it.
    """
    store = hs.HistoryStore(work_dir(spark, "publish"))
    store.append_offers(_offers(spark, tables))
    store.append_errors(_errors(spark, tables))
    hs.publish_current(store, spark)
    return hs.read_current(store, spark)


WRITE_RUN_SNAPSHOT_SQL = f"""
SELECT '{NEW_RUN_ID}' AS run_id, {_OFFER_COLS} FROM offer_snapshots WHERE upper(route) IN ({_ROUTES})
"""


def write_run_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The cumulative snapshot of published offers for run 2026-02-01_09-00-00, read back
    from its partition (a report of offers and errors is written beside it)."""
    store = hs.HistoryStore(work_dir(spark, "snapshot"))
    published = hs.published_offers(_offers(spark, tables))
    errors = er.flag_in_both(_errors(spark, tables), _offers(spark, tables))
    hs.write_run_snapshot(store, published, errors.select("file_name", "error_code", "context", "page", "in_both"),
                          NEW_RUN_ID)
    snap = read_or_empty(spark, store.snapshots_path, OFFER_HISTORY_SCHEMA).where(F.col("run_id") == NEW_RUN_ID)
    return snap.select("run_id", *OFFER_COLUMNS)


def dedupe_keep_last(spark: SparkSession, tables: str) -> DataFrame:
    """The last stored row for each (file_name, vendor, price)."""
    df = _stored_order(_offers(spark, tables))
    kept = mg.dedupe_keep_last(df, ["file_name", "vendor", "price"], ["_file", "_row"])
    return kept.select(*OFFER_HISTORY_COLUMNS)


def stable_sort(spark: SparkSession, tables: str) -> DataFrame:
    """The history sorted by route, search date and price (nulls last), stored order among ties."""
    df = _stored_order(_offers(spark, tables))
    return mg.stable_sort(df, ["route", "search_date", "price"], ["_file", "_row"]).select(
        *OFFER_HISTORY_COLUMNS, "position")
