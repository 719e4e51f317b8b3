"""Bringing in offers that other tools published: archives of run files and text exports."""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.text import strip_ws
from farelens.operators.offers import advance_days, strict_date, to_internal_names
from farelens.schemas import ERROR_EXPORT_NAMES, OFFER_COLUMNS, OFFER_EXPORT_NAMES, OFFER_SCHEMA
from farelens.session import work_dir
from farelens.sources import history as hs
from farelens.sources import tabular as tb
from farelens.sources.tables import read_table

ERRORS_SUFFIX = "_ERROS.parquet"
RUN_IN_NAME = r"(\d{4}-\d{2}-\d{2}_\d{2}[-:]\d{2}[-:]\d{2})"
NO_RUN = "imported"
# Digits, plain or with a point before every three, then decimals after a comma.
BRAZILIAN_NUMBER = r"^([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?$"
REQUIRED_TEXTS = ("file_name", "airline", "flight_type", "vendor", "route")


def _with_run(rows: DataFrame) -> DataFrame:
    """The run id in each row's file name, with hyphens."""
    run = F.regexp_extract(F.url_decode(F.regexp_replace(F.substring_index(tb.FILE_PATH, "/", -1), r"\+", "%2B")), RUN_IN_NAME, 1)
    return rows.withColumn("run_id", F.when(run == "", F.lit(NO_RUN)).otherwise(F.replace(run, F.lit(":"), F.lit("-"))))


def import_published(spark: SparkSession, folder: str, store: hs.HistoryStore) -> DataFrame:
    """Take over the offer and error files under ``folder`` into the history.

    Files ending in ``_ERROS.parquet`` hold errors, all others offers; both have the original
    column names.  A row's run is the time in its file's name ('imported' without one).  Returns one row
    per file: ``source_file``, ``rows`` and ``reason``, why an unreadable file was left out.
    """
    paths = tb.list_files(spark, folder, "*.parquet", recursive=True)
    counts, reasons = Counter(), {}
    for names, append, errors in ((OFFER_EXPORT_NAMES, store.append_offers, False), (ERROR_EXPORT_NAMES, store.append_errors, True)):
        rows, read = tb.read_parquet_files(spark, [p for p in paths if p.endswith(ERRORS_SUFFIX) == errors])
        reasons |= read.reasons
        if rows is not None:
            append(to_internal_names(_with_run(rows), names))
            counts.update({tb.plain_path(unquote(r[tb.FILE_PATH])): r["count"] for r in rows.groupBy(tb.FILE_PATH).count().collect()})
    store.index_offer_names(spark)
    report = [(path.rsplit("/", 1)[-1], counts[tb.plain_path(path)], reasons.get(path)) for path in paths]
    return spark.createDataFrame(report, "source_file string, rows bigint, reason string")


def read_exported_offers(rows: DataFrame) -> DataFrame:
    """Typed offers from an export in which every value is text, with ``faults``: the columns that can't be read.

    White space around values doesn't count.  Dates are dd/MM/yyyy, the search date is the first one in
    ``search_stamp``, and prices are Brazilian ('1.234,56').  The days in advance are counted
    anew.  Columns that exports lack are null; rows without faults are complete.
    """
    text = {c: strip_ws(F.col(c)) for c in ("price", "price_rank", "flight_date", "search_stamp", *REQUIRED_TEXTS)}
    stamp = F.regexp_extract(text["search_stamp"], "([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    price = F.when(text["price"].rlike(BRAZILIAN_NUMBER), F.translate(text["price"], ",.", ".").try_cast("double"))
    typed: dict[str, Column] = {c: F.upper(text[c]) for c in REQUIRED_TEXTS}
    typed |= {"flight_date": strict_date(text["flight_date"]), "search_date": strict_date(stamp), "price": price,
              "price_rank": F.when(text["price_rank"].rlike("^[0-9]+$"), text["price_rank"].try_cast("long"))}
    named = {"search_date": "search_stamp"}
    faults = F.array_compact(F.array(*(F.when(F.coalesce(value.cast("string"), F.lit("")) == "", F.lit(named.get(c, c))) for c, value in typed.items())))
    offers = {"advance_days": advance_days(typed["flight_date"], typed["search_date"]), **typed}
    columns = [offers.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in OFFER_SCHEMA.fields]
    return rows.select(F.struct("*").alias("exported"), faults.alias("faults"), *columns)


def import_exports(rows: DataFrame, quarantine: str) -> DataFrame:
    """The readable offers of a text export; the other rows are written to ``quarantine`` unchanged, with their ``faults``."""
    read = read_exported_offers(rows)
    broken = read.where(F.size("faults") > 0).select("exported.*", "faults")
    broken.write.mode("overwrite").parquet(quarantine)
    return read.where(F.size("faults") == 0).select(*OFFER_COLUMNS)


def import_offer_exports(spark: SparkSession, tables: str) -> DataFrame:
    """The offers that were exported as text, typed again."""
    return import_exports(read_table(spark, tables, "offer_export_text"), work_dir(spark, "broken-exports"))
