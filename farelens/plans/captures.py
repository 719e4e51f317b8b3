"""Capture parsing jobs over a capture table.

:func:`parse_inbox` decodes each capture once and runs every extraction step
in that capture's own row; :func:`capture_outputs` turns the parsed rows into
the 13-column offers table and the 5-column error table.  The remaining
functions are the step-by-step views of the same plan, each reading a
tables folder (``capture_files``) and returning one DataFrame.  Catalyst
prunes whatever a view does not select, so each view computes only its own
steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators import errors as er
from farelens.operators import extract as ex
from farelens.operators import offers as of
from farelens.rules import DEFAULT_RULES, Rules
from farelens.schemas import ERROR_COLUMNS
from farelens.sources import captures as cs
from farelens.sources import history as hs
from farelens.sources.tables import table_path

INBOX = "file:/srv/fares/inbox/"
# Columns of a parsed capture that the offer and error tables need; jobs that
# materialise parsed captures keep only these, not the pages and line arrays.
OUTPUT_COLUMNS = ("file_name", "landing_error", "airline", "time1", "time2", "time3", "flight_type",
                  "flight_date_text", "flight_date", "search_date", "route", "ranked", "has_offers", "errors")


def parse_inbox(files: DataFrame, rules: Rules = DEFAULT_RULES, decoder: Callable | None = None,
                keep_undecoded: bool = False) -> DataFrame:
    """Decode and parse captures: one row per decoded capture with its header,
    lines, tagged lines, ranked offers, publishable offers and error rows.
    With ``keep_undecoded``, the others stay too, told by ``decode_error``."""
    decoded = cs.extract_pages(files, decoder)
    if not keep_undecoded:
        decoded = decoded.where(F.col("decoded"))
    return (ex.parse_captures(decoded, rules)
            .transform(of.parse_dates)
            .transform(of.flag_publishable, rules)
            .transform(er.collect_errors))


def capture_outputs(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """The offers and error tables of parsed captures.

    ``in_both`` is 'SIM' when any capture with the same upper-cased file
    name has a publishable offer.  The flag is a window over small
    per-capture rows (name, flag, error array), so the capture text is
    parsed once for both outputs.
    """
    offers = of.offer_rows(parsed, rules)
    name = F.upper(F.col("file_name"))
    flagged = (parsed.select(name.alias("_name"), F.col("has_offers"), F.col("errors"))
               .withColumn("_any", F.max("has_offers").over(Window.partitionBy("_name"))))
    errors = (flagged.select("_any", F.inline_outer("errors"))
              .where(F.col("error_code").isNotNull())
              .withColumn("in_both", F.when(F.col("_any"), F.lit(er.YES)).otherwise(F.lit(er.NO))))
    errors = of.uppercase_strings(errors.select(*ERROR_COLUMNS))
    return offers, errors


def keep_rows(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """``df.where(condition).select(columns)`` for parsed captures.

    A plain filter on a parsed column would be pushed below the parse and
    re-expand every step it depends on; routing the rows through a generator
    keeps the condition above the parse, evaluated on its result.
    """
    row = F.struct(F.lit(True).alias("_keep"), *[F.col(c).alias(c) for c in columns])
    return (df.select(F.inline_outer(F.when(condition, F.array(row))))
            .where(F.col("_keep").isNotNull()).select(*columns))


def with_outcome(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add what came of each capture: ``outcome``, ``reason`` (why it could not be decoded), and how many pages, offers and errors it has."""
    failed = F.col("decode_error").isNotNull()
    count = lambda n: F.when(failed, F.lit(0)).otherwise(n).cast("long")
    return parsed.withColumns({
        "outcome": F.when(failed, F.lit(hs.QUARANTINED)).otherwise(F.lit(hs.PROCESSED)), "reason": F.col("decode_error"),
        "n_pages": F.size("pages").cast("long"), "n_offers": count(of.publishable_count(rules)), "n_errors": count(F.size("errors"))})


def _captures(spark: SparkSession, tables: str) -> DataFrame:
    return cs.read_capture_table(spark, table_path(tables, "capture_files"))


def _parsed(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return parse_inbox(_captures(spark, tables), rules)


def extract_capture_offers(spark: SparkSession, tables: str, inbox: str = INBOX) -> DataFrame:
    """Offers of the inbox captures: one row per vendor price with flight
    header, dates, route and rank, complete rows only, search site removed."""
    parsed = parse_inbox(cs.scan_captures(_captures(spark, tables), inbox))
    return capture_outputs(parsed)[0]


def extract_capture_errors(spark: SparkSession, tables: str, inbox: str = INBOX) -> DataFrame:
    """Error rows of the inbox captures, flagged by whether the file also has offers."""
    parsed = parse_inbox(cs.scan_captures(_captures(spark, tables), inbox))
    return capture_outputs(parsed)[1]


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every capture with its decoded pages, or ``decoded`` false when it cannot be decoded."""
    return cs.extract_pages(_captures(spark, tables)).select("path", "file_name", "pages", "decoded")


ROUTE_FROM_NAME_SQL = """
SELECT path, upper(regexp_extract(regexp_extract(path, '[^/]*$'), '^[^_.\\-]*')) AS route FROM capture_files
"""


def route_from_name(spark: SparkSession, tables: str) -> DataFrame:
    """The route code of every capture file, from its name."""
    files = _captures(spark, tables).select("path").withColumn("file_name", F.substring_index("path", "/", -1))
    return ex.route_from_name(files).select("path", "route")


def assemble_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each decoded capture's pages joined into one text, digits split by a line break glued."""
    return _parsed(spark, tables).select("path", "text")


def split_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's trimmed non-blank lines with their positions."""
    return _parsed(spark, tables).select("path", F.posexplode_outer("all_lines").alias("line_no", "line")).where(F.col("line_no").isNotNull())


def truncate_at_marker(spark: SparkSession, tables: str) -> DataFrame:
    """The lines before the end-of-offers marker, so add-on sections yield no offers."""
    return _parsed(spark, tables).select("path", F.posexplode_outer("lines").alias("line_no", "line")).where(F.col("line_no").isNotNull())


def extract_search_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's search stamp from its first ten remaining lines."""
    return _parsed(spark, tables).select("path", "search_text")


def tag_vendor(spark: SparkSession, tables: str) -> DataFrame:
    """The seller named on each remaining line, if any."""
    return _parsed(spark, tables).select("path", F.inline_outer("tagged")).where(F.col("line_no").isNotNull()).select("path", "line_no", "vendor")


def parse_price(spark: SparkSession, tables: str) -> DataFrame:
    """The Brazilian-real price on each remaining line, if it has a valid one."""
    return _parsed(spark, tables).select("path", F.inline_outer("tagged")).where(F.col("line_no").isNotNull()).select("path", "line_no", "price")


def pair_offers(spark: SparkSession, tables: str) -> DataFrame:
    """One offer per consumed price, paired with the seller named most recently before it."""
    return _parsed(spark, tables).select("path", F.inline_outer("offers")).where(F.col("line_no").isNotNull())


def exclude_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """The paired offers without the search site's own listings."""
    paired = pair_offers(spark, tables)
    return of.exclude_vendors(paired, DEFAULT_RULES.excluded_vendors)


def rank_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Each offer ranked within its capture, cheapest first, ties sharing the lowest rank."""
    return _parsed(spark, tables).select("path", F.inline_outer("ranked")).where(F.col("line_no").isNotNull())


def attach_header(spark: SparkSession, tables: str) -> DataFrame:
    """Each ranked offer with its capture's flight header, search stamp and route."""
    return (of.attach_header(_parsed(spark, tables))
            .select("path", "line_no", "vendor", "price", "airline", "time1", "time2", "time3",
                    "flight_type", "flight_date_text", "search_text", "route"))


def classify_first_page(spark: SparkSession, tables: str) -> DataFrame:
    """The error code of the first first-page rule matching each capture, or null."""
    return _parsed(spark, tables).select("path", "error_code")


def error_context(spark: SparkSession, tables: str) -> DataFrame:
    """The excerpt around the winning rule's match for each error page."""
    return keep_rows(_parsed(spark, tables), F.col("error_code").isNotNull(), ["path", "error_code", "context"])


def classify_landing_page(spark: SparkSession, tables: str) -> DataFrame:
    """Captures showing a site's landing page instead of results."""
    return _parsed(spark, tables).select("path", "landing_error")


def extract_times(spark: SparkSession, tables: str) -> DataFrame:
    """The clock tokens of each capture's header and the first three of them."""
    return _parsed(spark, tables).select("path", "times", "time1", "time2", "time3")


def classify_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's flight type: direct, or the number of connections or stops."""
    return _parsed(spark, tables).select("path", "flight_type")


def detect_airline(spark: SparkSession, tables: str) -> DataFrame:
    """The operating airline named on each capture's first page."""
    return _parsed(spark, tables).select("path", "airline")


def extract_flight_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's outbound flight date as dd/MM/yyyy text."""
    return _parsed(spark, tables).select("path", "flight_date_text")


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each capture's flight date and search date as dates."""
    return _parsed(spark, tables).select("path", "flight_date", "search_date")


def collect_errors(spark: SparkSession, tables: str) -> DataFrame:
    """First-page and landing-page matches as error rows, up to two per capture."""
    return (_parsed(spark, tables).select("path", F.inline_outer("errors"))
            .where(F.col("error_code").isNotNull()))
