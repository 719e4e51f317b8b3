"""Per-capture text extraction.

Each function takes a DataFrame with one row per decoded capture and adds
columns.  All of them are narrow: a capture's pages, lines and offers live in
arrays inside its own row, so extraction, vendor-price pairing and ranking
never shuffle.  Functions that need page 1 expect ``pages``; functions that
need lines expect the columns added by :func:`assemble_text`,
:func:`split_lines` and :func:`truncate_at_marker`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import text as tx
from farelens.rules import DEFAULT_RULES, Rules


def _page1() -> Column:
    return F.get(F.col("pages"), 0)


def classify_first_page(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``error_code``: the code of the first first-page rule matching page 1.

    Rules are tried in priority order, case-insensitively; where the match
    lies does not matter.  A match does not stop offer extraction.
    """
    codes = F.array(*[F.lit(code) for _, code in rules.first_page_rules])
    return (df.withColumn("error_rule", tx.first_rule_index(_page1(), rules.first_page_rules))
            .withColumn("error_code", F.get(codes, F.col("error_rule"))))


def error_context(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``context``: the winning rule's first match with up to 25 characters
    around it, LF turned into spaces and white space stripped."""
    branches = [F.when(F.col("error_rule") == i, tx.excerpt(_page1(), pattern, rules.context_radius))
                for i, (pattern, _) in enumerate(rules.first_page_rules)]
    raw = F.coalesce(*branches)
    return df.withColumn("context", tx.strip_ws(F.translate(raw, "\n", " ")))


def classify_landing_page(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``landing_error``: set when page 1 is a site's landing page.

    A match voids the capture's flight header, so none of its offers is
    complete enough to publish.
    """
    return df.withColumn("landing_error", tx.first_rule(_page1(), rules.landing_page_rules))


def extract_times(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``header`` (page 1 up to the end-of-header marker), every clock token
    in it as ``times``, and the first three as ``time1``..``time3``."""
    out = (df.withColumn("header", tx.upto_first(_page1(), rules.header_end_marker))
           .withColumn("times", F.regexp_extract_all(F.col("header"), F.lit("(?U)" + rules.clock), 0)))
    for i in range(3):
        out = out.withColumn(f"time{i + 1}", F.get(F.col("times"), i))
    return out


def classify_stops(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``flight_type`` from the 200 characters after the header's second clock token."""
    after_second = rf"(?sUd)^(?:.*?{rules.clock}){{2}}(.{{0,{rules.stops_window}}})"
    window = F.lower(F.regexp_extract(F.col("header"), after_second, 1))
    connections = F.regexp_extract(window, rules.connections, 1)
    stops = F.regexp_extract(window, rules.stops, 1)
    kind = (F.when(F.size("times") < 2, F.lit(""))
            .when(window.rlike(rules.direct), F.lit("DIRETO"))
            .when(connections != "", F.concat(connections, F.lit(" ESCALAS")))
            .when(stops != "", F.concat(stops, F.lit(" PARADAS")))
            .otherwise(F.lit("")))
    return df.withColumn("flight_type", kind)


def detect_airline(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``airline``: the first airline, in priority order, named anywhere on
    page 1 (as a substring of the lower-cased page), upper-cased; '' if none."""
    low = F.lower(_page1())
    found = [F.when(F.instr(low, name) > 0, F.lit(name.upper())) for name in rules.airlines]
    return df.withColumn("airline", F.coalesce(*found, F.lit("")))


def extract_flight_date(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``flight_date_text``: the first outbound date on page 1 as dd/MM/yyyy.

    The month is looked up by its first three letters; an unknown month gives
    '00'.  No match gives ''.
    """
    found = F.col("_date_match")
    day = F.regexp_extract(found, rules.flight_date, 1)
    word = F.regexp_extract(found, rules.flight_date, 2)
    year = F.regexp_extract(found, rules.flight_date, 3)
    month = F.array_position(F.array(*[F.lit(m) for m in rules.months]), F.substring(word, 1, 3))
    text = F.concat_ws("/", F.lpad(day, 2, "0"), F.lpad(month.cast("string"), 2, "0"), year)
    return (df.withColumn("_date_match", F.regexp_extract(F.lower(_page1()), rules.flight_date, 0))
            .withColumn("flight_date_text", F.when(found != "", text).otherwise(F.lit("")))
            .drop("_date_match"))


def assemble_text(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``text``: every page followed by LF, with each digit-LF-digit glued.

    Matches do not overlap ('1\\n2\\n3' becomes '12\\n3'), and page breaks are
    glued too when one page ends and the next starts with a digit.
    """
    joined = F.concat(F.array_join(F.col("pages"), "\n"), F.lit("\n"))
    if rules.glue_digits:
        joined = F.regexp_replace(joined, r"(?U)(\d)\n(\d)", "$1$2")
    return df.withColumn("text", joined)


def split_lines(df: DataFrame) -> DataFrame:
    """``all_lines``: the trimmed, non-blank lines of ``text``."""
    return df.withColumn("all_lines", tx.split_lines(F.col("text")))


def truncate_at_marker(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``lines``: ``all_lines`` before the first line holding the end-of-offers marker."""
    marker = rules.offers_end_marker
    hits = F.transform(F.col("all_lines"), lambda line: F.instr(F.lower(line), marker) > 0)
    cut = F.col("_cut")
    return (df.withColumn("_cut", F.array_position(hits, True))
            .withColumn("lines", F.when(cut > 0, F.slice(F.col("all_lines"), 1, cut - 1))
                        .otherwise(F.col("all_lines")))
            .drop("_cut"))


def extract_search_time(df: DataFrame, rules: Rules = DEFAULT_RULES, supplied: Column | None = None) -> DataFrame:
    """``search_text``: the first search stamp in the first ten remaining lines.

    A ``supplied`` value, when given and not null, wins.
    """
    head = F.slice(F.col("lines"), 1, rules.search_stamp_lines)
    found = F.filter(F.transform(head, lambda line: F.regexp_extract(line, rules.search_stamp, 1)),
                     lambda s: s != "")
    value = F.get(found, 0)
    if supplied is not None:
        value = F.coalesce(supplied, value)
    return df.withColumn("search_text", value)


def tag_lines(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``tagged``: for every remaining line, its position, vendor and price.

    Lambdas evaluate an expression once for each place that names it, so
    each line is searched in a first pass and a second one checks what was found.
    """
    found = F.transform(F.col("lines"), lambda line, i: F.struct(
        i.alias("line_no"),
        tx.vendor_text(line, rules.vendors).alias("vendor"),
        tx.price_text(line, rules.price).alias("price")))
    tagged = F.transform(found, lambda x: F.struct(
        x["line_no"].alias("line_no"),
        tx.filled(x["vendor"]).alias("vendor"),
        tx.price_value(x["price"]).alias("price")))
    return df.withColumn("tagged", tagged)


def pair_offers(df: DataFrame) -> DataFrame:
    """``offers``: one (line_no, vendor, price) per consumed price.

    A fold over the tagged lines keeps a pending vendor: a line's vendor
    replaces it, then a valid price consumes it and emits an offer.  A line
    whose price does not parse leaves the vendor pending; a price with
    nothing pending is ignored.
    """
    empty = F.filter(F.col("tagged"), lambda t: F.lit(False))
    start = F.struct(F.lit(None).cast("string").alias("pending"), empty.alias("offers"))

    def step(acc: Column, t: Column) -> Column:
        pending = F.coalesce(t["vendor"], acc["pending"])
        emit = t["price"].isNotNull() & pending.isNotNull()
        offer = F.struct(t["line_no"].alias("line_no"), pending.alias("vendor"), t["price"].alias("price"))
        return F.struct(F.when(~emit, pending).alias("pending"),
                        F.when(emit, F.concat(acc["offers"], F.array(offer))).otherwise(acc["offers"]).alias("offers"))

    return df.withColumn("offers", F.aggregate(F.col("tagged"), start, step, lambda acc: acc["offers"]))


def rank_prices(df: DataFrame) -> DataFrame:
    """``ranked``: ``offers`` with ``price_rank``, 1 plus the number of cheaper
    offers of the same capture (ties share the lowest rank: 10, 10, 12 give
    1, 1, 3).  Ranks are taken before any vendor is removed.

    The offers are sorted by price inside the row and a fold hands each run
    of equal prices the position of its first member, so ranking needs no
    shuffle.
    """
    def by_price(o: Column) -> Column:
        return F.struct(o["price"].alias("price"), o["line_no"].alias("line_no"), o["vendor"].alias("vendor"))

    def ranked_offer(o: Column, rank: Column) -> Column:
        return F.struct(o["line_no"].alias("line_no"), o["vendor"].alias("vendor"), o["price"].alias("price"),
                        rank.cast("long").alias("price_rank"))

    ordered = F.array_sort(F.transform(F.col("offers"), by_price))
    empty = F.filter(F.transform(F.col("offers"), lambda o: ranked_offer(o, F.lit(0))), lambda o: F.lit(False))
    start = F.struct(empty.alias("out"), F.lit(None).cast("double").alias("prev"),
                     F.lit(0).cast("long").alias("rank"), F.lit(0).cast("long").alias("seen"))

    def step(acc: Column, o: Column) -> Column:
        rank = F.when((acc["seen"] > 0) & (o["price"] == acc["prev"]), acc["rank"]).otherwise(acc["seen"] + 1)
        return F.struct(F.concat(acc["out"], F.array(ranked_offer(o, rank))).alias("out"),
                        o["price"].alias("prev"), rank.alias("rank"), (acc["seen"] + 1).alias("seen"))

    return df.withColumn("ranked", F.aggregate(ordered, start, step, lambda acc: acc["out"]))


def route_from_name(df: DataFrame) -> DataFrame:
    """``route``: the capture's file name up to its first '_', '.' or '-', upper-cased."""
    return df.withColumn("route", tx.route_from_name(F.col("file_name")))


def parse_captures(decoded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run every page-1 and line extraction step over decoded captures."""
    return (decoded
            .transform(classify_first_page, rules)
            .transform(error_context, rules)
            .transform(classify_landing_page, rules)
            .transform(extract_times, rules)
            .transform(classify_stops, rules)
            .transform(detect_airline, rules)
            .transform(extract_flight_date, rules)
            .transform(assemble_text, rules)
            .transform(split_lines)
            .transform(truncate_at_marker, rules)
            .transform(extract_search_time, rules)
            .transform(tag_lines, rules)
            .transform(pair_offers)
            .transform(rank_prices)
            .transform(route_from_name))
