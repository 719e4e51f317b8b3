"""Hand-built cases for the operators, including odd and boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.operators import analytics as an
from farelens.operators import errors as er
from farelens.operators import incremental as inc
from farelens.operators import merge as mg
from farelens.operators import offers as of
from farelens.operators import profile as pr
from farelens.plans.captures import capture_outputs, parse_inbox
from farelens.sources.captures import CAPTURE_SCHEMA

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)

# A made-up capture, laid out like a real results page.
WORKED = "\n".join([
    "09/08/2025, 13:13 Resultados",
    "Ida sex., 5 de set. de 2025",
    "LATAM",
    "Voo 08:15 11:20 Direto",
    "Verificando preços e disponibilidade",
    "Skyscanner R$ 480",
    "Max Milhas",
    "R$ 499,90",
    "R$ 520",
    "Decolar R$ 499,90",
    "Kiwi.com",
    "R$ 1.2",
    "34,50 total",
    "Complemente sua viagem",
    "Airbnb R$ 99",
])


def captures(spark, items):
    rows = [(f"file:/in/{name}", T0, len(body.encode() if isinstance(body, str) else body),
             bytearray(body.encode() if isinstance(body, str) else body)) for name, body in items]
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def parsed(spark, items):
    return parse_inbox(captures(spark, items))


def offers_of(spark, text, name="grurec_001.pdf"):
    off, _ = capture_outputs(parsed(spark, [(name, text)]))
    return [tuple(r) for r in off.orderBy("price_rank", "vendor").collect()]


def test_worked_capture(spark):
    rows = offers_of(spark, WORKED)
    head = ("GRUREC_001.PDF", "LATAM", "13:13", "08:15", "11:20", "DIRETO", dt.date(2025, 9, 5), dt.date(2025, 8, 9))
    assert rows == [
        (*head, "DECOLAR", 499.9, "GRUREC", 27, 2),
        (*head, "MAXMILHAS", 499.9, "GRUREC", 27, 2),
        (*head, "KIWI.COM", 1234.5, "GRUREC", 27, 4),
    ]


@pytest.mark.parametrize("line, price", [
    ("R$ 1.234,56", 1234.56), ("R$ 1.234 2 adultos", 12342.0), ("R$ 1,234.56", 1.23456),
    ("R$ 10,00, taxas", None), ("R$ x R$ 10", None), ("sem preço", None), ("R$ 480", 480.0),
])
def test_price_parsing(spark, line, price):
    got = parsed(spark, [("a.pdf", f"Decolar\n{line}")]).select(F.col("tagged")[1]["price"]).first()[0]
    assert got == price


@pytest.mark.parametrize("text, offers", [
    ("Decolar\nR$ 500\n123milhas", [("123milhas", 500123.0)]),
    ("Decolar\nZupper\nR$ 10\nR$ 20", [("zupper", 10.0)]),
    ("Decolar\nR$ ,\nR$ 20", [("decolar", 20.0)]),
    ("R$ 10\nDecolar", []),
    ("Gol Decolar R$ 5", [("gol", 5.0)]),
    ("\n \n", []),
])
def test_pairing(spark, text, offers):
    got = parsed(spark, [("a.pdf", text)]).select(F.col("offers")).first()[0]
    assert [(o["vendor"], o["price"]) for o in got] == offers


def test_ranks_share_lowest(spark):
    got = parsed(spark, [("a.pdf", "Gol R$ 10\nCvc R$ 10\nAzul R$ 12\nTap R$ 9")]).select("ranked").first()[0]
    assert sorted((o["price"], o["price_rank"]) for o in got) == [(9.0, 1), (10.0, 2), (10.0, 2), (12.0, 4)]


@pytest.mark.parametrize("page, kind", [
    ("Voo 08:00 10:00 1 escala", "1 ESCALAS"),
    ("Voo 08:00 10:00 2 paradas ou direto", "DIRETO"),
    ("Voo 08:00 direto", ""),
    ("08:00 10:00 diretoria", ""),
])
def test_stops(spark, page, kind):
    assert parsed(spark, [("a.pdf", page)]).select("flight_type").first()[0] == kind


@pytest.mark.parametrize("page, airline", [("Azul para Angola", "GOL"), ("Air France", ""), ("LATAM e GOL", "GOL")])
def test_airline(spark, page, airline):
    assert parsed(spark, [("a.pdf", page)]).select("airline").first()[0] == airline


@pytest.mark.parametrize("page, text, date", [
    ("Partida 5 de março de 2026", "05/03/2026", dt.date(2026, 3, 5)),
    ("Ida 5 de xyz de 2026", "05/00/2026", None),
    ("nada", "", None),
    ("Ida 31 de fev. de 2026", "31/02/2026", None),
])
def test_flight_date(spark, page, text, date):
    row = parsed(spark, [("a.pdf", page)]).select("flight_date_text", "flight_date").first()
    assert (row[0], row[1]) == (text, date)


def test_route_and_digit_glue(spark):
    row = parsed(spark, [("gru-rec_1.pdf", "1\n2\n3")]).select("route", "text").first()
    assert row["route"] == "GRU" and row["text"] == "12\n3\n"


def test_two_error_rows_and_no_offers(spark):
    text = "Destinos nacionais mais buscados\nPacotes de viagens\n10:00 11:00 Direto\nGol R$ 10"
    off, err = capture_outputs(parsed(spark, [("x_1.pdf", text)]))
    assert off.count() == 0
    got = sorted(tuple(r) for r in err.collect())
    assert got == [("X_1.PDF", "ERRO DE PAGINA", "DESTINOS NACIONAIS MAIS BUSCADOS PACOTES DE VIAGENS 10:00", 1, "NÃO"),
                   ("X_1.PDF", "ERROPAGINADECOLAR", "", 1, "NÃO")]


def test_undecodable_is_quarantined(spark):
    p = parsed(spark, [("bad.pdf", b"\xff\xfe\x00"), ("empty.pdf", b""), ("ok.pdf", "Gol R$ 1")])
    assert [r.file_name for r in p.select("file_name").collect()] == ["ok.pdf"]


def test_flag_in_both_ignores_route_filter(spark):
    errors = spark.createDataFrame([("A.PDF", "E", "", 1, "NÃO"), ("B.PDF", "E", "", 1, "SIM")],
                                   "file_name string, error_code string, context string, page long, in_both string")
    offers = spark.createDataFrame([("A.PDF", "CNFPOA")], "file_name string, route string")
    got = dict(er.flag_in_both(errors, offers).select("file_name", "in_both").collect())
    assert got == {"A.PDF": "SIM", "B.PDF": "NÃO"}


def test_manifest_cutoff_and_names(spark):
    folder = "F"
    rows = [("a", "a/:b?.pdf", [folder], "application/pdf", False, dt.datetime(2025, 8, 26, 17, 0, 0)),
            ("b", "b.pdf", [folder], "application/pdf", False, dt.datetime(2025, 8, 26, 16, 59, 59, 999999)),
            ("c", "c.pdf", None, "application/pdf", False, dt.datetime(2025, 9, 1)),
            ("d", "d.pdf", [folder, "G"], "application/pdf", True, dt.datetime(2025, 9, 1)),
            ("e", "a_b_.pdf", [folder], "application/pdf", False, dt.datetime(2025, 9, 2))]
    listing = spark.createDataFrame(rows, "file_id string, name string, parents array<string>, mime_type string, "
                                          "trashed boolean, created_time timestamp")
    kept = inc.filter_manifest(listing, folder, "2025-08-26T14:00")
    assert sorted(r.file_id for r in kept.collect()) == ["a", "e"]
    seen = spark.createDataFrame([], "file_id string")
    landed = inc.landing_names(inc.unseen_files(kept, seen)).collect()
    assert [(r.landing_name, r.file_id) for r in landed] == [("a_b_.pdf", "e")]


def test_signature_truncates_seconds(spark):
    files = spark.createDataFrame([("p", dt.datetime(2025, 1, 1, 0, 0, 0, 900000), 10)],
                                  "path string, modification_time timestamp, length long")
    state = spark.createDataFrame([("p", "10-1735689600")], "path string, signature string")
    assert inc.changed_files(files, state).count() == 0
    assert inc.changed_files(files, state.limit(0)).count() == 1


def test_mirror_plan_compares_sizes_only(spark):
    remote = spark.createDataFrame([("data/a.csv", "blob", 5), ("data/b.PDF", "blob", None), ("dados/c.csv", "blob", 1),
                                    ("data/d.md", "blob", 1), ("data/e.parquet", "blob", 7), ("data", "tree", None)],
                                   "path string, type string, size long")
    local = spark.createDataFrame([("data/a.csv", 5), ("data/b.PDF", 3), ("data/e.parquet", 8)], "path string, size long")
    got = sorted(tuple(r) for r in inc.mirror_plan(remote, local, "data").collect())
    assert got == [("data/b.PDF", None), ("data/e.parquet", 7)]


def test_upsert_keeps_untouched_paths(spark):
    state = spark.createDataFrame([("a", "1"), ("b", "2")], "path string, signature string")
    batch = spark.createDataFrame([("b", "3"), ("c", "4")], "path string, signature string")
    assert sorted(tuple(r) for r in inc.upsert_signatures(state, batch).collect()) == [("a", "1"), ("b", "3"), ("c", "4")]


def test_dedupe_and_stable_sort_against_brute_force(spark, tables):
    df = spark.read.parquet(f"{tables}/offer_snapshots.parquet")
    ordered = df.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    local = ordered.toPandas().sort_values("_r", kind="stable")
    keys = ["file_name", "vendor", "price"]
    want = local.drop_duplicates(keys, keep="last")
    got = mg.dedupe_keep_last(ordered, keys, ["_f", "_r"]).toPandas()
    assert sorted(got["_r"]) == sorted(want["_r"])
    sorted_got = mg.stable_sort(ordered, ["route", "search_date", "price"], ["_f", "_r"]).toPandas()
    expect = local.sort_values(["route", "search_date", "price"], na_position="last", kind="stable")
    assert list(sorted_got.sort_values("position")["_r"]) == list(expect["_r"])
    assert list(sorted_got.sort_values("position")["position"]) == list(range(len(expect)))


def test_union_widens_types(spark):
    a = spark.createDataFrame([(1, 480.0, dt.date(2025, 1, 2))], "k long, price double, d date")
    b = spark.createDataFrame([(2, 499, "x")], "k long, price long, d string")
    c = spark.createDataFrame([("3", "1,5", None)], "k string, price string, extra string")
    u = mg.union_by_name([a, b, c])
    assert [f.dataType.simpleString() for f in u.schema.fields] == ["string", "string", "string", "string"]
    assert sorted(tuple(r) for r in u.collect()) == [("1", "480.0", "2025-01-02", None), ("2", "499", "x", None),
                                                      ("3", "1,5", None, None)]
    n = mg.union_by_name([a.select("price"), b.select("price")])
    assert n.schema.fields[0].dataType.simpleString() == "double"


def test_numeric_and_timestamp_inference(spark):
    rows = [("1,5", "2", "1.234,56", f"{i + 1:02d}/01/2025" if i < 3 else None) for i in range(39)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert pr.profile_numeric(df) == {"a": "double", "b": "bigint", "c": "string", "d": "string"}
    assert pr.profile_timestamps(df, ["d"]) == {"d": (3, True)}
    forty = spark.createDataFrame(rows + [("1", "2", "3", None)], "a string, b string, c string, d string")
    assert pr.profile_timestamps(forty, ["d"]) == {"d": (3, False)}
    blank = spark.createDataFrame([("1",), ("",)], "a string")
    assert pr.profile_numeric(blank) == {"a": "string"}


def test_top_sums_null_group_is_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 2.0), ("b", float("nan"))], "k string, v double")
    assert [tuple(r) for r in pr.top_sums(df, "k", "v", 30).collect()] == [(None, 2.0), ("a", 0.0), ("b", 0.0)]


def test_approx_bounds(spark, tables):
    df = spark.read.parquet(f"{tables}/offer_snapshots.parquet")
    exact = {r[0]: r[1] for r in df.where(F.col("route").isNotNull())
             .groupBy(F.upper("route")).agg(F.count_distinct("file_name")).collect()}
    for r in an.approx_distinct_captures_by_route(df).collect():
        assert abs(r.distinct_captures - exact[r.route]) <= 0.05 * exact[r.route]
    counts = {r[0]: r[1] for r in df.groupBy(F.upper("vendor")).count().collect()}
    for r in an.approx_top_vendors(df).collect():
        assert abs(r.approx_count - counts[r.vendor]) <= 0.01 * counts[r.vendor]


def test_quantile_rank_bound(spark, tables):
    import math

    df = spark.read.parquet(f"{tables}/offer_snapshots.parquet").where(F.col("route").isNotNull())
    prices = {}
    for r in df.select(F.upper("route").alias("route"), "price").collect():
        prices.setdefault(r.route, []).append(r.price)
    for r in an.approx_price_quantiles_by_route(df).collect():
        ordered = sorted(prices[r.route])
        n = len(ordered)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, p in enumerate(ordered) if p == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_export_names_round_trip(spark, tables):
    from farelens.schemas import ERROR_EXPORT_NAMES, OFFER_EXPORT_NAMES

    offers = spark.read.parquet(f"{tables}/offer_snapshots.parquet")
    errors = spark.read.parquet(f"{tables}/error_snapshots.parquet")
    exported = of.rename_columns(offers, OFFER_EXPORT_NAMES)
    assert "TRECHO" in exported.columns and "Preço" in exported.columns
    assert of.to_internal_names(exported, OFFER_EXPORT_NAMES).columns == offers.columns
    assert "Trecho" in of.rename_columns(errors, ERROR_EXPORT_NAMES).columns
