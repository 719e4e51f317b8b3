"""Capture parsing on invented captures with rows written out by hand."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from farelens.plans import captures as pc
from farelens.sources.captures import CAPTURE_SCHEMA

# Invented result page: two pages, a price split over a line break, an add-on section at the end.
OFFERS = (
    "09/08/2025, 13:13 Resultados\nIda sex., 5 de set. de 2025\nLATAM\nVoo 08:15 11:20 1 escala\n"
    "Verificando preços e disponibilidade\nMax Milhas\nR$ 1.234,56\nDecolar\nR$ 499,90\n"
    "\fKiwi.com\ntexto qualquer\nR$ 7\n10\nR$ 99,00\nComplemente sua viagem\nZupper\nR$ 1,00\n"
)
PLAIN = "Resultados\nVoo 08:15 Direto\nsem ofertas\n"


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(f"{pc.INBOX}{name}", dt.datetime(2025, 9, 1), len(text.encode()), bytearray(text.encode()))
            for name, text in (("gru-rec_1.pdf", OFFERS), ("recgru_2.pdf", PLAIN), ("empty_3.pdf", ""))]
    return pc.parse_inbox(spark.createDataFrame(rows, CAPTURE_SCHEMA)).cache()


def _one(parsed, name, *columns):
    return tuple(parsed.where(F.col("path").endswith(name)).select(*columns).first())


def test_header_fields(parsed):
    assert _one(parsed, "gru-rec_1.pdf", "time1", "time2", "time3", "flight_type", "airline", "flight_date_text", "search_text", "route") == (
        "13:13", "08:15", "11:20", "1 ESCALAS", "LATAM", "05/09/2025", "09/08/2025, 13:13", "GRU")
    assert _one(parsed, "gru-rec_1.pdf", "flight_date", "search_date") == (dt.date(2025, 9, 5), dt.date(2025, 8, 9))
    assert _one(parsed, "recgru_2.pdf", "time1", "time2", "flight_type", "airline", "flight_date_text", "route") == ("08:15", None, "", "", "", "RECGRU")


def test_lines_stop_at_the_add_on_section(parsed):
    lines, = _one(parsed, "gru-rec_1.pdf", "lines")
    assert lines[5:] == ["Max Milhas", "R$ 1.234,56", "Decolar", "R$ 499,90", "Kiwi.com", "texto qualquer", "R$ 710", "R$ 99,00"]
    every, = _one(parsed, "gru-rec_1.pdf", "all_lines")
    assert every[len(lines):] == ["Complemente sua viagem", "Zupper", "R$ 1,00"]


def test_prices_pair_with_the_vendor_named_before(parsed):
    offers = parsed.where(F.col("path").endswith("gru-rec_1.pdf")).select(F.inline("ranked")).collect()
    assert sorted((r.line_no, r.vendor, r.price, r.price_rank) for r in offers) == [
        (6, "maxmilhas", 1234.56, 3), (8, "decolar", 499.9, 1), (11, "kiwi.com", 710.0, 2)]
    assert parsed.where(F.col("path").endswith("recgru_2.pdf")).select(F.inline("ranked")).count() == 0


def test_undecodable_captures_are_left_out(parsed):
    assert parsed.count() == 2


def test_cutoffs_and_local_times_ignore_the_session_zone(spark):
    from farelens.operators.incremental import filter_manifest
    from farelens.sources.files import file_inventory

    listing = spark.sql("""SELECT 'a' AS file_id, array('f') AS parents, 'application/pdf' AS mime_type, false AS trashed,
                           timestamp_seconds(1756227600 + id) AS created_time FROM range(-1, 1)""")  # 2025-08-26 17:00 UTC
    files = spark.sql("SELECT '/in/x' AS path, timestamp_seconds(1756227600) AS modification_time, 2048L AS length")
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert filter_manifest(listing, "f", "2025-08-26 14:00").count() == 1
            assert file_inventory(files, "/in").first().modified_local == "2025-08-26 14:00:00"
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_number_texts_and_large_sums(spark):
    from farelens.operators.merge import union_by_name
    from farelens.operators.profile import profile_numeric, top_sums

    mixed = union_by_name([spark.sql("SELECT 12345678.9D AS v"), spark.sql("SELECT 'x' AS v")])
    assert {r.v for r in mixed.collect()} == {"12345678.9", "x"}
    assert profile_numeric(spark.createDataFrame([("12\n",)], "v string")) == {"v": "string"}
    assert top_sums(spark.sql("SELECT 'k' AS k, 1.5e29D AS v"), "k", "v").first()[1] == 1.5e29


def test_long_pages_without_digits_are_read_once(spark):
    # A made-up page that names the outbound word very often before its date.
    page = "ida volta " * 40_000 + "5 ida sex., 7 de set. de 2025\n"
    files = spark.createDataFrame([(f"{pc.INBOX}grurec_1.pdf", dt.datetime(2025, 9, 1), len(page), bytearray(page.encode()))], CAPTURE_SCHEMA)
    began = time.monotonic()
    assert [r.flight_date for r in pc.parse_inbox(files).select("flight_date").collect()] == [dt.date(2025, 9, 7)]
    assert time.monotonic() - began < 30
