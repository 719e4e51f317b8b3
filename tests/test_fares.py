"""Fare questions against plain pandas versions on the same rows."""

from __future__ import annotations

import math

import pandas as pd

from farelens.plans import fares

KEYS = ["file_name", "airline", "time1", "time2", "time3", "flight_type", "flight_date", "search_date",
        "vendor", "price", "route", "advance_days", "price_rank"]


def _distinct(tables):
    df = pd.read_parquet(f"{tables}/offer_snapshots.parquet")
    return df.drop_duplicates(KEYS)


def test_fare_drops(spark, tables):
    d = _distinct(tables)
    d = d[d.route.notna() & d.flight_date.notna() & d.search_date.notna()].copy()
    d["route"] = d.route.str.upper()
    daily = d.groupby(["route", "flight_date", "search_date"], as_index=False).price.min().sort_values("search_date")
    want = set()
    for (_, _), g in daily.groupby(["route", "flight_date"]):
        g = g.sort_values("search_date")
        prev = None
        for r in g.itertuples():
            if prev is not None and r.price < prev.price:
                want.add((r.route, r.flight_date, r.search_date, prev.search_date, round(prev.price, 6), round(r.price, 6)))
            prev = r
    got = {(r.route, r.flight_date, r.search_date, r.previous_search_date, round(r.previous_min_price, 6),
            round(r.min_price, 6)) for r in fares.fare_drop_by_flight(spark, tables).collect()}
    assert got == want


def test_vendor_rank_profile(spark, tables):
    d = _distinct(tables)
    d = d[d.route.notna() & d.price_rank.notna()].copy()
    d["last"] = d.groupby("file_name").price_rank.transform("max")
    d["route"], d["vendor"] = d.route.str.upper(), d.vendor.str.upper()
    want = {}
    for (route, vendor), g in d.groupby(["route", "vendor"], dropna=False):
        want[(route, vendor)] = (len(g), int((g.price_rank == 1).sum()), int((g.price_rank <= 3).sum()),
                                 int((g.price_rank == g["last"]).sum()))
    got = {(r.route, r.vendor): (r.offers, r.ranked_first, r.ranked_top3, r.ranked_last)
           for r in fares.vendor_rank_profile_by_route(spark, tables).collect()}
    assert got == want


def test_late_capture_delay_is_consistent(spark, tables):
    rows = fares.late_capture_delay(spark, tables).collect()
    for r in rows:
        assert r.captures > 0 and 0.0 <= r.late_share <= 1.0 and r.max_delay_days >= math.floor(r.avg_delay_days)


def _lower_median(values):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(0.5 * len(ordered))) - 1]


def test_route_price_trend(spark, tables):
    d = _distinct(tables)
    d = d[d.route.notna()].copy()
    d["route"] = d.route.str.upper()
    def first_date(values):
        dates = [v for v in values if v is not None and not pd.isna(v)]
        return min(dates) if dates else None

    caps = d.groupby("file_name").agg(route=("route", "min"), search_date=("search_date", first_date),
                                      min_price=("price", "min")).reset_index()
    caps = caps[caps.search_date.notna()].copy()
    caps["week"] = pd.to_datetime(caps.search_date).dt.to_period("W-SUN").dt.start_time.dt.date
    want = {}
    for (route, week), g in caps.groupby(["route", "week"]):
        want[(route, week)] = (len(g), round(g.min_price.min(), 6), round(_lower_median(list(g.min_price)), 6))
    got = {(r.route, r.week_start): (r.captures, round(r.lowest_fare, 6), round(r.median_fare, 6))
           for r in fares.route_price_trend_by_week(spark, tables).collect()}
    assert got == want


def test_vendor_price_spread(spark, tables):
    d = pd.read_parquet(f"{tables}/offer_snapshots.parquet")
    d["vendor"] = d.vendor.str.upper()
    pairs = d.drop_duplicates(["file_name", "vendor", "price"])
    want = {}
    for name, g in pairs.groupby("file_name"):
        med = _lower_median(list(g.price))
        want[name] = (len(g), round(g.price.min(), 6), round(med, 6))
    got = {r.file_name: (r.offers, round(r.min_price, 6), round(r.median_price, 6))
           for r in fares.vendor_price_spread_by_capture(spark, tables).collect()}
    assert got == want
