"""The measure engine against a plain-Python evaluation of the same small fact.

The rows are built here: a few orders across a leap year and the year after,
NULL categories, a zero-sales line, repeated order ids and products, and one
group whose only rows lie in the prior year.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import measures as M
from ledgerlens.operators.time_intelligence import measures_in_range

D = dt.date
ROWS = [
    # order_id, product_id, date, category, country, sales, cost
    (1, 10, D(2020, 2, 27), "Bikes", "US", "100.00", "60.00"),
    (1, 11, D(2020, 2, 27), "Bikes", "US", "50.00", "20.00"),
    (2, 10, D(2020, 2, 28), "Bikes", "CA", "80.00", "90.00"),
    (3, 12, D(2020, 2, 29), None, "US", "30.00", "10.00"),
    (4, 10, D(2020, 3, 10), "Bikes", "US", "0.00", "5.00"),
    (5, 13, D(2020, 3, 20), "Clothing", "CA", "12.50", "7.25"),
    (5, 13, D(2020, 4, 28), "Clothing", "CA", "6.00", "2.00"),
    (6, 10, D(2020, 7, 1), "Clothing", "FR", "40.00", "10.00"),
    (7, 11, D(2021, 2, 27), "Bikes", "US", "70.00", "30.00"),
    (7, 10, D(2021, 2, 27), "Bikes", "US", "20.00", "20.00"),
    (8, 12, D(2021, 2, 28), "Bikes", "CA", "15.00", "5.00"),
    (9, 13, D(2021, 3, 10), None, "US", "9.99", "1.00"),
    (10, 10, D(2021, 3, 25), "Clothing", "CA", "22.00", "30.00"),
    (10, 10, D(2021, 3, 25), "Clothing", "CA", "22.00", "30.00"),
]


@pytest.fixture(scope="module")
def fact(spark):
    df = spark.createDataFrame(
        [(o, p, dt.datetime.combine(d, dt.time()), c, k, Decimal(s), Decimal(t))
         for o, p, d, c, k, s, t in ROWS],
        "order_id int, product_id int, order_date timestamp, product_category string, "
        "country_region string, sales_amount decimal(38,6), total_cost decimal(38,6)")
    return df


def _prior(day: dt.date) -> dt.date:
    try:
        return day.replace(year=day.year - 1)
    except ValueError:
        return day.replace(year=day.year - 1, day=28)


def _is_leap(y: int) -> bool:
    return y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)


def brute_force(by, date_ok=lambda d: True, row_ok=lambda r: True, all_periods=False):
    """Sales, prior-year sales and growth per group, straight from the definitions."""
    lo = min(r[2].year for r in ROWS)
    hi = max(r[2].year for r in ROWS)
    days = [D(lo, 1, 1) + dt.timedelta(n) for n in range((D(hi, 12, 31) - D(lo, 1, 1)).days + 1)]
    selected = [d for d in days if date_ok(d)]
    rows = [r for r in ROWS if row_ok(r)]

    def attr(name, d, r):
        return {"order_year": d.year, "order_month": d.month, "day": d.day,
                "product_category": r[3] if r else None, "country_region": r[4] if r else None}[name]

    date_by = [b for b in by if b in ("order_year", "order_month", "day")]
    other_by = [b for b in by if b not in date_by]
    current = defaultdict(Decimal)
    seen = set()
    sel = set(selected)
    for r in rows:
        if r[2] in sel:
            key = tuple(attr(b, r[2], r) for b in by)
            current[key] += Decimal(r[5])
            seen.add(key)
    # prior dates per calendar group
    groups = defaultdict(set)
    for d in selected:
        groups[tuple(attr(b, d, None) for b in date_by)].add(d)
    prior_dates = {}
    for g, ds in groups.items():
        p = {_prior(d) for d in ds}
        for y in {d.year for d in ds}:
            if D(y, 2, 27) in ds and D(y, 2, 28) in ds and _is_leap(y - 1):
                p.add(D(y - 1, 2, 29))
        prior_dates[g] = p
    prior = defaultdict(Decimal)
    prior_seen = set()
    for g, ps in prior_dates.items():
        for r in rows:
            if r[2] in ps:
                other = tuple(attr(b, r[2], r) for b in other_by)
                full = dict(zip(date_by, g)) | dict(zip(other_by, other))
                key = tuple(full[b] for b in by)
                prior[key] += Decimal(r[5])
                prior_seen.add(key)
    keys = seen | prior_seen
    if all_periods:
        keys = set(groups)
    out = {}
    for k in keys:
        cur = current[k] if k in seen else None
        last = prior[k] if k in prior_seen else None
        growth = 0.0 if not last else (float(cur or 0) - float(last)) / float(last)
        out[k] = (cur, last, growth)
    return out


def _as_dict(df, by):
    got = {}
    for r in df.collect():
        got[tuple(r[b] for b in by)] = (r["total_sales"], r["sales_last_year"], r["yoy_growth"])
    return got


def _assert_same(got, want):
    assert set(got) == set(want)
    for k, (cur, last, growth) in want.items():
        g = got[k]
        assert (g[0] is None) == (cur is None) and (cur is None or g[0] == cur), k
        assert (g[1] is None) == (last is None) and (last is None or g[1] == last), k
        assert g[2] == pytest.approx(growth), k


MEASURES = ["total_sales", "sales_last_year", "yoy_growth"]


def test_month_to_date_against_same_days_a_year_earlier(fact):
    by = ["order_year", "order_month"]
    got = _as_dict(M.evaluate(fact, MEASURES, by, date_filter=F.col("day") <= 15), by)
    _assert_same(got, brute_force(by, date_ok=lambda d: d.day <= 15))


def test_whole_february_takes_the_leap_day(fact):
    by = ["order_year", "order_month"]
    got = _as_dict(M.evaluate(fact, MEASURES, by, date_filter=F.col("month") == 2), by)
    want = brute_force(by, date_ok=lambda d: d.month == 2)
    _assert_same(got, want)
    # 2021-02 holds 27 and 28 February, so all of February 2020, 29th included, is its prior year.
    assert got[(2021, 2)][1] == Decimal("260.00")


def test_single_day_maps_to_single_day(fact):
    by = ["order_year", "order_month", "day"]
    only = F.col("date") == F.lit("2021-02-28").cast("date")
    got = _as_dict(M.evaluate(fact, MEASURES, by, date_filter=only), by)
    _assert_same(got, brute_force(by, date_ok=lambda d: d == D(2021, 2, 28)))
    assert got[(2021, 2, 28)][1] == Decimal("80.00")


def test_slice_by_category_with_null_group_and_prior_only_groups(fact):
    by = ["product_category", "order_year"]
    got = _as_dict(M.evaluate(fact, MEASURES, by), by)
    want = brute_force(by)
    _assert_same(got, want)
    assert (None, 2021) in got and (None, 2020) in got


def test_row_filter_applies_to_both_years(fact):
    by = ["country_region", "order_year"]
    got = _as_dict(M.evaluate(fact, MEASURES, by, row_filter=F.col("country_region") != "FR"), by)
    _assert_same(got, brute_force(by, row_ok=lambda r: r[4] != "FR"))


def test_every_period_of_the_calendar(fact):
    by = ["order_year", "order_month"]
    df = M.evaluate(fact, MEASURES, by, all_periods=True)
    got = _as_dict(df, by)
    assert len(got) == 24
    _assert_same(got, brute_force(by, all_periods=True))


def test_distinct_counts_and_ratios(fact):
    by = ["order_year"]
    rows = {r["order_year"]: r for r in M.evaluate(fact, M.MEASURES, by).collect()}
    for year in (2020, 2021):
        mine = [r for r in ROWS if r[2].year == year]
        sales = sum(Decimal(r[5]) for r in mine)
        cost = sum(Decimal(r[6]) for r in mine)
        orders = len({r[0] for r in mine})
        got = rows[year]
        assert got["total_sales"] == sales and got["total_cost"] == cost
        assert got["gross_profit"] == sales - cost
        assert got["profit_margin"] == pytest.approx(float(sales - cost) / float(sales))
        assert got["order_count"] == orders
        assert got["unique_products_sold"] == len({r[1] for r in mine})
        assert got["average_order_value"] == pytest.approx(float(sales) / orders)


def test_unknown_measure_is_refused(fact):
    with pytest.raises(ValueError):
        M.evaluate(fact, ["revenue"], ["order_year"])


@pytest.mark.parametrize("start,end", [
    (None, None), (D(2021, 2, 27), D(2021, 2, 28)), (D(2021, 2, 28), D(2021, 3, 10)), (D(2022, 2, 1), D(2022, 3, 31)),
    (D(2020, 2, 28), D(2020, 2, 29)), (D(2030, 1, 1), D(2030, 1, 2)),
    (D(2021, 4, 29), D(2021, 4, 30))])
def test_measures_between_two_dates(fact, start, end):
    row = measures_in_range(fact, start, end).first()
    last = end or max(r[2] for r in ROWS)
    first = start or last - dt.timedelta(days=399)
    days = {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    before = {_prior(d) for d in days}
    before |= {D(y, 2, 29) for y in range(2000, 2030) if _is_leap(y) and {D(y + 1, 2, 27), D(y + 1, 2, 28)} <= days}
    now = [r for r in ROWS if r[2] in days]
    sales = sum(Decimal(r[5]) for r in now) if now else None
    earlier = [Decimal(r[5]) for r in ROWS if r[2] in before]
    assert (row.start_date, row.end_date, row.total_sales) == (first, last, sales)
    assert row.sales_last_year == (sum(earlier) if earlier else None)
    assert row.order_count == len({r[0] for r in now}) and row.unique_products_sold == len({r[1] for r in now})
    growth = float(((sales or 0) - sum(earlier)) / sum(earlier)) if sum(earlier) else 0.0
    assert row.yoy_growth == pytest.approx(growth)


def test_measures_between_dates_of_an_empty_fact(fact):
    row = measures_in_range(fact.where("false"), None, None).first()
    assert row.start_date is None and row.total_sales is None and row.order_count == 0 and row.profit_margin == 0
