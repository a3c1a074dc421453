"""The nine dashboard measures, evaluated together under any slice.

Measures: total_sales, total_cost, gross_profit, profit_margin, order_count,
sales_last_year, yoy_growth, average_order_value, unique_products_sold.
They are not additive across groups (margins, distinct counts, order value,
growth), so each is recomputed from line rows at the requested grain.

Prior-year sales follow the calendar, not a row offset: the selected dates of
each group are moved back one year (29 February lands on 28 February), and
when a group holds both 27 and 28 February of a year that follows a leap
year, the prior 29 February is added too, so a whole February maps to a whole
February while a single day maps to a single day. Fact rows are first summed
per day (and per non-date attribute), so the prior-year branch joins a small
daily table, never the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import blank_difference, growth, month_name, safe_divide
from ..schemas import AMOUNT

MEASURES = ("total_sales", "total_cost", "gross_profit", "profit_margin", "order_count",
            "sales_last_year", "yoy_growth", "average_order_value", "unique_products_sold")

# Calendar attributes a slice may group or filter by; order_year and
# order_month are accepted as the fact-side names of year and month.
DATE_ATTRIBUTES = ("date", "year", "quarter", "month", "month_name", "year_quarter", "day")
DATE_ALIASES = {"order_year": "year", "order_month": "month", "order_date_day": "date"}

_NEEDS = {
    "total_sales": {"total_sales"},
    "total_cost": {"total_cost"},
    "gross_profit": {"total_sales", "total_cost"},
    "profit_margin": {"total_sales", "total_cost"},
    "order_count": {"order_count"},
    "sales_last_year": {"sales_last_year"},
    "yoy_growth": {"total_sales", "sales_last_year"},
    "average_order_value": {"total_sales", "order_count"},
    "unique_products_sold": {"unique_products_sold"},
}
_DISTINCT = {"order_count": "order_id", "unique_products_sold": "product_id"}


def total_sales() -> Column:
    return F.sum("sales_amount").cast(AMOUNT)


def total_cost() -> Column:
    return F.sum("total_cost").cast(AMOUNT)


def order_count() -> Column:
    return F.count_distinct("order_id").cast("bigint")


def unique_products_sold() -> Column:
    return F.count_distinct("product_id").cast("bigint")


def gross_profit(sales: str = "total_sales", cost: str = "total_cost") -> Column:
    """Total sales less total cost; a missing side counts as 0."""
    return blank_difference(sales, cost)


def profit_margin(profit: str = "gross_profit", sales: str = "total_sales") -> Column:
    """Profit as a fraction of sales; 0 when sales are 0 or missing."""
    return safe_divide(profit, sales)


def average_order_value(sales: str = "total_sales", orders: str = "order_count") -> Column:
    return safe_divide(sales, orders)


def yoy_growth(sales: str = "total_sales", last_year: str = "sales_last_year") -> Column:
    return growth(sales, last_year)


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Calendar attributes of a DATE column, by name."""
    return {
        "date": date,
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": month_name(date),
        "year_quarter": F.concat_ws("", F.year(date).cast("string"), F.lit("-Q"),
                                    F.quarter(date).cast("string")),
        "day": F.dayofmonth(date),
    }


def calendar_days(fact: DataFrame) -> DataFrame:
    """Every day of the whole years from the fact's first to its last order year.

    The bounds come from one global aggregate (two numbers), and the days are
    generated from them inside Spark; an empty fact gives no days.
    """
    bounds = fact.agg(F.min(F.year("order_date")).alias("lo"), F.max(F.year("order_date")).alias("hi"))
    days = F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)),
                      F.expr("INTERVAL 1 DAY"))
    return bounds.select(F.explode(days).alias("date"))


def _resolve(name: str) -> str:
    return DATE_ALIASES.get(name, name)


def _expand(requested: Sequence[str]) -> set[str]:
    unknown = set(requested) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    needed: set[str] = set()
    for m in requested:
        needed |= _NEEDS[m]
    return needed


def _with_calendar(df: DataFrame, names: Sequence[str]) -> DataFrame:
    attrs = calendar_attributes(F.col("date"))
    return df.select("*", *[attrs[_resolve(n)].alias(n) for n in names if n != "date"])


def _prior_dates(selected: DataFrame, date_by: Sequence[str]) -> DataFrame:
    """Distinct (date-group, prior_date) pairs for the selected calendar days."""
    shifted = selected.select(*date_by, F.add_months("date", -12).alias("prior_date"))
    feb = selected.where(F.month("date") == 2)
    whole_feb_end = (feb.groupBy(*date_by, F.year("date").alias("y"))
                     .agg(F.count_if(F.dayofmonth("date") == 27).alias("d27"),
                          F.count_if(F.dayofmonth("date") == 28).alias("d28"))
                     .where((F.col("d27") > 0) & (F.col("d28") > 0))
                     .select(*date_by, F.date_add(F.make_date(F.col("y") - 1, F.lit(2), F.lit(28)), 1)
                             .alias("prior_date"))
                     .where(F.month("prior_date") == 2))
    return shifted.unionByName(whole_feb_end).distinct()


def evaluate(fact: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = (),
             date_filter: Column | None = None, row_filter: Column | None = None,
             all_periods: bool = False) -> DataFrame:
    """Compute ``measures`` for each group of ``by`` under the given filters.

    by: calendar attributes (``year``/``order_year``, ``quarter``, ``month``/
    ``order_month``, ``month_name``, ``year_quarter``, ``date``, ``day``) and
    any fact column (category, country, territory, product ...).
    date_filter: predicate over calendar attributes; selects the days in
    play (prior-year sales look at the same days one year earlier).
    row_filter: predicate over fact columns; applies to both years.
    all_periods: when ``by`` holds only calendar attributes, return every
    period of the calendar, sold or not.

    Groups are those with fact rows in the selection, plus groups whose only
    rows lie in the prior year (sums NULL, counts 0) when prior-year sales are
    requested. Columns: the ``by`` attributes, then the measures in the order
    asked.
    """
    by = list(by)
    needed = _expand(measures)
    date_by = [b for b in by if _resolve(b) in DATE_ATTRIBUTES]
    other_by = [b for b in by if b not in date_by]
    if all_periods and other_by:
        raise ValueError("all_periods needs a slice by calendar attributes only")

    base = fact.withColumn("date", F.to_date("order_date"))
    if row_filter is not None:
        base = base.where(row_filter)
    attrs = calendar_attributes(F.col("date"))
    cal = calendar_days(fact)
    selected = cal.select("date", *[attrs[_resolve(b)].alias(b) for b in date_by if b != "date"])
    if date_filter is not None:
        selected = cal.select("date", *[attrs[a].alias(a) for a in DATE_ATTRIBUTES if a != "date"]) \
            .where(date_filter).select("date", *[F.col(_resolve(b)).alias(b)
                                                 for b in date_by if b != "date"])

    sums = [m for m in ("total_sales", "total_cost") if m in needed]
    distincts = [m for m in ("order_count", "unique_products_sold") if m in needed]
    daily = None
    if "sales_last_year" in needed or not distincts:
        daily = (base.groupBy("date", *other_by)
                 .agg(F.sum("sales_amount").alias("total_sales"),
                      F.sum("total_cost").alias("total_cost")))

    current = None
    if sums or distincts:
        if distincts:
            rows = base
            if date_filter is not None:
                rows = rows.join(selected.select("date"), "date", "left_semi")
            rows = _with_calendar(rows, date_by)
            aggs = [total_sales().alias("total_sales") if m == "total_sales" else
                    total_cost().alias("total_cost") for m in sums]
            aggs += [F.count_distinct(_DISTINCT[m]).cast("bigint").alias(m) for m in distincts]
            current = rows.groupBy(*by).agg(*aggs)
        else:
            rows = daily
            if date_filter is not None:
                rows = rows.join(selected.select("date"), "date", "left_semi")
            rows = _with_calendar(rows, date_by)
            current = rows.groupBy(*by).agg(*[F.sum(m).cast(AMOUNT).alias(m) for m in sums])

    result = current
    if "sales_last_year" in needed:
        pairs = _prior_dates(selected, date_by)
        prior = (pairs.join(daily.withColumnRenamed("date", "prior_date"), "prior_date")
                 .groupBy(*by).agg(F.sum("total_sales").cast(AMOUNT).alias("sales_last_year")))
        if result is None:
            result = prior
        elif by:
            # Both sides may share lineage with the calendar selection, so the
            # join resolves columns through aliases rather than DataFrame handles.
            cur, pri = result.alias("cur"), prior.alias("pri")
            cond = [F.col(f"cur.{b}").eqNullSafe(F.col(f"pri.{b}")) for b in by]
            result = (cur.join(pri, cond, "full")
                      .select(*[F.coalesce(F.col(f"cur.{b}"), F.col(f"pri.{b}")).alias(b) for b in by],
                              *[F.col(f"cur.{c}") for c in result.columns if c not in by],
                              F.col("pri.sales_last_year")))
        else:
            result = result.unionByName(prior, allowMissingColumns=True).agg(
                *[F.first(c, ignorenulls=True).alias(c) for c in (*sums, *distincts,
                                                                   "sales_last_year")])

    if all_periods:
        periods = selected.select(*by).distinct() if by else None
        if periods is not None:
            per, res = periods.alias("per"), result.alias("res")
            cond = [F.col(f"per.{b}").eqNullSafe(F.col(f"res.{b}")) for b in by]
            result = per.join(res, cond, "left").select(
                *[F.col(f"per.{b}") for b in by],
                *[F.col(f"res.{c}") for c in result.columns if c not in by])

    for m in distincts:
        result = result.withColumn(m, F.coalesce(F.col(m), F.lit(0).cast("bigint")))
    derived = {
        "gross_profit": lambda: gross_profit(),
        "profit_margin": lambda: profit_margin(),
        "average_order_value": lambda: average_order_value(),
        "yoy_growth": lambda: yoy_growth(),
    }
    if "gross_profit" in measures or "profit_margin" in measures:
        result = result.withColumn("gross_profit", gross_profit())
    for m in ("profit_margin", "average_order_value", "yoy_growth"):
        if m in measures:
            result = result.withColumn(m, derived[m]())
    return result.select(*by, *measures)


def profitability(fact: DataFrame, by: Sequence[str], *, units: bool = True,
                  cost: bool = False, orders: bool = False, lines: bool = False,
                  margin: bool = True) -> DataFrame:
    """Sales, optional units/cost/orders/lines, profit and margin per group.

    All of it comes from one aggregation with partial (map-side) sums, so a
    hot group costs no more than a cold one.
    """
    aggs = [total_sales().alias("total_sales"), total_cost().alias("_cost")]
    if units:
        aggs.append(F.sum("order_qty").cast("bigint").alias("units"))
    if orders:
        aggs.append(order_count().alias("order_count"))
    if lines:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    out = fact.groupBy(*by).agg(*aggs).withColumn("gross_profit", gross_profit("total_sales", "_cost"))
    if cost:
        out = out.withColumnRenamed("_cost", "total_cost")
    else:
        out = out.drop("_cost")
    if margin:
        out = out.withColumn("profit_margin", profit_margin("gross_profit", "total_sales"))
    return out
