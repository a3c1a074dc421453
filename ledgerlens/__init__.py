"""ledgerlens: sales and profitability analytics on Spark.

Raw order, catalog and geography extracts become a line-grain sales fact,
which is validated, modelled as a star schema and measured (revenue, cost,
margin, order value, year-over-year growth) under any slice.
"""

__version__ = "0.1.0"
