"""Retail warehouse and marts as composable Spark DataFrame jobs.

Raw shop extracts (customers, products, order headers, order lines, change
feeds and small lookups) become staged tables, a star schema, customer,
product, time-series and campaign marts, type-2 history, incremental and
streaming loads, and data-quality checks.  Every function takes and returns
DataFrames, so Catalyst plans the whole job and Spark runs it at cluster
scale.
"""

__version__ = "0.1.0"
