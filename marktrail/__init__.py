"""marktrail: daily marketplace price monitoring on Spark.

Raw search result pages and archived daily snapshots are turned into a clean
price history, summarised per product and day, and checked against
configurable alert rules.  Every step is a DataFrame transformation, so one
plan serves a handful of saved searches or millions of them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
