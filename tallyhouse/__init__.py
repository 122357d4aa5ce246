"""A payments warehouse on Spark: loads, merges, a daily mart and the reports built on them."""

__version__ = "0.1.0"
