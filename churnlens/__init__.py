"""Subscriber churn and revenue analytics on Spark.

The library turns a delivered subscriber extract and an account event feed into a
validated customer table, an enriched table and a set of churn, revenue, ranking
and event reports.  Every job is a DataFrame -> DataFrame function; the functions
in :mod:`churnlens.plans.jobs` wire them to tables read from a data folder.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
