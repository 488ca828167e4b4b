"""The customer table as of a given time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from churnlens.plans import jobs


def test_table_as_of_a_given_time(spark, odd_dir):
    first, last = jobs.extract(spark, odd_dir).agg(F.min("loaded_at"), F.max("loaded_at")).first()
    assert jobs.customer_table_as_of(spark, odd_dir, first - timedelta(seconds=1)).isEmpty()
    shown = ["customer_id", "customer_status", "total_charges", "total_revenue"]
    whole = sorted(map(str, jobs.customers(spark, odd_dir).select(*shown).collect()))
    assert sorted(map(str, jobs.customer_table_as_of(spark, odd_dir, last).select(*shown).collect())) == whole
