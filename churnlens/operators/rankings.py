"""Per-customer rankings: top revenue drivers, revenue trends, risk and value scores.

The rankings are the SQL statements of :mod:`churnlens.operators.ranking_sql`, which stay parallel
at any size and also define the database's live views.  Here they run over a checkpoint of the
columns they need, because they read their input several times.  Ties are broken by ``customer_id``
wherever a position or tile is taken, so results are the same on every run; ranks keep equal values tied.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import churn_rate, churned_count, money_share, money_sum
from churnlens.operators import ranking_sql
from churnlens.storage import checkpointed

TOP_TILES = 5


def run_over(statement: str, customers: DataFrame) -> DataFrame:
    """Run a ranking written for the relation ``{customers}`` over a checkpoint of ``customers``."""
    return customers.sparkSession.sql(statement, customers=checkpointed(customers))


def with_tiles(cust: DataFrame, tiles: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Add a tile number per name, each from an order (see :mod:`ranking_sql`) and a number of tiles."""
    return run_over(ranking_sql.with_tiles("{customers}", tiles), cust)


def top_revenue_drivers(cust: DataFrame, tiles: int = TOP_TILES) -> DataFrame:
    """The first of ``tiles`` tiles by revenue (descending, NULL first, ties by id)."""
    columns = "customer_id total_revenue customer_status state contract monthly_charge tenure_in_months"
    return run_over(ranking_sql.top_revenue_drivers("{customers}", tiles), cust.select(*columns.split()))


def revenue_trends(cust: DataFrame) -> DataFrame:
    """Running total and 3-row moving average of monthly charge, plus four revenue rankings."""
    columns = "customer_id tenure_in_months monthly_charge total_revenue customer_status"
    return run_over(ranking_sql.revenue_trends("{customers}"), cust.select(*columns.split()))


def churn_risk_score(cust: DataFrame) -> DataFrame:
    """Five-rule risk score with revenue percentile, tenure quartile and revenue position."""
    columns = (
        "customer_id tenure_in_months monthly_charge total_revenue customer_status contract number_of_referrals"
        " paperless_billing payment_method"
    )
    return run_over(ranking_sql.churn_risk_score("{customers}"), cust.select(*columns.split()))


def customer_value_segmentation(cust: DataFrame, flipped: bool = False) -> DataFrame:
    """RFM-like quintile scores, their mean and a segment label, best score first.

    By default tile 1 holds the highest values, so the best customers score lowest
    and are labelled 'At Risk', as in the original report.  ``flipped`` scores
    each tile as 6 - tile, so the best customers become 'Champions'.
    """
    columns = "customer_id total_revenue tenure_in_months monthly_charge customer_status state"
    statement = ranking_sql.customer_value_segmentation("{customers}", TOP_TILES, flipped)
    return run_over(statement, cust.select(*columns.split()))


def value_segment_summary(cust: DataFrame) -> DataFrame:
    """Customers, revenue and churn per value segment (default, inverted scores)."""
    return customer_value_segmentation(cust).groupBy("value_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        money_sum("total_revenue").alias("total_revenue"),
        churned_count().cast("long").alias("churned_count"),
        churn_rate().alias("churn_rate"),
    )


def top_revenue_share(cust: DataFrame, tiles: int = TOP_TILES) -> DataFrame:
    """Share of all revenue held by the top fifth of customers, without putting customers in order."""
    tiled = with_tiles(cust.select("customer_id", "total_revenue"), {"tile": (ranking_sql.REVENUE_DESC, tiles)})
    top = F.col("tile") == 1
    totals = tiled.agg(
        F.count(F.lit(1)).cast("long").alias("total_customers"),
        F.count_if(top).cast("long").alias("top_customers"),
        F.sum(F.when(top, F.col("total_revenue"))).cast("decimal(20,2)").alias("top_revenue"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    return totals.withColumn("top_revenue_share", money_share(F.col("top_revenue"), F.col("total_revenue")))


def top_drivers_by_status(cust: DataFrame, tiles: int = TOP_TILES) -> DataFrame:
    """How the top fifth of customers by revenue splits by status."""
    grouped = (
        top_revenue_drivers(cust, tiles)
        .groupBy("customer_status")
        .agg(F.count(F.lit(1)).cast("long").alias("customer_count"), money_sum("total_revenue").alias("total_revenue"))
    )
    everything = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.withColumn("revenue_share", money_share(F.col("total_revenue"), everything))
