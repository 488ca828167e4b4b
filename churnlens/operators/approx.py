"""Approximate orderings for banding and top-k without a full sort.

Both jobs read a quantile sketch (``percentile_approx``) instead of ordering the
table.  The sketch is a partial aggregate: every task summarises its rows and
only the summaries are merged, so the cost is one pass over one column however
large the table is and however many rows share a value.  With accuracy ``A`` the
rank of the returned value is within ``M / A`` of the requested rank.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators import ranking_sql
from churnlens.operators.rankings import TOP_TILES, run_over
from churnlens.storage import checkpointed

DECILE_FRACTIONS = [round(0.1 * i, 1) for i in range(1, 10)]
# Rank error of the sketch is at most M / accuracy: 0.1% of the rows.
SKETCH_ACCURACY = 1000


def approx_revenue_deciles(cust: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Nine revenue cut points (fractions 0.1 to 0.9) read from one quantile sketch.

    Each value occurs in the data; NULL revenues are ignored, and an empty or
    all-NULL table gives NULL at every fraction.
    """
    sketch = cust.agg(F.percentile_approx("total_revenue", DECILE_FRACTIONS, accuracy).alias("cuts"))
    fractions = F.array(*[F.lit(f) for f in DECILE_FRACTIONS])
    pairs = F.transform(
        fractions, lambda f, i: F.struct(f.alias("fraction"), F.col("cuts")[i].cast("decimal(10,2)").alias("revenue"))
    )
    return sketch.select(F.inline(pairs))


def approx_top_revenue_drivers(cust: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """About the top fifth of customers by revenue (descending, NULL first, ties by id).

    The cut is a revenue threshold read from a sketch, so no global sort runs.
    The set is always closed upwards: NULL revenues and every revenue above the
    threshold are in.  Of the customers tied at the threshold, ordered by id, as many
    are kept as bring the set closest to a fifth.  The sketch is off by less than one
    row below ``accuracy`` customers, so small tables get the exact set.
    """
    # The passes below read only these two columns; materialise them once.
    base = checkpointed(cust.select("customer_id", "total_revenue"))
    null_rev = F.col("total_revenue").isNull()
    counts = base.agg(F.count(F.lit(1)).alias("n"), F.count_if(null_rev).alias("k")).first()
    n, k = int(counts["n"]), int(counts["k"])
    target = math.ceil(n / TOP_TILES)
    if k >= target:
        ties, take, kept = base.filter(null_rev), target, base.filter(F.lit(False))
    else:
        # The middle of the last wanted row's share of the ranks, so that rounding cannot miss it.
        q = (n - target + 0.5) / (n - k)
        t = F.lit(base.agg(F.percentile_approx("total_revenue", q, accuracy).alias("t")).first()["t"])
        above = k + int(base.agg(F.count_if(F.col("total_revenue") > t)).first()[0])
        kept = base.filter(null_rev | (F.col("total_revenue") > t))
        ties, take = base.filter(F.col("total_revenue") == t), max(0, target - above)
    if take == 0:
        return kept
    return kept.unionByName(run_over(ranking_sql.first_customers("{customers}", ranking_sql.REVENUE_DESC, take), ties))
