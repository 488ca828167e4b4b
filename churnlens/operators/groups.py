"""Natural groups of similar customers, where fixed bands would cut through them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.sources.schemas import SERVICE_COLUMNS
from churnlens.storage import checkpointed

MEASURES = ["tenure_in_months", "monthly_charge", "total_revenue", "number_of_referrals", "total_services"]
#: Starts that are tried until no group stays empty.
STARTS = 10


def positions(cust: DataFrame) -> DataFrame:
    """Customers with their measures and ``position``: each measure in standard deviations from its mean.

    NULLs, and measures that are the same for everyone, stand at 0.
    """
    measured = cust.withColumn("total_services", bands.total_services(SERVICE_COLUMNS))
    measured = checkpointed(measured.select("customer_id", *[F.col(m).cast("double").alias(m) for m in MEASURES]))
    stats = measured.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.mean), ("spread", F.stddev_pop))])
    stat = stats.first()
    placed = [
        F.coalesce((F.col(m) - stat[f"mean_{m}"]) / stat[f"spread_{m}"], F.lit(0.0)) if stat[f"spread_{m}"] else F.lit(0.0)
        for m in MEASURES
    ]
    return measured.withColumn("position", F.array(*placed))


def customer_groups(cust: DataFrame, k: int = 4, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Put every customer into one of ``k`` groups by k-means.

    Returns ``customer_group`` (from 1) and ``distance`` to the group's mean position per customer, and a profile of
    the groups: customers and means of the measures.  Fewer than ``k`` different positions give as many groups.
    """
    placed = checkpointed(positions(cust))
    wanted = placed.select("position").distinct().limit(k).count()
    features = placed.withColumn("features", array_to_vector("position"))
    if wanted < 2:
        grouped = placed.withColumn("customer_group", F.lit(1))
    else:
        for start in range(STARTS):
            model = KMeans(k=wanted, seed=seed + start, maxIter=200, tol=1e-6, predictionCol="found").fit(features)
            grouped = checkpointed(model.transform(features).withColumn("customer_group", F.col("found") + 1))
            if grouped.select("customer_group").distinct().count() == wanted:
                break
    centre = F.array(*[F.avg(F.col("position")[i]) for i in range(len(MEASURES))]).alias("centre")
    profile = checkpointed(
        grouped.groupBy("customer_group").agg(F.count("*").alias("customers"), *[F.avg(m).alias(f"avg_{m}") for m in MEASURES], centre)
    )
    squares = F.zip_with("position", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    near = grouped.join(F.broadcast(profile.select("customer_group", "centre")), "customer_group")  # k rows
    members = near.select("customer_id", F.col("customer_group").cast("int").alias("customer_group"), distance.alias("distance"))
    return members, profile.drop("centre")
