"""Learned churn propensity: a gradient-boosted tree model over the enriched table.

Customers whose status is exactly ``Churned`` (1) or ``Stayed`` (0) are labelled.
A fixed share of them, picked by a hash of ``customer_id`` alone, is held out of
fitting so the model can be judged on customers it never saw; the same customer
is always held out, whatever else the table holds.

Training and scoring are Spark ML stages, so both run distributed over all rows.
The fitted pipeline is saved under the shared work folder and every customer is
scored by the model read back from there, which is what a scheduled scoring job
would do.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.storage import checkpointed, table_location

MODEL_NAME = "models/churn_propensity"
HELD_OUT_PERCENT = 20
NUMERIC_FEATURES = [
    "age",
    "number_of_referrals",
    "tenure_in_months",
    "monthly_charge",
    "total_charges",
    "total_refunds",
    "total_extra_data_charges",
    "total_long_distance_charges",
    "total_revenue",
    "profit_margin",
]
CATEGORICAL_FEATURES = [
    "gender",
    "married",
    "state",
    "value_deal",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "internet_type",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "contract",
    "paperless_billing",
    "payment_method",
    "revenue_category",
    "tenure_category",
    "age_group",
]
# Text values are hashed into this many categories per column, however many values there are.
CATEGORIES = 64
# The model is fitted to about this many customers at most, chosen by a hash of their id.
FIT_ROWS = 1_000_000


def label() -> Column:
    status = F.col("customer_status")
    return F.when(status == "Churned", F.lit(1.0)).when(status == "Stayed", F.lit(0.0))


def held_out() -> Column:
    """Held out of fitting: labelled, and in the first fifth of the id hash range."""
    in_slice = F.pmod(F.xxhash64(F.col("customer_id")), F.lit(100)) < F.lit(HELD_OUT_PERCENT)
    return label().isNotNull() & in_slice


def features(cust: DataFrame) -> DataFrame:
    """Model inputs: numbers with NULL replaced by 0 plus a NULL flag, and cleaned text.

    Text is trimmed and lower-cased, so spelling variants of one value share a category.
    """
    nominal = {"ml_attr": {"type": "nominal", "num_vals": CATEGORIES}}
    cols = []
    for c in NUMERIC_FEATURES:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
    for c in CATEGORICAL_FEATURES:
        value = F.xxhash64(F.lit(c), F.lower(F.trim(F.col(c))))
        cols.append(F.pmod(value, F.lit(CATEGORIES)).cast("double").alias(f"t_{c}", metadata=nominal))
    return cust.select("customer_id", label().alias("label"), held_out().alias("held_out"), *cols)


def fit_and_save(cust: DataFrame, path: str | None = None, seed: int = 11, fit_rows: int = FIT_ROWS) -> str:
    """Fit on about ``fit_rows`` labelled customers that are not held out; save the model and return its path."""
    path = path or table_location(cust.sparkSession, MODEL_NAME)
    train = checkpointed(features(cust).filter(F.col("label").isNotNull() & ~F.col("held_out")))
    total = train.count()
    if total > fit_rows:
        place = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(1_000_000))
        train = train.filter(place < int(1_000_000 * fit_rows / total))
    numeric = [f"f_{c}" for c in NUMERIC_FEATURES] + [f"f_{c}_missing" for c in NUMERIC_FEATURES]
    assembler = VectorAssembler(
        inputCols=numeric + [f"t_{c}" for c in CATEGORICAL_FEATURES], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        labelCol="label",
        featuresCol="features",
        maxIter=30,
        maxDepth=4,
        stepSize=0.2,
        subsamplingRate=0.8,
        maxBins=CATEGORIES,
        seed=seed,
    )
    Pipeline(stages=[assembler, gbt]).fit(train).write().overwrite().save(path)
    return path


def score(cust: DataFrame, path: str) -> DataFrame:
    """Churn probability for every customer, from the saved model."""
    model = PipelineModel.load(path)
    scored = model.transform(features(cust))
    return scored.select(
        "customer_id",
        "held_out",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def churn_propensity(cust: DataFrame, path: str | None = None) -> DataFrame:
    """Fit, save, then score all customers with the saved model."""
    return score(cust, fit_and_save(cust, path))


def propensity_by_segment(cust: DataFrame, scored: DataFrame, risk_score: Column) -> DataFrame:
    """Mean churn probability against actual churn and the rule score, per contract and tenure band.

    Shows where the learned model and the rule-based score disagree.  Only the
    two band columns travel with the scores, so the join shuffles little.
    """
    bands_ = cust.select(
        "customer_id", "contract", "tenure_category", "customer_status", risk_score.alias("churn_risk_score")
    )
    joined = scored.join(bands_, "customer_id")
    return (
        joined.groupBy("contract", "tenure_category")
        .agg(
            F.count(F.lit(1)).cast("long").alias("customer_count"),
            F.round(F.avg("churn_probability"), 4).alias("avg_churn_probability"),
            F.count_if(F.col("churn_probability") >= 0.5).cast("long").alias("likely_churners"),
            F.count_if(F.col("customer_status") == "Churned").cast("long").alias("churned_count"),
            F.round(F.avg("churn_risk_score"), 2).alias("avg_risk_score"),
        )
        .orderBy(F.col("avg_churn_probability").desc_nulls_last(), "contract", "tenure_category")
    )
