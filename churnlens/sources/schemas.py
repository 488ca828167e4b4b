"""Declared customer table, and the wider schemas the extract files arrive in.

The customer table has 32 columns.  Each string column has a declared maximum
length, integers are 32-bit and money is ``decimal(10,2)``.  Extract files carry
the same columns with wider types (bigint, ``decimal(14,2)``) plus the file name
and load time, so values that break the declared rules still arrive and can be
caught by validation instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared string columns and their maximum lengths in characters, in table order.
STRING_LIMITS: dict[str, int] = {
    "customer_id": 20,
    "gender": 10,
    "married": 5,
    "state": 50,
    "value_deal": 10,
    "phone_service": 5,
    "multiple_lines": 20,
    "internet_service": 5,
    "internet_type": 20,
    "online_security": 5,
    "online_backup": 5,
    "device_protection_plan": 5,
    "premium_support": 5,
    "streaming_tv": 5,
    "streaming_movies": 5,
    "streaming_music": 5,
    "unlimited_data": 5,
    "contract": 20,
    "paperless_billing": 5,
    "payment_method": 50,
    "customer_status": 20,
    "churn_category": 50,
    "churn_reason": 100,
}

INTEGER_COLUMNS = ["age", "number_of_referrals", "tenure_in_months"]

MONEY_COLUMNS = [
    "monthly_charge",
    "total_charges",
    "total_refunds",
    "total_extra_data_charges",
    "total_long_distance_charges",
    "total_revenue",
]

# The 32 declared columns in table order.
CUSTOMER_COLUMNS = [
    "customer_id",
    "gender",
    "age",
    "married",
    "state",
    "number_of_referrals",
    "tenure_in_months",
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
    "monthly_charge",
    "total_charges",
    "total_refunds",
    "total_extra_data_charges",
    "total_long_distance_charges",
    "total_revenue",
    "customer_status",
    "churn_category",
    "churn_reason",
]

# The nine flags counted as services held.
SERVICE_COLUMNS = [
    "phone_service",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
]

MONEY = DecimalType(10, 2)
WIDE_MONEY = DecimalType(14, 2)
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
MONEY_LIMIT = 100_000_000


def _typed(wide: bool) -> list[StructField]:
    fields = []
    for name in CUSTOMER_COLUMNS:
        if name in INTEGER_COLUMNS:
            dtype = LongType() if wide else IntegerType()
        elif name in MONEY_COLUMNS:
            dtype = WIDE_MONEY if wide else MONEY
        else:
            dtype = StringType()
        fields.append(StructField(name, dtype, True))
    return fields


CUSTOMER_SCHEMA = StructType(_typed(wide=False))

EXTRACT_SCHEMA = StructType(
    _typed(wide=True)
    + [
        StructField("extract_file", StringType(), False),
        StructField("loaded_at", TimestampType(), False),
    ]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("source_system", StringType(), False),
        StructField("extracted_at", TimestampType(), False),
        StructField("delivered_at", TimestampType(), False),
        StructField("declared_rows", LongType(), True),
        StructField("file_status", StringType(), True),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("customer_id", StringType(), True),
        StructField("event_type", StringType(), False),
        StructField("event_time", TimestampType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("customer_status", StringType(), True),
        StructField("contract", StringType(), True),
        StructField("monthly_charge", DecimalType(10, 2), True),
        StructField("amount", DecimalType(12, 2), True),
        StructField("churn_category", StringType(), True),
        StructField("churn_reason", StringType(), True),
        StructField("channel", StringType(), True),
        StructField("note", StringType(), True),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
