"""Column names and types of the subscriber data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a subscriber record, in extract order, with their types.
SUBSCRIBER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customerID", T.StringType()),
    ("gender", T.StringType()),
    ("SeniorCitizen", T.IntegerType()),
    ("Partner", T.StringType()),
    ("Dependents", T.StringType()),
    ("tenure", T.IntegerType()),
    ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()),
    ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()),
    ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()),
    ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()),
    ("StreamingMovies", T.StringType()),
    ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DoubleType()),
    ("TotalCharges", T.StringType()),
    ("Churn", T.StringType()),
]

SUBSCRIBER_COLUMNS: list[str] = [name for name, _ in SUBSCRIBER_FIELDS]
SUBSCRIBER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SUBSCRIBER_FIELDS])

# The record part of a subscriber row: everything but the key.
RECORD_COLUMNS: list[str] = SUBSCRIBER_COLUMNS[1:]

KEY = "customerID"
LABEL = "Churn"
MONTHLY = "MonthlyCharges"
TOTAL = "TotalCharges"

# Category attributes that describe a subscriber (the label excluded).
ATTRIBUTE_COLUMNS: list[str] = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaperlessBilling", "PaymentMethod",
]

# The six internet add-on services.
SERVICE_COLUMNS: list[str] = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]

# The attributes the study crosses with churn, in its order.
STUDY_CROSSTAB_COLUMNS: list[str] = [
    "gender", "SeniorCitizen", "Dependents", "InternetService",
    "OnlineSecurity", "TechSupport", "Contract", "PaperlessBilling",
]

# Services where "not applicable" is folded into "No" before the crosstabs.
RECODED_COLUMNS: list[str] = ["OnlineSecurity", "TechSupport"]
NOT_APPLICABLE = "No internet service"

# Label values of the study.
RETAINED = "No"
CHURNED = "Yes"

# Fixed-point type of cleaned TotalCharges.
TOTAL_PRECISION = 6
TOTAL_SCALE = 2

# Change feed: bookkeeping columns in front of the 20 record columns.
CHANGE_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("change_id", T.LongType()),
    ("customerID", T.StringType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
]
CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CHANGE_META_FIELDS]
    + [T.StructField(n, t, True) for n, t in SUBSCRIBER_FIELDS[1:]]
)
VALID_OPS: tuple[str, ...] = ("insert", "update", "delete")
UPSERT_OPS: tuple[str, ...] = ("insert", "update")
DELETE_OP = "delete"

# Raw CSV export lines.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# The header line an export file should start with.
EXPECTED_EXPORT_HEADER = ",".join(SUBSCRIBER_COLUMNS)
