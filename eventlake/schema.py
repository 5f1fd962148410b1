"""Column names and types of the raw activity log, the published table and the ledger."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The nine columns every landing CSV header must name, in their standard order.
REQUIRED_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Required columns kept as the exact source text.
TEXT_COLUMNS = tuple(c for c in REQUIRED_COLUMNS if c != "price")

# Partition columns of the published table, outermost first.
PARTITION_COLUMNS = ("batch", "date_partition")

# Data columns of the published table, in table order.
TABLE_DATA_COLUMNS = (
    "event_time",
    "timestamp_kst",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

TABLE_SCHEMA = StructType(
    [
        StructField(name, TimestampType() if name == "timestamp_kst" else DoubleType() if name == "price" else StringType())
        for name in TABLE_DATA_COLUMNS
    ]
    + [StructField(name, StringType()) for name in PARTITION_COLUMNS]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("batch", StringType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)

DEFAULT_ZONE = "Asia/Seoul"
DEFAULT_DAY_FORMAT = "yyyy/MM/dd"
DEFAULT_CODEC = "snappy"
DEFAULT_MAX_RECORDS_PER_FILE = 100_000
DEFAULT_ROW_GROUP_BYTES = 134_217_728

# Parquet codecs the writer accepts; "none" writes uncompressed files.
SUPPORTED_CODECS = ("none", "snappy", "gzip", "zstd", "lz4")
