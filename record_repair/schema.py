"""Fixed names shared by every module."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The eleven positional fields of an event record, in file order.
EVENT_COLUMNS = [
    "customer_id_type_id",
    "customer_id",
    "event_type_id",
    "event_ts",
    "event_version",
    "event_property",
    "source_key",
    "job_id",
    "process_name",
    "created_ts",
    "value",
]

EXPECTED_FIELDS = len(EVENT_COLUMNS)

EVENT_SCHEMA = StructType([StructField(c, StringType(), False) for c in EVENT_COLUMNS])

# Drop reasons, in the order the rules are applied.
INVALID_COLUMN_COUNT = "INVALID_COLUMN_COUNT"
INVALID_EVENT_TYPE = "INVALID_EVENT_TYPE"
INVALID_TS = "INVALID_TS"

# Customer-id sentinel that counts as missing (case-sensitive).
UNKNOWN_CUSTOMER = "UNKNOWN"

# Event timestamps starting with this text are epoch placeholders.
EPOCH_PREFIX = "1970"

# Output columns of the six quality counters, after records_in.
COUNTER_COLUMNS = [
    "records_in",
    "number_lines",
    "records_with_empty_props",
    "invalid_column_count",
    "invalid_customer_id",
    "invalid_event_type",
    "invalid_ts",
]

# Record-start pattern for line-start framing: optional minus, digits, comma.
RECORD_START_PATTERN = r"^-?[0-9]+,"
