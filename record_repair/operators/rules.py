"""The ordered event rules.

Width, event type and timestamp rules drop a record; the first that applies
is its reason. The two customer-id rules only flag: a record keeps going and
adds one to the customer-id counter per failed check, even if a later rule
drops it. Records of the wrong width see no other rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.functions.ids import valid_id
from record_repair.functions.reuse import built_once
from record_repair.schema import (
    EPOCH_PREFIX,
    EXPECTED_FIELDS,
    INVALID_COLUMN_COUNT,
    INVALID_EVENT_TYPE,
    INVALID_TS,
    UNKNOWN_CUSTOMER,
)


def width_ok(expected: int = EXPECTED_FIELDS) -> Column:
    return F.col("n_fields") == expected


def customer_id_type_bad(col: str = "customer_id_type_id") -> Column:
    return ~valid_id(F.col(col))


def customer_id_bad(col: str = "customer_id", sentinel: str = UNKNOWN_CUSTOMER) -> Column:
    return F.col(col).isin("", sentinel)


def event_type_ok(col: str = "event_type_id") -> Column:
    return valid_id(F.col(col))


def ts_present(col: str = "event_ts") -> Column:
    return F.col(col) != ""


def ts_not_epoch(col: str = "event_ts", prefix: str = EPOCH_PREFIX) -> Column:
    return ~F.col(col).startswith(prefix)


def check_column_count(parsed: DataFrame, expected: int = EXPECTED_FIELDS) -> DataFrame:
    """Add ``passes``: the record has exactly ``expected`` fields."""
    return parsed.withColumn("passes", width_ok(expected))


def flag_customer_id_type(events: DataFrame, col: str = "customer_id_type_id") -> DataFrame:
    """Add ``bad`` for an empty, non-int32 or negative customer id type; keep every row."""
    return events.withColumn("bad", customer_id_type_bad(col))


def flag_customer_id(events: DataFrame, col: str = "customer_id", sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Add ``bad`` for an empty customer id or the exact sentinel; keep every row."""
    return events.withColumn("bad", customer_id_bad(col, sentinel))


def check_event_type(events: DataFrame, col: str = "event_type_id") -> DataFrame:
    """Add ``passes``: the event type is a non-negative 32-bit integer."""
    return events.withColumn("passes", event_type_ok(col))


def check_ts_present(events: DataFrame, col: str = "event_ts") -> DataFrame:
    """Add ``passes``: the event timestamp is not empty."""
    return events.withColumn("passes", ts_present(col))


def check_ts_not_epoch(events: DataFrame, col: str = "event_ts", prefix: str = EPOCH_PREFIX) -> DataFrame:
    """Add ``passes``: the timestamp does not start with the epoch year."""
    return events.withColumn("passes", ts_not_epoch(col, prefix))


@built_once
def _verdict(expected: int) -> dict[str, Column]:
    ok_width = width_ok(expected)
    reason = (
        F.when(~ok_width, F.lit(INVALID_COLUMN_COUNT))
        .when(~event_type_ok(), F.lit(INVALID_EVENT_TYPE))
        .when(~ts_present() | ~ts_not_epoch(), F.lit(INVALID_TS))
    )
    issues = F.when(
        ok_width,
        customer_id_type_bad().cast("int") + customer_id_bad().cast("int"),
    ).otherwise(F.lit(0))
    return {"reject_reason": reason, "customer_issues": issues}


def classify_events(events: DataFrame, expected: int = EXPECTED_FIELDS) -> DataFrame:
    """Add ``reject_reason`` (null when kept) and ``customer_issues`` (0 to 2).

    ``events`` holds ``n_fields`` and the eleven event columns. The rules are
    one projection, so they stay inside whole-stage code generation.
    """
    return events.withColumns(_verdict(expected))
