"""From kept records to a typed event table: each event once, with its customer repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from record_repair.functions.ids import event_time, valid_id
from record_repair.functions.text import session_id
from record_repair.schema import EVENT_COLUMNS, UNKNOWN_CUSTOMER

EVENT_TABLE = (
    "customer_type int, customer_id string, event_type int, event_ts string, event_time timestamp, sid string, "
    "event_version string, event_property string, job_id string, process_name string, created_ts string, value string"
)
EVENT_TABLE_COLUMNS = [c.split()[0] for c in EVENT_TABLE.split(", ")]

#: Records that are equal in these fields are one event.
IDENTITY = [c for c in EVENT_COLUMNS if c != "source_key"]


def typed_columns() -> list[Column]:
    """The columns of the event table, from the text fields of a kept record."""
    type_id, customer = F.col("customer_id_type_id"), F.col("customer_id")
    return [
        F.when(valid_id(type_id), type_id.try_cast("int")).alias("customer_type"),
        F.when(~customer.isin("", UNKNOWN_CUSTOMER), customer).alias("customer_id"),
        F.col("event_type_id").try_cast("int").alias("event_type"),
        F.col("event_ts"),
        event_time(F.col("event_ts")).alias("event_time"),
        session_id(F.col("event_property")).alias("sid"),
        *[F.col(c) for c in ("event_version", "event_property", "job_id", "process_name", "created_ts", "value")],
    ]


def typed_events(kept: DataFrame) -> DataFrame:
    """One row per distinct kept record, with typed ids, time and session.

    Records that are equal in all fields but ``source_key`` are one event. A customer
    type that isn't a valid id is null, and so is an empty or unknown customer.
    """
    # Each task keeps one copy before the shuffle, however often a file was sent.
    distinct = kept.select(*IDENTITY).distinct()
    return distinct.select(*typed_columns())


def repair_customers(events: DataFrame) -> DataFrame:
    """Complete events that lack a customer or its type from other events of their session.

    Such an event takes the only pair of type and customer that its session holds and
    that agrees with what the event has; with none or several it stays as it is.

    The pairs are counted by session, by session and type, and by session and
    customer, in one grouping. An event that lacks something then finds its count by its
    own values, null for what it lacks.
    """
    pairs = events.where("sid IS NOT NULL AND customer_type IS NOT NULL AND customer_id IS NOT NULL")
    pairs = pairs.select("sid", "customer_type", "customer_id").distinct()
    pairs = pairs.withColumns({"_type": F.col("customer_type"), "_customer": F.col("customer_id")})
    known = (
        pairs.groupingSets([["sid"], ["sid", "_type"], ["sid", "_customer"]], "sid", "_type", "_customer")
        .agg(
            F.count(F.lit(1)).alias("_pairs"),
            F.min("customer_type").alias("_found_type"),
            F.min("customer_id").alias("_found_customer"),
        )
        .where(F.col("_pairs") == 1)
        .withColumnRenamed("sid", "_sid")
    )
    same = (
        (F.col("sid") == F.col("_sid"))
        & F.col("customer_type").eqNullSafe(F.col("_type"))
        & F.col("customer_id").eqNullSafe(F.col("_customer"))
    )
    lacking = F.col("sid").isNotNull() & (F.col("customer_type").isNull() | F.col("customer_id").isNull())
    repaired = events.where(lacking).join(known, same, "left").withColumns({
        "customer_type": F.coalesce("customer_type", "_found_type"),
        "customer_id": F.coalesce("customer_id", "_found_customer"),
    })
    # All other events stay where they are; most are complete, and needn't be shuffled to learn nothing.
    return events.where(~lacking).unionByName(repaired.select(*events.columns))
