"""The event table as dated changes.

A later file can add events, repair the customer of an earlier event, or make a repair
ambiguous, which takes it back. All of that follows from when each event and each pair of
customer type and id first arrived, so the changes of all dates come from one plan; the
table isn't built again for every date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from record_repair.operators.events import EVENT_TABLE_COLUMNS, IDENTITY, typed_columns


def first_arrivals(kept: DataFrame) -> DataFrame:
    """Each event of kept records once, typed, with ``since``, the first ``arrived_on`` of its copies.

    Records without a date of arrival haven't arrived and give no event.
    """
    first = kept.where("arrived_on IS NOT NULL").groupBy(*IDENTITY).agg(F.min("arrived_on").alias("since"))
    return first.select(*typed_columns(), "since")


def _repairs(events: DataFrame) -> DataFrame:
    """When the events of a session can take a customer: while just one pair fits.

    One row for each session and for each of its types and customers: the first pair of
    type and customer to arrive, its date ``_from``, and ``_until``, when a second one came.
    """
    known = events.where("sid IS NOT NULL AND customer_type IS NOT NULL AND customer_id IS NOT NULL")
    pairs = known.groupBy("sid", "customer_type", "customer_id").agg(F.min("since").alias("_since"))

    def seen_by(type_id: Column, customer: Column) -> Column:
        return F.struct(type_id.cast("int").alias("_type"), customer.cast("string").alias("_customer"))

    type_id, customer, unknown = F.col("customer_type"), F.col("customer_id"), F.lit(None)
    lacking = F.array(seen_by(unknown, unknown), seen_by(type_id, unknown), seen_by(unknown, customer))
    keyed = pairs.select(F.col("sid").alias("_sid"), "customer_type", "customer_id", "_since", F.inline(lacking))
    # Spark keeps the first two of each group in every task before it shuffles them.
    in_order = Window.partitionBy("_sid", "_type", "_customer").orderBy("_since", "customer_type", "customer_id")
    nth = keyed.withColumn("_nth", F.row_number().over(in_order)).where("_nth <= 2")

    def of(n: int, column: str) -> Column:
        return F.min(F.when(F.col("_nth") == n, F.col(column)))

    return nth.groupBy("_sid", "_type", "_customer").agg(
        of(1, "customer_type").alias("_found_type"), of(1, "customer_id").alias("_found_customer"),
        of(1, "_since").alias("_from"), of(2, "_since").alias("_until"),
    )


def event_changes(events: DataFrame) -> DataFrame:
    """What each date changes in the event table: ``changed_on``, ``change`` and the table's columns.

    ``events`` come from :func:`first_arrivals`. A row that the table holds more often than the
    day before is 'added' as many times as it was gained, one that it holds less often
    'removed'. A changed customer gives one row of each.
    """
    same = (
        (F.col("sid") == F.col("_sid"))
        & F.col("customer_type").eqNullSafe(F.col("_type"))
        & F.col("customer_id").eqNullSafe(F.col("_customer"))
    )
    met = events.join(_repairs(events), same, "left").withColumn("_start", F.greatest("since", "_from"))
    repaired = F.col("_from").isNotNull() & (F.col("_until").isNull() | (F.col("_until") > F.col("_start")))

    def step(on: str, count: int, complete: bool) -> Column:
        type_id, customer = F.col("customer_type"), F.col("customer_id")
        if complete:
            type_id, customer = F.coalesce(type_id, "_found_type"), F.coalesce(customer, "_found_customer")
        return F.struct(
            F.col(on).alias("changed_on"), F.lit(count).alias("_count"),
            type_id.alias("_new_type"), customer.alias("_new_customer"),
        )

    as_it_came = step("since", 1, False)
    steps = F.when(~repaired, F.array(as_it_came)).otherwise(F.array(
        as_it_came, step("_start", -1, False), step("_start", 1, True),
        step("_until", -1, True), step("_until", 1, False),
    ))
    others = [c for c in EVENT_TABLE_COLUMNS if c not in ("customer_type", "customer_id")]
    rows = met.select(*others, F.inline(steps)).where("changed_on IS NOT NULL")
    rows = rows.withColumnsRenamed({"_new_type": "customer_type", "_new_customer": "customer_id"})
    # Steps of one date that cancel out leave nothing.
    net = rows.groupBy("changed_on", *EVENT_TABLE_COLUMNS).agg(F.sum("_count").cast("int").alias("_net")).where("_net <> 0")
    change = F.when(F.col("_net") > 0, "added").otherwise("removed")
    return net.select("changed_on", F.explode(F.array_repeat(change, F.abs("_net"))).alias("change"), *EVENT_TABLE_COLUMNS)
