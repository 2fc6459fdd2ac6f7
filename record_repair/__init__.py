"""Repair, validate and publish delimited event exports with Spark.

The package recovers logical CSV records from files whose quoted fields hold
line breaks, applies the ordered event rules, counts every record that is
dropped or flagged, and writes compressed one-record-per-line output for one
path, a range of hour or day partitions, or a stream of arriving files.
"""

from record_repair.schema import EVENT_COLUMNS, COUNTER_COLUMNS

__all__ = ["EVENT_COLUMNS", "COUNTER_COLUMNS"]
