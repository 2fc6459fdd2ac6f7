"""Publishing versions of partitions in one switch."""

import os

from record_repair.sinks import published


def test_readers_find_all_of_a_run_or_nothing(spark, scratch):
    def lines(*rows):
        return spark.createDataFrame(rows, "part_time string, line string")

    def found():
        return sorted(tuple(r) for r in published.read_published(spark, scratch).collect())

    assert found() == [] and published.published_keys(spark, scratch) == {}
    first = published.stage_version(lines(("1", "a"), ("2", "b"), ("3", "c")), scratch, "gzip")
    published.publish(spark, scratch, first, ["1", "2", "3"], {"1", "2", "3"})
    before = found()
    assert before == [("1", "a"), ("2", "b"), ("3", "c")]
    second = published.stage_version(lines(("2", "new"), ("2", "new")), scratch, "gzip")
    # A manifest that a stopped run left unfinished, made up for the test.
    os.makedirs(f"{scratch}/manifests/number=2")
    assert found() == before
    published.publish(spark, scratch, second, ["2", "3", "4"], {"2", "4"})
    assert found() == [("1", "a"), ("2", "new"), ("2", "new")]
    assert published.published_keys(spark, scratch) == {"1": first, "2": second, "4": second}
