"""Columns that are built once and used in many plans."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Keep the columns that ``build`` returns for given arguments as long as the Spark context lasts.

    Every part of a column takes a call to the JVM. A stream that plans a few small
    files anew in each micro-batch would spend more time on these calls than on the files.
    """
    kept = cache(lambda context, *args: build(*args))

    @wraps(build)
    def columns(*args):
        return kept(SparkContext.getOrCreate(), *args)

    return columns
