"""Exact medians that don't need a group's values sorted in one place, and medians of growing series."""

from __future__ import annotations

from heapq import heappush, heappushpop

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.tasks import ship_by_value

ship_by_value(__name__)


def with_ranks(counted: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Add ``up_to`` and ``total``, the number of values up to a row's and in all, to distinct values and their counts.

    Only the distinct values of a group are sorted, not its rows.
    """
    group = Window.partitionBy(*keys)
    up_to = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("up_to", F.sum(count).over(up_to)).withColumn("total", F.sum(count).over(group))


def median(value: str) -> Column:
    """Aggregate over rows of ``with_ranks``: the mean of the two middle values, which coincide when the total is odd."""
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = [F.min(F.when(F.col("up_to") >= rank, F.col(value))) for rank in (low, high)]
    return ((middle[0] + middle[1]) / 2).cast("double")


class RunningMedian:
    """The median of all values added so far; adding one costs the logarithm of their number."""

    def __init__(self) -> None:
        self.low: list[float] = []  # the lower half, negated, its greatest first
        self.high: list[float] = []  # the upper half, its least first

    def add(self, value: float) -> None:
        if len(self.low) > len(self.high):
            heappush(self.high, -heappushpop(self.low, -value))
        else:
            heappush(self.low, -heappushpop(self.high, value))

    def value(self) -> float | None:
        if len(self.low) > len(self.high):
            return float(-self.low[0])
        return (self.high[0] - self.low[0]) / 2 if self.low else None
