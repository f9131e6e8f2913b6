"""Aggregates that support partial aggregation and merging.

They let a large group be split across tasks, time blocks or micro-batches without changing the result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.values import ColumnOrName, as_column


@dataclass(frozen=True)
class MergeableAggregate:
    """An input expression, the name of its SQL aggregate function, and the equivalent pairwise combiner."""

    value: Column
    function: str
    combine: Callable[[Column, Column], Column]

    def aggregate(self, expression: str) -> Column:
        """Apply the aggregate function to a SQL expression instead of ``value``."""
        return F.expr(f"{self.function}({expression})")


Aggregates = Mapping[str, MergeableAggregate]


def largest(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(as_column(value), "max", F.greatest)


def min_agg(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(as_column(value), "min", F.least)


def sum_agg(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values, which is null if there are none."""
    return MergeableAggregate(
        as_column(value),
        "sum",
        lambda left, right: F.coalesce(left + right, left, right),
    )


def count_agg(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable count of the non-null values."""
    return sum_agg(F.isnotnull(value).cast("long"))


def bit_or_agg(bits: Column) -> MergeableAggregate:
    """Return a mergeable bitwise OR across rows."""
    return MergeableAggregate(bits, "bit_or", lambda left, right: left.bitwiseOR(right))


def aggregate_rows(aggregates: Aggregates) -> list[Column]:
    """Build the expressions that compute each aggregate from input rows."""
    return [
        F.call_function(agg.function, agg.value).alias(name)
        for name, agg in aggregates.items()
    ]


def merge_partials(aggregates: Aggregates) -> list[Column]:
    """Build the expressions that merge partial aggregates stored in columns of the same names."""
    return [
        F.expr(f"{agg.function}({name}) AS {name}") for name, agg in aggregates.items()
    ]
