"""Window functions for groups that may be too large for one task.

A standard window sends all rows of a group to one task. Here the group is split into blocks of
consecutive rows. Each block is processed independently, and only its first and last rows are
combined with those of the group's other blocks. The results are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def numeric_block(value: Column) -> Column:
    """Return the block index for rows ordered by a number, such as a version or a duration.

    Block width grows with the square root of the value, which limits both block size and block
    count: ten billion versions produce 12,500 blocks of at most 1.6 million rows.
    """
    return F.floor(F.sqrt(F.greatest(value.cast("double"), F.lit(0.0))) / 8)


def range_block(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Return the block index for any sortable value: the number of sorted ``bounds`` <= it."""

    def binary_search_step(index: Column, step: Column) -> Column:
        bound = F.try_element_at(bounds, index + step)
        return F.when(bound <= value, index + step).otherwise(index)

    step_sizes = F.lit([1 << bit for bit in range(num_bounds.bit_length(), -1, -1)])
    return F.aggregate(step_sizes, F.lit(0), binary_search_step)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``group`` and ordered by a column that is unique within each group.

    The ``block`` column must be non-null, and rows with the same block value must be consecutive.
    """

    group: tuple[str, ...]
    order: str
    block: str
    descending: bool = False

    def _window(self, partition_col: Column | str) -> WindowSpec:
        order = F.desc(self.order) if self.descending else F.asc(self.order)
        return Window.partitionBy(*self.group, partition_col).orderBy(order)

    def _across_blocks(self, is_boundary: Column) -> WindowSpec:
        """Return a window over each group's boundary rows; other rows stay partitioned by block."""
        return self._window(F.when(~is_boundary, F.col(self.block)))

    def _ends_block(self) -> Column:
        return F.lead(self.block).over(self._window(self.block)).isNull()

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value_col`` as ``output_col``, NULL for a group's first row."""
        block_window = self._window(self.block)
        df = df.withColumns(
            {
                output_col: F.lag(value_col).over(block_window),
                "__starts": F.row_number().over(block_window) == 1,
                "__ends": self._ends_block(),
            }
        )
        is_block_start = F.col("__starts")
        boundary_lag = F.lag(value_col).over(
            self._across_blocks(is_block_start | F.col("__ends"))
        )
        previous = F.when(is_block_start, boundary_lag).otherwise(F.col(output_col))
        return df.withColumn(output_col, previous).drop("__starts", "__ends")

    def with_running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named aggregate over the group's rows up to and including the current row."""
        running_window = self._window(self.block).rowsBetween(
            Window.unboundedPreceding, 0
        )
        is_block_end = F.col("__ends")
        prior_blocks = self._across_blocks(is_block_end).rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_window = Window.partitionBy(*self.group, self.block)

        partials = {"__ends": self._ends_block()}
        carry_in = {}
        combined = {}
        for name, agg in aggregates.items():
            partials[name] = agg.aggregate(agg.value).over(running_window)
            carry_in[f"__{name}"] = F.when(
                is_block_end, agg.aggregate(F.col(name)).over(prior_blocks)
            )
            combined[name] = agg.combine(
                F.col(name), F.max(f"__{name}").over(block_window)
            )
        df = df.withColumns(partials).withColumns(carry_in).withColumns(combined)
        return df.drop("__ends", *carry_in)
