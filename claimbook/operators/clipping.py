"""Sigma clipping: the mean balance per date after iteratively removing outliers.

Heavy tails take dozens of iterations, too many to scan the balances for each one. Instead, a pass
aggregates them into a histogram of narrow bins with exact moments, and one task per date runs all
iterations on that histogram. The result is exact as long as no cutoff falls inside a bin. If one
does, the next pass splits the surrounding bins, which converges in a few passes. The number of
bins depends on the value range and is nearly independent of the row count.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    size,
    sort_array,
    struct,
    transform,
    width_bucket,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType

from claimbook.layouts import DATE, DOUBLE, INT, LONG, extend_schema, build_schema
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize, materialize_with_metrics, empty_dataframe

# Initial bins have a relative width of about 1/4096. Splitting a bin yields SUB_BINS_PER_BIN sub-bins.
BINS_PER_UNIT = 4096
SUB_BINS_PER_BIN = 64
# An inexact cutoff shifts later cutoffs slightly, so this many bins on each side are also split.
NEIGHBOUR_BINS = 3

# Cents are split into high and low parts in this base before squaring, as full squares could overflow 38 digits.
_SPLIT_BASE = 10**9
_CENTS_TYPE = DecimalType(38, 0)
_BIN_SCHEMA = build_schema(bin=LONG, low=_CENTS_TYPE, high=_CENTS_TYPE)
_CLIP_RESULT_SCHEMA = build_schema(
    data_trimestre=DATE,
    operators=LONG,
    operators_kept=LONG,
    rounds=INT,
    clipped_average=DOUBLE,
    clipped_stddev=DOUBLE,
    unsettled=ArrayType(_BIN_SCHEMA),
)


def compute_sigma_clipped_averages(
    balances: DataFrame, num_sigmas: int = 3, bins_per_unit: int = BINS_PER_UNIT
) -> DataFrame:
    """Compute each date's mean, removing balances beyond ``num_sigmas`` standard deviations until convergence."""
    cents = (col("balance") * 100).cast(_CENTS_TYPE)
    log_bin = floor(signum(cents) * log1p(F.abs(cents)) * bins_per_unit)
    binned = materialize(
        balances.select("data_trimestre", *alias_columns(cents=cents, bin=log_bin))
    )
    bins_to_split = empty_dataframe(
        balances.sparkSession, extend_schema(_BIN_SCHEMA, data_trimestre=DATE)
    )
    while True:
        by_date = _build_histogram(binned, bins_to_split).groupBy("data_trimestre")
        result, metrics = materialize_with_metrics(
            by_date.applyInArrow(
                lambda table: _sigma_clip_histogram(table, num_sigmas),
                _CLIP_RESULT_SCHEMA,
            ),
            unsettled=F.sum(size("unsettled")),
        )
        if not metrics["unsettled"]:
            return result.drop("unsettled")
        bins_to_split = bins_to_split.unionByName(
            result.select("data_trimestre", inline("unsettled"))
        )


def _build_histogram(binned: DataFrame, bins_to_split: DataFrame) -> DataFrame:
    """Compute the count, bounds, sum and sum of squares per bin, or per sub-bin for ``bins_to_split``."""
    keys = ["data_trimestre", "bin"]
    cents = col("cents")

    def assign_sub_bin(bounds: Column) -> Column:
        return width_bucket(
            cents - bounds["low"],
            lit(0),
            bounds["high"] - bounds["low"],
            SUB_BINS_PER_BIN,
        )

    ranges = bins_to_split.groupBy(*keys).agg(
        sort_array(collect_set(struct("low", "high"))).alias("ranges")
    )
    lower = (cents % _SPLIT_BASE).cast(_CENTS_TYPE)
    upper = expr(f"cents div {_SPLIT_BASE}").cast(_CENTS_TYPE)
    sub_binned = lookup_join(binned, ranges, keys).withColumn(
        "parts", transform("ranges", assign_sub_bin)
    )
    histogram = sub_binned.groupBy(*keys, "parts").agg(
        *alias_columns(
            size=F.count("*"), low=F.min(cents), high=F.max(cents), total=F.sum(cents)
        ),
        *alias_columns(
            uppers=F.sum(upper * upper),
            mixed=F.sum(upper * lower),
            lowers=F.sum(lower * lower),
        ),
    )
    return histogram.drop("parts")


class _Moments(NamedTuple):
    """The count, sum and sum of squares of balances in cents. Integer arithmetic keeps the cutoffs exact."""

    count: int
    total: int
    squares: int

    @property
    def spread(self) -> int:
        """The variance times the squared count."""
        return self.count * self.squares - self.total**2

    def cuts(self, num_sigmas: int) -> tuple[int, int]:
        """Return the lower (inclusive) and upper (exclusive) cutoffs of the amounts to keep."""
        margin = math.isqrt(num_sigmas**2 * self.spread)
        return (
            math.ceil(Fraction(self.total - margin, self.count)),
            (self.total + margin) // self.count + 1,
        )


class _Histogram:
    """One date's bins in ascending order, with prefix sums of their moments."""

    def __init__(self, table: pa.Table):
        sorted_bins = table.drop_columns("data_trimestre").sort_by("low").to_pydict()
        columns = {name: list(map(int, values)) for name, values in sorted_bins.items()}
        square_terms = zip(columns["uppers"], columns["mixed"], columns["lowers"])
        squares = [
            upper_sq * _SPLIT_BASE**2 + 2 * cross * _SPLIT_BASE + lower_sq
            for upper_sq, cross, lower_sq in square_terms
        ]
        self.bins = columns["bin"]
        self.lows = columns["low"]
        self.highs = columns["high"]
        self.running = [
            list(accumulate(moment, initial=0))
            for moment in (columns["size"], columns["total"], squares)
        ]
        self.all = range(table.num_rows)

    def moments(self, bin_range: range) -> _Moments:
        """Return the moments of a contiguous range of bins."""
        return _Moments(
            *(
                prefix_sums[bin_range.stop] - prefix_sums[bin_range.start]
                for prefix_sums in self.running
            )
        )

    def divisible_around(self, index: int) -> set[tuple[int, int, int]]:
        """Return (bin, low, high) for the bins near ``index`` that contain more than one distinct amount."""
        nearby = self.all[max(index - NEIGHBOUR_BINS, 0) : index + NEIGHBOUR_BINS + 1]
        return {
            (self.bins[i], self.lows[i], self.highs[i])
            for i in nearby
            if self.lows[i] < self.highs[i]
        }


def _sigma_clip_histogram(table: pa.Table, num_sigmas: int) -> pa.Table:
    """Run sigma clipping on one date's histogram. The result is exact if it lists no ``unsettled`` bins."""
    histogram = _Histogram(table)
    retained = histogram.all
    iterations = 0
    bins_to_split = set()
    while True:
        moments, bounds = histogram.moments(retained), []
        for cutoff in moments.cuts(num_sigmas):
            index = bisect_left(histogram.highs, cutoff, retained.start, retained.stop)
            is_inside_bin = index in retained and histogram.lows[index] < cutoff
            if is_inside_bin or bins_to_split:
                bins_to_split |= histogram.divisible_around(index)
            bounds.append(index)
        next_retained = range(*bounds)
        if next_retained == retained or not next_retained:
            break
        retained = next_retained
        iterations = iterations + 1

    result = {
        "data_trimestre": table["data_trimestre"][0].as_py(),
        "operators": histogram.moments(histogram.all).count,
        "operators_kept": moments.count,
        "rounds": iterations,
        "clipped_average": moments.total / (100 * moments.count),
        "clipped_stddev": math.sqrt(moments.spread) / (100 * moments.count),
        "unsettled": sorted(bins_to_split),
    }
    return pa.Table.from_pylist([result], to_arrow_schema(_CLIP_RESULT_SCHEMA))
