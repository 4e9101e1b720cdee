"""Trends that single outliers don't move."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType


def median_slope(values: np.ndarray) -> float:
    """Median, over all pairs of different positions, of the change in value
    per position (the mean of the two middle ones if their number is even)."""
    first, second = np.triu_indices(len(values), 1)
    return float(np.median((values[second] - values[first]) / (second - first)))


def trend_over(periods: int, period: Column | str, value: Column | str) -> Column:
    """Aggregate: ``median_slope`` of ``value`` over the positions 0 to
    ``periods - 1`` given by ``period``; positions without a row are 0.

    Sum rows per period first: a group then has ``periods`` rows at most.
    """
    def trend(period: pa.Array, value: pa.Array) -> float:
        series = np.zeros(periods)
        np.add.at(series, period.to_numpy(zero_copy_only=False), value.to_numpy(zero_copy_only=False))
        return median_slope(series)

    return arrow_udf(trend, DoubleType())(period, value)
