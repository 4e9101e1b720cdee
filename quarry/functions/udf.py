"""User-supplied Python functions as columns.

Built-in expressions are preferred; these helpers are for functions a user
brings. They run Arrow-batched, never one Python call per row through
pickled rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_column(df: DataFrame, column: str, fn: Callable, return_type: DataType | str) -> DataFrame:
    """Replace ``column`` by ``fn`` applied to each value (Arrow-batched)."""
    wrapped = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(column, wrapped(F.col(column)))


def register_function(spark: SparkSession, name: str, fn: Callable,
                      return_type: DataType | str) -> str:
    """Register ``fn`` under ``name`` for SQL text and expressions."""
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
    return name
