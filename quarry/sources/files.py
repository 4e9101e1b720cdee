"""File, catalog and literal-row readers.

All readers are lazy. Declared schemas are preferred over inference: inference
costs an extra pass over the input and can guess types differently per file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, date_format: str | None = None,
             mode: str = "PERMISSIVE", **options: str) -> DataFrame:
    """Read CSV with a header.

    Without ``schema`` the types are inferred (an extra pass). A declared
    schema binds by position. ``mode="FAILFAST"`` raises on a malformed row,
    but only for columns that are actually read.
    """
    reader = spark.read.option("header", header).option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              date_format: str | None = None, mode: str = "PERMISSIVE",
              **options: str) -> DataFrame:
    """Read JSON Lines, optionally against a declared schema (a DDL string works)."""
    reader = spark.read.option("mode", mode)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single column ``value``."""
    return spark.read.text(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by (qualified) name; bucket metadata is kept for joins."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str | None = None) -> DataFrame:
    """Literal rows (tuples or ``Row``) as a table, typed by ``schema`` or inferred."""
    return spark.createDataFrame(list(rows), schema)
