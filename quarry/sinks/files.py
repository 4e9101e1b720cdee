"""File and table writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import planned_bytes

# Avro ships inside this Spark build but is not registered under the short
# name "avro"; the class name always resolves.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Planned size of a bucketed table's files.
BUCKET_FILE_BYTES = 512 << 20


def write_avro(df: DataFrame, path: str) -> None:
    """Write ``df`` as Avro files, replacing earlier output."""
    df.write.format(AVRO_FORMAT).mode("overwrite").save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "json",
                      partitions: int | None = None) -> None:
    """One folder per value combination of ``by``; values live only in folder names.

    Rows are rebalanced on the partition columns first: each folder is written
    by one task, so it holds few files, while adaptive execution splits a
    folder that holds a large share of rows over several tasks instead of
    one. There is a write task per core (at least the shuffle width) rather
    than a number derived from the data volume: with many small folders the
    cost is per file and per task, and coalescing small data into one task
    would write every folder in sequence.
    """
    if partitions is None:
        spark = df.sparkSession
        width = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(spark.sparkContext.defaultParallelism, width)
    balanced = df.hint("rebalance", partitions, *by)
    balanced.write.mode("overwrite").partitionBy(*by).format(fmt).save(path)


def write_compact(df: DataFrame, path: str, files: int = 1) -> None:
    """Write a (small) result as ``files`` Parquet files.

    A shuffle into ``files`` partitions is used rather than ``coalesce``, so the
    work upstream keeps its parallelism and only the final write narrows.
    """
    df.repartition(files).write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, buckets: int, by: Sequence[str],
                   sort_by: Sequence[str] | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None, file_bytes: int = BUCKET_FILE_BYTES) -> None:
    """Save a managed table hashed into ``buckets`` on ``by``, replacing it.

    Tables bucketed alike on a join key join without a shuffle. A bucket
    planned at more than ``file_bytes`` is written by several tasks, a file
    each, so the write spreads over the cluster however few the buckets are,
    and however many rows share a key.
    """
    size = planned_bytes(df)
    # The planner gives rows of unknown origin about 2**63 bytes; they count as few.
    parts = -(-size // (buckets * file_bytes)) if size < 1 << 60 else 1
    if parts > 1:
        # The table's own bucket number, so that a task mostly writes to one bucket.
        bucket = F.pmod(F.hash(*by), F.lit(buckets))
        df = df.repartition(buckets * parts, bucket, F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    else:
        df = df.repartition(buckets, *by)
    writer = df.write.mode("overwrite").format(fmt).bucketBy(buckets, *by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.saveAsTable(table)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the database's tables, temporary views left out."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def publish_table(df: DataFrame, database: str, table: str, **bucket_spec) -> list[str]:
    """Save ``df`` as ``database.table`` and return the database's table list.

    The database must exist (see ``quarry.session.job_database``).
    """
    write_bucketed(df, f"{database}.{table}", **bucket_spec)
    return list_tables(df.sparkSession, database)


def materialize(df: DataFrame) -> int:
    """Evaluate every row of ``df``, discard it, and return the row count.

    The rows go to the no-op sink; the count is an observed metric of the same
    pass, so no second job runs.
    """
    seen = Observation("materialize")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df``, counted by whatever run reads it: Spark reports the number of
    rows as the metric ``rows`` of the observation ``name``, to query listeners
    and in the run's event log."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def write_figures(spark: SparkSession, path: str, figures: dict[str, float]) -> None:
    """Keep a job's figures (``name``, ``value``) as a small table beside its
    output, in the folder ``<path>_figures``, replacing earlier ones."""
    rows = [(name, float(value)) for name, value in figures.items()]
    spark.createDataFrame(rows, "name STRING, value DOUBLE").coalesce(1).write.mode("overwrite").parquet(f"{path}_figures")
