"""What visitors ask for: the parameters of requested URLs.

Input: ``access_log``, one raw combined-format line per row in ``value``.
Equal queries of one host are counted before their parameters are read, so the
Python table function sees each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.urls import register_url_parameters
from quarry.plans.weblogs import log_lines, parse_log


def requested_parameters(lines: DataFrame) -> DataFrame:
    """Per host and query, each of its parameters: ``host``, ``name``, ``value``,
    ``requests`` (lines with this query) and ``latest`` (the last of their
    times that reads). Lines that don't match the log format don't count."""
    spark = lines.sparkSession
    query = F.expr("substring(path, instr(path, '?') + 1)")
    queries = (parse_log(lines).where(F.col("matched") & F.col("path").contains("?"))
               .groupBy("host", query.alias("query")).agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("latest")))
    function = register_url_parameters(spark)
    return spark.sql(f"SELECT host, name, value, requests, latest FROM {{queries}}, LATERAL {function}(query)", queries=queries)


def access_log_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each parameter value is requested, and by how many hosts."""
    by_host = requested_parameters(log_lines(spark, data_dir)).groupBy("name", "value", "host").agg(F.sum("requests").alias("requests"))
    return by_host.groupBy("name", "value").agg(F.sum("requests").alias("requests"), F.count("host").alias("hosts"))


def visitor_profiles(lines: DataFrame) -> DataFrame:
    """Each host's parameters as one map from name to latest value. Of several
    values at the latest time, the greatest by code point counts."""
    sent = requested_parameters(lines).where("latest is not null")
    latest = sent.groupBy("host", "name").agg(F.max(F.struct("latest", "value"))["value"].alias("value"))
    return latest.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("parameters"))


def access_log_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each visitor last searched for and chose."""
    return visitor_profiles(log_lines(spark, data_dir))
