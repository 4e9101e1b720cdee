"""Streaming jobs. Each ``stream_*`` function of (spark, data_dir) runs its
stream until all available input is processed (``availableNow``) and returns
the maintained result, read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.money import line_amount, rounded
from quarry.functions.weblog import bytes_or_zero
from quarry.plans.flight_feed import FEED_COLUMNS, judged
from quarry.plans.invoices import SUMMARY_COLUMNS, lines_of_year, REPORT_YEAR
from quarry.plans.survey import count_under_age
from quarry.plans.weblogs import TABLE_COLUMNS, TABLE_SCHEMA, parse_log, referrer_counts
from quarry.session import shared_path

# Version of the streams' state and output layout. A stateful query whose
# state changes must not resume from an old checkpoint, so a new version
# gives every stream a new folder (old ones are left for their owners).
STATE_LAYOUT = 2

SESSION_GAP = "30 minutes"
LATENESS = "6 hours"
ALERT_MIN_DEPARTURES = 10
ALERT_MIN_RATE = 0.2


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``. The file source reads folders or
    globs; a single file is read through a one-file glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, glob or single file) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not any(ch in path for ch in "*?[") and path.endswith(".parquet"):
        path = file_glob(path)
    return reader.parquet(path)


def _schema(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(path).schema.simpleString()[len("struct<"):-1].replace(":", " ")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_each_batch(result: DataFrame, out: str, checkpoint: str,
                         finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Keep a streaming aggregate's full result at ``out``.

    The aggregate runs in complete mode, so every micro-batch carries the
    whole current result (its state lives in the checkpoint) and replaces
    the folder: a replayed batch writes the same rows again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(out)

    return (result.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def append_files(rows: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append rows to a file table; the sink's commit log makes it exactly-once."""
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(out)


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _root(spark: SparkSession, job: str, key: str) -> str:
    """Folder of one stream's checkpoint and outputs, per input and state layout."""
    return shared_path(spark, f"{job}/v{STATE_LAYOUT}", key)


def maintain_referrer_counts(spark: SparkSession, source: str, root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Referrer counts over the log files under ``source`` kept at ``root``;
    run again, it picks up only files it has not seen."""
    lines = read_stream(spark, source, "value STRING", files_per_batch)
    _run(overwrite_each_batch(referrer_counts(lines), f"{root}/result", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/result")


def stream_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer site counts maintained as log lines arrive."""
    return maintain_referrer_counts(spark, _table_path(data_dir, "access_log"),
                                    _root(spark, "stream_referrer_counts", data_dir))


def stream_survey_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under-40 respondents per country, kept current as submissions arrive."""
    root = _root(spark, "stream_survey_country_counts", data_dir)
    path = _table_path(data_dir, "survey_responses")
    rows = read_stream(spark, path, _schema(spark, path))
    _run(overwrite_each_batch(count_under_age(rows.select("Country", "Age")), f"{root}/result", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/result")


def stream_airport_cancellation_alerts(spark: SparkSession, data_dir: str,
                                       min_departures: int = ALERT_MIN_DEPARTURES,
                                       min_rate: float = ALERT_MIN_RATE) -> DataFrame:
    """Origin airports and days with heavy cancellations, as flight rows arrive."""
    root = _root(spark, "stream_airport_cancellation_alerts", data_dir)
    path = _table_path(data_dir, "flights")
    rows = read_stream(spark, path, _schema(spark, path))
    counts = rows.groupBy("ORIGIN", "FL_DATE").agg(F.count(F.lit(1)).alias("departures"),
                                                   F.count_if(F.col("CANCELLED") == 1).alias("cancelled"))

    def alerts(batch: DataFrame) -> DataFrame:
        rate = F.col("cancelled") / F.col("departures")
        return (batch.where((F.col("departures") >= min_departures) & (rate >= min_rate))
                .withColumn("cancel_rate", rate))

    _run(overwrite_each_batch(counts, f"{root}/result", f"{root}/checkpoint", alerts))
    return spark.read.parquet(f"{root}/result")


def stream_weekly_sales(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """The one-year weekly summary maintained as invoice lines arrive; a late
    line updates its own week. The stream keeps per-invoice partial sums as
    state; each batch folds them into the weekly rows."""
    root = _root(spark, "stream_weekly_sales", f"{data_dir}|{year}")
    path = _table_path(data_dir, "invoice_lines")
    rows = read_stream(spark, path, _schema(spark, path))
    per_invoice = (lines_of_year(rows, year).groupBy("Country", "WeekNumber", "InvoiceNo")
                   .agg(F.sum("Quantity").alias("_qty"),
                        F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).alias("_value")))

    def weekly(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("Country", "WeekNumber")
                .agg(F.count("InvoiceNo").alias("NumInvoices"), F.sum("_qty").alias("TotalQuantity"),
                     rounded(F.sum("_value")).alias("InvoiceValue")))

    _run(overwrite_each_batch(per_invoice, f"{root}/result", f"{root}/checkpoint", weekly))
    return spark.read.parquet(f"{root}/result").select(*SUMMARY_COLUMNS)


def stream_access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving log lines appended to the typed day-partitioned table; bad
    lines appended to a quarantine (JSON Lines)."""
    return ingest_log_stream(spark, _table_path(data_dir, "access_log"),
                             _root(spark, "stream_access_log_ingest", data_dir))


def ingest_log_stream(spark: SparkSession, source: str, root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Append the log files under ``source`` to ``root/table`` (typed, by day)
    and ``root/quarantine``; return the table."""
    lines = read_stream(spark, source, "value STRING", files_per_batch)
    parsed = parse_log(lines)
    typed = parsed.where(F.col("ts").isNotNull()).select(
        "host", "ident", "user", "ts", "method", "path", "protocol", F.col("status").cast("int").alias("status"),
        F.when(F.col("bytes") != "-", F.col("bytes").try_cast("bigint")).alias("bytes"),
        "referrer", "agent", "day")
    bad = parsed.where(F.col("ts").isNull()).select("value")
    good_q = append_files(typed, f"{root}/table", f"{root}/checkpoint_table", partition_by=["day"])
    bad_q = append_files(bad, f"{root}/quarantine", f"{root}/checkpoint_quarantine", fmt="json")
    _run(good_q)
    _run(bad_q)
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/table").select(*TABLE_COLUMNS)


def stream_flight_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving flight CSV lines validated one by one: good rows appended to a
    typed table, bad lines' raw text to a quarantine."""
    root = _root(spark, "stream_flight_feed_ingest", data_dir)
    lines = read_stream(spark, _table_path(data_dir, "flight_feed"), "value STRING")
    checked = judged(lines)
    good_q = append_files(checked.where(F.col("reason") == "ok").select(*FEED_COLUMNS),
                          f"{root}/table", f"{root}/checkpoint_table")
    bad_q = append_files(checked.where(F.col("reason") != "ok").select("value", "reason"),
                         f"{root}/quarantine", f"{root}/checkpoint_quarantine", fmt="json")
    _run(good_q)
    _run(bad_q)
    return spark.read.parquet(f"{root}/table").select(*FEED_COLUMNS)


def stream_hourly_traffic(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """Requests, bytes and estimated distinct hosts per UTC hour, as lines
    arrive; lines later than ``lateness`` behind the newest time are dropped
    and closed hours leave the state."""
    return maintain_hourly_traffic(spark, _table_path(data_dir, "access_log"),
                                   _root(spark, "stream_hourly_traffic", data_dir), lateness)


def maintain_hourly_traffic(spark: SparkSession, source: str, root: str, lateness: str = LATENESS,
                            files_per_batch: int | None = None) -> DataFrame:
    """Hourly traffic over the log files under ``source``; an hour is written
    once the watermark has passed its end. The watermark is the newest time of
    all batches before the current one, minus ``lateness``: a line as late as
    that still counts if its hour has not been written."""
    lines = read_stream(spark, source, "value STRING", files_per_batch)
    req = parse_log(lines).where(F.col("ts").isNotNull())
    hourly = (req.withWatermark("ts", lateness).groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), F.sum(bytes_or_zero(F.col("bytes"))).alias("bytes_sent"),
                   F.approx_count_distinct("host", 0.02).alias("distinct_hosts"))
              .select(F.col("w.start").alias("hour"), "requests", "bytes_sent", "distinct_hosts"))
    _run(append_files(hourly, f"{root}/result", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/result")


def stream_access_sessions(spark: SparkSession, data_dir: str, gap: str = SESSION_GAP,
                           lateness: str = LATENESS) -> DataFrame:
    """Each host's visits, emitted when they close (no line within ``gap``
    and the watermark past the session)."""
    return maintain_sessions(spark, _table_path(data_dir, "access_log"),
                             _root(spark, "stream_access_sessions", data_dir), gap, lateness)


def maintain_sessions(spark: SparkSession, source: str, root: str, gap: str = SESSION_GAP,
                      lateness: str = LATENESS, files_per_batch: int | None = None) -> DataFrame:
    """Sessions of the log files under ``source``, appended to ``root/result``
    as they close; ``session_end`` is the session's last request."""
    lines = read_stream(spark, source, "value STRING", files_per_batch)
    req = parse_log(lines).where(F.col("ts").isNotNull()).select("host", "ts")
    sessions = (req.withWatermark("ts", lateness).groupBy("host", F.session_window("ts", gap).alias("s"))
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("requests"))
                .select("host", "session_start", "session_end", "requests"))
    _run(append_files(sessions, f"{root}/result", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/result")
