"""Streams over web requests that remember earlier lines: failed requests that
were tried again, hosts with bursts of errors, and lines delivered twice.

All read access log lines as they arrive and know each line's time. Lines may
come up to ``LATENESS`` after later ones; what is older than that is forgotten,
so the memory that a stream keeps doesn't grow with the log. Results are
appended once no further line can change them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.plans.weblogs import parse_log
from quarry.streaming.jobs import LATENESS, _root, _run, _table_path, append_files, read_stream

RETRY_SECONDS = 3600
BURST_ERRORS = 5
BURST_SECONDS = 3600


def _requests(spark: SparkSession, source: str, files_per_batch: int | None, first: int = 0, last: int = 999) -> DataFrame:
    """Arriving lines that match the log format, whose time reads and whose
    status is from ``first`` to ``last``.

    All lines move the watermark, whatever their status, so a quiet spell of
    one status holds nothing back. Conditions that don't look at the time would
    be applied before the watermark is taken; hence the one that no time meets.
    """
    timed = parse_log(read_stream(spark, source, "value STRING", files_per_batch)).where(F.col("ts").isNotNull())
    never = F.unix_seconds("ts") < -(1 << 60)
    return timed.withWatermark("ts", LATENESS).where(F.col("status").cast("int").between(first, last) | never)


def maintain_distinct_lines(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Each different log line under ``source`` once, with its time, appended to ``root/result``.

    Equal lines carry the same time, so a line can be forgotten as soon as the
    watermark has passed it: a repeat that comes later still is dropped as late.
    """
    lines = _requests(spark, source, files_per_batch).select("value", "ts")
    _run(append_files(lines.dropDuplicates(["value", "ts"]), f"{root}/result", f"{root}/checkpoint"))
    return spark.read.schema("value STRING, ts TIMESTAMP").parquet(f"{root}/result")


def stream_access_log_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines stored once each although deliveries repeat some."""
    return maintain_distinct_lines(spark, _table_path(data_dir, "access_log"), _root(spark, "stream_access_log_distinct", data_dir))


def maintain_retries(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
                     within: int = RETRY_SECONDS) -> DataFrame:
    """Failed requests under ``source`` and when the same host first got the
    same path, 1 to ``within`` seconds later; null if it never did.

    Failures and successes are two streams, each remembered until the other
    can't match it any more. Repeated lines only repeat matches, of which the
    earliest counts.
    """
    def with_status(first: int, last: int, prefix: str, time: str) -> DataFrame:
        chosen = _requests(spark, source, files_per_batch, first, last)
        return chosen.select(F.col("host").alias(f"{prefix}host"), F.col("path").alias(f"{prefix}path"), F.col("ts").alias(time))

    failed, got = with_status(500, 599, "", "failed_at"), with_status(200, 399, "got_", "got_at")
    soon = F.expr(f"host = got_host AND path = got_path AND got_at >= failed_at + INTERVAL 1 SECOND "
                  f"AND got_at <= failed_at + INTERVAL {within} SECONDS")
    retries = (failed.join(got, soon, "left_outer").groupBy("host", "path", "failed_at")
               .agg(F.min("got_at").alias("recovered_at")))
    _run(append_files(retries, f"{root}/result", f"{root}/checkpoint"))
    return spark.read.schema("host STRING, path STRING, failed_at TIMESTAMP, recovered_at TIMESTAMP").parquet(f"{root}/result")


def stream_failed_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether visitors whose request failed got the page within an hour."""
    return maintain_retries(spark, _table_path(data_dir, "access_log"), _root(spark, "stream_failed_request_retries", data_dir))


def bursts(errors: dict[int, int], last_warning: int | None, fresh: pd.DataFrame) -> tuple[list[tuple[int, int]], int | None]:
    """Warnings raised by the seconds in ``fresh`` (``second``, ``errors``), in
    time order, as (second, errors counted), and the latest warning.

    ``errors`` holds the errors of earlier seconds and is brought up to date:
    only the seconds of the last ``BURST_SECONDS`` stay in it.
    """
    raised = []
    held = sum(errors.values())
    for second, count in fresh.sort_values("second").itertuples(index=False):
        for old in [s for s in errors if s < second - BURST_SECONDS]:
            held -= errors.pop(old)
        errors[second] = errors.get(second, 0) + count
        held += count
        if held >= BURST_ERRORS and (last_warning is None or second - last_warning > BURST_SECONDS):
            raised.append((second, held))
            last_warning = second
    return raised, last_warning


def _host_warnings(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One host's warnings. Its state is at most one count for each second of
    the last ``BURST_SECONDS``, and goes when the host has been quiet that long."""
    if state.hasTimedOut:
        state.remove()
        return
    seconds, counts, last = state.get if state.exists else ([], [], None)
    errors = dict(zip(seconds, counts))
    raised, last = bursts(errors, last, pd.concat(chunks)[["second", "errors"]])
    state.update((list(errors), list(errors.values()), last))
    state.setTimeoutTimestamp(max((max(errors) + BURST_SECONDS + 1) * 1000, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"host": key[0], "second": [s for s, _ in raised], "errors": [n for _, n in raised]})


def maintain_error_warnings(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Hosts under ``source`` with at least ``BURST_ERRORS`` errors within
    ``BURST_SECONDS``, warned of at most once in that time.

    Two streams do this. The first drops repeated lines and counts errors per
    host and second, and appends a second once it is closed. The second one
    reads these counts, which hence arrive in the order of time whatever the
    order of the lines, and keeps each host's last hour. A host with most of
    the errors costs its task one row a second.
    """
    failed = _requests(spark, source, files_per_batch, 400, 599).select("value", "host", "ts").dropDuplicates(["value", "ts"])
    _run(append_files(failed.groupBy("host", "ts").agg(F.count(F.lit(1)).alias("errors")), f"{root}/seconds", f"{root}/checkpoint_seconds"))

    per_second = read_stream(spark, f"{root}/seconds", "host STRING, ts TIMESTAMP, errors LONG").withWatermark("ts", "0 seconds")
    warnings = (per_second.select("host", F.unix_seconds("ts").alias("second"), "errors", "ts").groupBy("host")
                .applyInPandasWithState(_host_warnings, "host STRING, second LONG, errors LONG",
                                        "seconds ARRAY<LONG>, counts ARRAY<LONG>, last LONG", "append", GroupStateTimeout.EventTimeTimeout))
    _run(append_files(warnings.select("host", F.timestamp_seconds("second").alias("warned_at"), "errors"),
                      f"{root}/result", f"{root}/checkpoint"))
    return spark.read.schema("host STRING, warned_at TIMESTAMP, errors LONG").parquet(f"{root}/result")


def stream_host_error_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that cause many errors in a short time, warned of at most once an hour."""
    return maintain_error_warnings(spark, _table_path(data_dir, "access_log"), _root(spark, "stream_host_error_warnings", data_dir))
