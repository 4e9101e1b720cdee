"""Streaming jobs: results equal the batch reports once all input is read,
and a job stopped between files and started again loses and repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.plans.weblogs import parse_log, referrer_counts
from quarry.streaming.jobs import ingest_log_stream, maintain_hourly_traffic, maintain_referrer_counts, maintain_sessions
from quarry.streaming.visits import maintain_distinct_lines, maintain_error_warnings, maintain_retries
from tests.conftest import same_rows


def staged_files(spark, sf001, scratch, parts=4):
    lines = spark.read.parquet(os.path.join(sf001, "access_log.parquet"))
    staging = os.path.join(scratch, "staging")
    lines.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return lines, staging, files


def test_referrer_counts_resume(spark, sf001, scratch):
    lines, staging, files = staged_files(spark, sf001, scratch)
    source = os.path.join(scratch, "arriving")
    os.makedirs(source)
    root = os.path.join(scratch, "job")
    for f in files[:2]:
        shutil.copy(os.path.join(staging, f), source)
    first = maintain_referrer_counts(spark, source, root, files_per_batch=1).collect()
    assert sum(r["count"] for r in first) < sum(r["count"] for r in referrer_counts(lines).collect())
    for f in files[2:]:
        shutil.copy(os.path.join(staging, f), source)
    final = maintain_referrer_counts(spark, source, root, files_per_batch=1).collect()
    assert same_rows(final, referrer_counts(lines).collect())
    # A restart with nothing new changes nothing.
    again = maintain_referrer_counts(spark, source, root, files_per_batch=1).collect()
    assert same_rows(again, final)


def test_log_ingest_exactly_once(spark, sf001, scratch):
    lines, staging, files = staged_files(spark, sf001, scratch, parts=3)
    source = os.path.join(scratch, "arriving")
    os.makedirs(source)
    root = os.path.join(scratch, "ingest")
    shutil.copy(os.path.join(staging, files[0]), source)
    ingest_log_stream(spark, source, root, files_per_batch=1)
    for f in files[1:]:
        shutil.copy(os.path.join(staging, f), source)
    table = ingest_log_stream(spark, source, root, files_per_batch=1)
    parsed = parse_log(lines)
    assert table.count() == parsed.where(F.col("ts").isNotNull()).count()
    quarantine = spark.read.schema("value STRING").json(os.path.join(root, "quarantine"))
    assert table.count() + quarantine.count() == lines.count()


def log_line(t: dt.datetime, host: str, path: str = "/a", status: int = 200) -> str:
    """A made-up log line."""
    return f'{host} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "agent"'


def arrive(spark, scratch, step, lines) -> str:
    """Write ``lines`` as the one file of a step; return the glob of all steps."""
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.parquet(os.path.join(scratch, "arriving", f"b{step}"))
    return os.path.join(scratch, "arriving", "*")


def test_hourly_traffic_watermark(spark, scratch):
    base = dt.datetime(2021, 3, 1, 0, 0, 0)
    after = lambda **span: base + dt.timedelta(**span)
    steps = [
        [log_line(after(minutes=5), "h1"), log_line(after(minutes=50), "h2")],
        [log_line(after(hours=8), "h1")],
        # The watermark of the step before holds from here on.
        [log_line(after(hours=8, minutes=1), "h1")],
        # Seven hours behind the newest time: later than the six-hour watermark.
        [log_line(after(hours=1, minutes=10), "h3")],
        [log_line(after(hours=20), "h1")],
    ]
    for i, lines in enumerate(steps):
        source = arrive(spark, scratch, i, lines)
    result = maintain_hourly_traffic(spark, source, os.path.join(scratch, "hourly"), files_per_batch=1)
    got = {r.hour: (r.requests, r.bytes_sent, r.distinct_hosts) for r in result.collect()}
    assert got == {base: (2, 20, 2), after(hours=8): (2, 20, 1)}


def busy_log(seed: int) -> list[list[str]]:
    """Made-up steps of log lines with failures, retries, bursts of errors and
    repeated lines, up to five hours out of order; a last one closes all."""
    pick, start = random.Random(seed), dt.datetime(2021, 3, 1)
    steps = []
    for step in range(3):
        lines = [log_line(start + dt.timedelta(hours=4 * step, seconds=pick.choice([600, 3600, 18_000]) + pick.randrange(0, 4000, 40)),
                          f"h{pick.randrange(4)}", f"/{pick.randrange(4)}", pick.choice([200, 302, 404, 500, 503])) for _ in range(150)]
        steps.append(lines + pick.sample(lines, 20) + (pick.sample(steps[-1], 5) if steps else []) + ["not a log line"])
    return steps + [[log_line(start + dt.timedelta(days=2), "last")], [log_line(start + dt.timedelta(days=4), "last")]]


def parsed(steps: list[list[str]]) -> list[tuple[str, str, str, int, int]]:
    """Each different line once: text, host, path, second and status."""
    out = []
    for text in {v for lines in steps[:3] for v in lines if v.startswith("h")}:
        host, path, status = text.split()[0], text.split()[6], int(text.split()[8])
        at = dt.datetime.strptime(text.split("[")[1].split("]")[0], "%d/%b/%Y:%H:%M:%S %z")
        out.append((text, host, path, int(at.timestamp()), status))
    return out


def run_with_restarts(spark, scratch, steps, maintain) -> list:
    """Run the stream anew after each step, and once more with nothing new."""
    for i, lines in enumerate(steps):
        source = arrive(spark, scratch, i, lines)
        maintain(spark, source, os.path.join(scratch, "job"))
    return maintain(spark, source, os.path.join(scratch, "job")).collect()


def test_distinct_lines_with_restarts(spark, scratch):
    steps = busy_log(1)
    rows = run_with_restarts(spark, scratch, steps, maintain_distinct_lines)
    stored = [r.value for r in rows if not r.value.startswith("last")]
    assert sorted(stored) == sorted(text for text, *_ in parsed(steps))


def test_retries_with_restarts(spark, scratch):
    steps = busy_log(2)
    lines = parsed(steps)
    expected = set()
    for _, host, path, failed, status in lines:
        if status >= 500:
            got = [t for _, h, p, t, s in lines if (h, p) == (host, path) and s < 400 and 1 <= t - failed <= 3600]
            expected.add((host, path, failed, min(got, default=None)))
    second = lambda t: t and int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    rows = run_with_restarts(spark, scratch, steps, maintain_retries)
    found = [(r.host, r.path, second(r.failed_at), second(r.recovered_at)) for r in rows]
    assert len(found) == len(set(found)) and set(found) == expected
    assert len({r is None for *_, r in expected}) == 2


def test_error_warnings_with_restarts(spark, scratch):
    steps = busy_log(3)
    times, expected = defaultdict(list), []
    for _, host, _, second, status in parsed(steps):
        if status >= 400:
            times[host].append(second)
    for host, seconds in times.items():
        last = None
        for now in sorted(set(seconds)):
            errors = sum(now - 3600 <= s <= now for s in seconds)
            if errors >= 5 and (last is None or now - last > 3600):
                expected.append((host, now, errors))
                last = now
    rows = run_with_restarts(spark, scratch, steps, maintain_error_warnings)
    assert len(expected) > 5
    assert sorted((r.host, int(r.warned_at.replace(tzinfo=dt.timezone.utc).timestamp()), r.errors) for r in rows) == sorted(expected)


def test_sessions_emitted_when_closed(spark, scratch):
    base = dt.datetime(2021, 3, 1, 0, 0, 0)
    steps = [
        [log_line(base, "h1"), log_line(base + dt.timedelta(minutes=10), "h1"), log_line(base, "h2")],
        [log_line(base + dt.timedelta(hours=2), "h1")],
        [log_line(base + dt.timedelta(hours=10), "h1")],
    ]
    got = {tuple(r) for r in run_with_restarts(spark, scratch, steps, maintain_sessions)}
    assert got == {("h1", base, base + dt.timedelta(minutes=10), 2), ("h2", base, base, 1),
                   ("h1", base + dt.timedelta(hours=2), base + dt.timedelta(hours=2), 1)}
