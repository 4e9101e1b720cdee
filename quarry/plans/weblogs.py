"""Web access logs: parsing, referrers, traffic, sessions and bots.

Input: ``access_log``, one raw combined-format line per row in ``value``.
Each line is matched once (see ``quarry.functions.weblog``).
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.udf import map_column
from quarry.functions.weblog import (COMBINED_LOG_PATTERN, bytes_or_zero, is_direct, log_time, url_origin,
                                     utc_day, utc_hour, with_log_fields)
from quarry.operators.aggregates import top_n
from quarry.operators.windows import sessionize
from quarry.session import shared_path
from quarry.sinks.files import write_figures
from quarry.sources.files import load_table, read_lines

ACCESS_LOG = "access_log"
SESSION_GAP_SECONDS = 1800
# Sites that the sketch of frequent referrers follows at a time.
TRACKED_SITES = 50_000
TABLE_COLUMNS = ("host", "ident", "user", "ts", "method", "path", "protocol", "status", "bytes",
                 "referrer", "agent", "day")
TABLE_SCHEMA = ("host STRING, ident STRING, user STRING, ts TIMESTAMP, method STRING, path STRING, "
                "protocol STRING, status INT, bytes BIGINT, referrer STRING, agent STRING, day DATE")

# DuckDB forms of the parsing rules, used by the SQL statements below.
_P = COMBINED_LOG_PATTERN.replace("'", "''")


def _x(group: int) -> str:
    """DuckDB expression for one group of the pattern. DuckDB addresses groups
    0-9 only, so every other group is made non-capturing."""
    pieces = _P.split("(")
    pattern = pieces[0] + "".join(("(" if i == group else "(?:") + piece
                                  for i, piece in enumerate(pieces[1:], start=1))
    return f"regexp_extract(value, '{pattern}', 1)"


_DUCK_PARSED = f"""(SELECT value, regexp_matches(value, '{_P}') AS matched,
  {_x(1)} AS host, {_x(4)} AS time,
  {_x(6)} AS path, {_x(8)} AS status,
  {_x(9)} AS bytes, {_x(10)} AS referrer,
  {_x(11)} AS agent,
  try_strptime({_x(4)}, '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM access_log)"""
_DUCK_BYTES = "CASE WHEN bytes = '-' THEN 0 ELSE TRY_CAST(bytes AS BIGINT) END"
_DUCK_DAY = "CAST(timezone('UTC', ts) AS DATE)"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw access log lines as stored."""
    return load_table(spark, data_dir, ACCESS_LOG)


def parse_log(lines: DataFrame) -> DataFrame:
    """Lines with their groups, ``matched``, ``ts`` (UTC instant or null) and ``day``."""
    fields = with_log_fields(lines)
    ts = log_time(F.col("time"))
    return fields.withColumn("ts", ts).withColumn("day", utc_day(F.col("ts")))


def timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching lines whose time reads."""
    return parse_log(log_lines(spark, data_dir)).where(F.col("ts").isNotNull())


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, time text, requested path and referrer of every line; empty
    strings for a line that does not match."""
    fields = with_log_fields(log_lines(spark, data_dir))
    pick = {"host": "host", "date": "time", "request": "path", "referrer": "referrer"}
    return fields.select(*[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in pick.items()])


ACCESS_LOG_PARSE_SQL = f"""
SELECT {_x(1)} AS host, {_x(4)} AS date,
       {_x(6)} AS request, {_x(10)} AS referrer
FROM access_log
"""


def referring_sites(lines: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """The referring site of each request (the referrer cut before its third
    '/'), direct visits ('-') left out. Unmatched lines have the site '' unless
    ``drop_malformed``."""
    fields = with_log_fields(lines)
    if drop_malformed:
        fields = fields.where("matched")
    referrer = F.coalesce(F.col("referrer"), F.lit(""))
    return fields.where(~is_direct(referrer)).select(url_origin(referrer).alias("referrer"))


def referrer_counts(lines: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Requests per referring site, as ``referring_sites`` gives them."""
    return referring_sites(lines, drop_malformed).groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))


def access_log_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per referring site, direct visits left out."""
    return referrer_counts(log_lines(spark, data_dir))


ACCESS_LOG_REFERRER_COUNTS_SQL = f"""
WITH r AS (SELECT {_x(10)} AS referrer FROM access_log)
SELECT array_to_string(string_split(referrer, '/')[1:3], '/') AS referrer, count(*) AS count
FROM r WHERE trim(referrer) <> '-' GROUP BY 1
"""


def access_log_referrer_counts_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer counts over well-formed lines only; the malformed lines are
    counted in the same pass, and the count is kept beside the output."""
    lines = log_lines(spark, data_dir)
    seen = Observation("malformed_lines")
    fields = with_log_fields(lines).observe(seen, F.count_if(~F.col("matched")).alias("malformed"),
                                            F.count(F.lit(1)).alias("lines"))
    referrer = F.col("referrer")
    counts = (fields.where("matched").where(~is_direct(referrer))
              .groupBy(url_origin(referrer).alias("referrer")).agg(F.count(F.lit(1)).alias("count")))
    path = shared_path(spark, "access_log_referrer_counts_valid", data_dir)
    counts.write.mode("overwrite").parquet(path)
    write_figures(spark, path, {"malformed_lines": seen.get["malformed"], "lines": seen.get["lines"]})
    return spark.read.parquet(path)


ACCESS_LOG_REFERRER_COUNTS_VALID_SQL = f"""
WITH r AS (SELECT {_x(10)} AS referrer FROM access_log WHERE regexp_matches(value, '{_P}'))
SELECT array_to_string(string_split(referrer, '/')[1:3], '/') AS referrer, count(*) AS count
FROM r WHERE trim(referrer) <> '-' GROUP BY 1
"""


def ingest_access_log(lines: DataFrame, root: str) -> tuple[str, str]:
    """Parse every line once into a typed log table partitioned by UTC day,
    with a quarantine of the raw lines that do not match or whose time does
    not read. Returns (table folder, quarantine folder); both are replaced.

    One write, split by a ``readable`` flag, keeps the expensive parse to a
    single pass: the table is ``<root>/lines/readable=true`` (partitioned by
    day) and the unreadable lines' text is then copied from the small
    ``readable=false`` part to ``<root>/quarantine`` as JSON Lines, so any
    byte of a line survives the round trip.
    """
    parsed = parse_log(lines)
    readable = F.col("ts").isNotNull()
    staged = parsed.select(
        "host", "ident", "user", "ts", "method", "path", "protocol",
        F.col("status").cast("int").alias("status"),
        F.when(F.col("bytes") != "-", F.col("bytes").try_cast("bigint")).alias("bytes"),
        "referrer", "agent", F.when(~readable, F.col("value")).alias("value"),
        readable.alias("readable"), "day")
    staged.write.mode("overwrite").partitionBy("readable", "day").parquet(f"{root}/lines")
    spark = lines.sparkSession
    bad = spark.read.parquet(f"{root}/lines").where(~F.col("readable").cast("boolean")).select("value")
    bad.write.mode("overwrite").json(f"{root}/quarantine")
    return f"{root}/lines/readable=true", f"{root}/quarantine"


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed log table written by ``ingest_access_log``.

    Read through the parent folder with a partition filter, so an input
    without a single readable line gives an empty table rather than a
    missing folder.
    """
    parent = table.rsplit("/readable=true", 1)[0]
    return (spark.read.schema(TABLE_SCHEMA + ", readable BOOLEAN").parquet(parent)
            .where(F.col("readable")).select(*TABLE_COLUMNS))


def _ingested(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = shared_path(spark, "access_log_ingest", data_dir)
    return ingest_access_log(log_lines(spark, data_dir), root)


def access_log_to_parquet_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, day-partitioned log table (read back)."""
    table, _ = _ingested(spark, data_dir)
    return read_log_table(spark, table)


ACCESS_LOG_TO_PARQUET_BY_DAY_SQL = f"""
SELECT {_x(1)} AS host, {_x(2)} AS ident,
       {_x(3)} AS "user", timezone('UTC', ts) AS ts,
       {_x(5)} AS method, path,
       {_x(7)} AS protocol, CAST(status AS INTEGER) AS status,
       CASE WHEN bytes = '-' THEN NULL ELSE TRY_CAST(bytes AS BIGINT) END AS bytes, referrer, agent,
       {_DUCK_DAY} AS day
FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL
"""


def access_log_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that are not combined-format or whose time does not read."""
    _, quarantine = _ingested(spark, data_dir)
    return spark.read.schema("value STRING").json(quarantine)


ACCESS_LOG_MALFORMED_QUARANTINE_SQL = f"SELECT value FROM {_DUCK_PARSED} WHERE NOT matched OR ts IS NULL"


def access_log_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and status code."""
    return timed_requests(spark, data_dir).groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests"))


ACCESS_LOG_STATUS_DAILY_SQL = f"""
SELECT {_DUCK_DAY} AS day, status, count(*) AS requests FROM {_DUCK_PARSED}
WHERE matched AND ts IS NOT NULL GROUP BY 1, 2
"""


def access_log_top_paths(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested paths."""
    fields = with_log_fields(log_lines(spark, data_dir)).where("matched")
    counts = fields.groupBy("path").agg(F.count(F.lit(1)).alias("requests"))
    return top_n(counts, [F.col("requests").desc(), F.col("path").asc()], n)


ACCESS_LOG_TOP_PATHS_SQL = f"""
WITH c AS (SELECT path, count(*) AS requests FROM {_DUCK_PARSED} WHERE matched GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM c ORDER BY requests DESC, path LIMIT 20
"""


def access_log_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes sent and distinct paths per client host."""
    fields = with_log_fields(log_lines(spark, data_dir)).where("matched")
    return (fields.groupBy("host")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(bytes_or_zero(F.col("bytes"))).alias("bytes_sent"),
                 F.count_distinct("path").alias("distinct_paths")))


ACCESS_LOG_HOST_TRAFFIC_SQL = f"""
SELECT host, count(*) AS requests, CAST(sum({_DUCK_BYTES}) AS BIGINT) AS bytes_sent,
       count(DISTINCT path) AS distinct_paths
FROM {_DUCK_PARSED} WHERE matched GROUP BY host
"""


def access_log_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per UTC hour."""
    req = timed_requests(spark, data_dir)
    return (req.groupBy(utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum(bytes_or_zero(F.col("bytes"))).alias("bytes_sent"),
                 F.count_distinct("host").alias("distinct_hosts")))


ACCESS_LOG_HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS requests,
       CAST(sum({_DUCK_BYTES}) AS BIGINT) AS bytes_sent, count(DISTINCT host) AS distinct_hosts
FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL GROUP BY 1
"""


def access_log_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each host's visits: a new visit after more than ``gap_seconds`` idle."""
    req = timed_requests(spark, data_dir).select("host", "ts")
    return sessionize(req, "host", "ts", gap_seconds)


ACCESS_LOG_SESSIONS_SQL = f"""
WITH r AS (SELECT host, ts FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL),
f AS (SELECT host, ts, CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
        OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) > 1800 THEN 1 ELSE 0 END AS s FROM r),
g AS (SELECT host, ts, sum(s) OVER (PARTITION BY host ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT host, timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end, count(*) AS requests
FROM g GROUP BY host, sid
"""


def access_log_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of requests from agents that call themselves bots."""
    req = timed_requests(spark, data_dir)
    bot = F.lower(F.col("agent")).contains("bot")
    return (req.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.count_if(bot).alias("bot_requests"))
            .withColumn("bot_share", F.col("bot_requests") / F.col("requests")))


ACCESS_LOG_BOT_SHARE_SQL = f"""
SELECT {_DUCK_DAY} AS day, count(*) AS requests, CAST(count_if(contains(lower(agent), 'bot')) AS BIGINT) AS bot_requests,
       count_if(contains(lower(agent), 'bot')) / count(*) AS bot_share
FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL GROUP BY 1
"""


def approx_daily_unique_hosts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact requests and estimated distinct hosts per UTC day (HyperLogLog++,
    relative standard deviation ``rsd``; memory per day is fixed)."""
    req = timed_requests(spark, data_dir)
    return req.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                  F.approx_count_distinct("host", rsd).alias("unique_hosts"))


def approx_top_referrers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent referring sites, in memory that doesn't grow with
    the number of sites.

    A sketch of fixed size finds ten times as many candidates as are asked for;
    a second pass counts just those.
    """
    lines = log_lines(spark, data_dir)
    sites = referring_sites(lines)
    found = sites.agg(F.expr(f"approx_top_k(referrer, {10 * n}, {TRACKED_SITES})").alias("top"))
    likely = found.select(F.explode("top.item").alias("referrer"))
    counts = sites.join(F.broadcast(likely), "referrer").groupBy("referrer").agg(F.count(F.lit(1)).alias("count"))
    top = top_n(counts, [F.col("count").desc(), F.col("referrer").asc()], n)
    return top.select("rank", "referrer", F.col("count").alias("approx_count"))


def access_log_error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, client errors (4xx), server errors (5xx) and their share per UTC day."""
    req = timed_requests(spark, data_dir)
    client = F.count_if(F.col("status").startswith("4"))
    server = F.count_if(F.col("status").startswith("5"))
    out = req.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), client.alias("client_errors"),
                                 server.alias("server_errors"))
    return out.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


ACCESS_LOG_ERROR_RATE_DAILY_SQL = f"""
SELECT {_DUCK_DAY} AS day, count(*) AS requests, CAST(count_if(starts_with(status, '4')) AS BIGINT) AS client_errors,
       CAST(count_if(starts_with(status, '5')) AS BIGINT) AS server_errors,
       (count_if(starts_with(status, '4')) + count_if(starts_with(status, '5'))) / count(*) AS error_rate
FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL GROUP BY 1
"""


def page_steps(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = 300) -> DataFrame:
    """How often one page follows another within a visit, from ``host``, ``ts``
    and ``page``. A host's requests are ordered by second, then by page.

    Requests are ordered within slices of time, and each slice's last request
    is joined to the first of the host's next slice. So a host with a large
    share of all requests is spread over many tasks.
    """
    second = F.unix_seconds("ts")
    seen = requests.select("host", F.floor(second / slice_seconds).alias("slice"),
                           F.struct(second.alias("s"), "page").alias("at")).repartition("host", "slice")
    in_slice = Window.partitionBy("host", "slice").orderBy("at")
    inner = seen.select("at", F.lead("at").over(in_slice).alias("next"))
    edges = seen.groupBy("host", "slice").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    across = edges.select("at", F.lead("first").over(Window.partitionBy("host").orderBy("slice")).alias("next"))
    steps = inner.unionByName(across).where(F.col("next.s") - F.col("at.s") <= gap_seconds)
    return (steps.groupBy(F.col("at.page").alias("from_page"), F.col("next.page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("steps")))


def access_log_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page visitors open next, with the number of times."""
    req = timed_requests(spark, data_dir)
    return page_steps(req.select("host", "ts", F.substring_index("path", "?", 1).alias("page")))


ACCESS_LOG_NEXT_PAGES_SQL = f"""
WITH r AS (SELECT host, epoch(ts) AS s, string_split(path, '?')[1] AS page FROM {_DUCK_PARSED} WHERE matched AND ts IS NOT NULL),
n AS (SELECT s, page, lead(s) OVER w AS next_s, lead(page) OVER w AS next_page FROM r WINDOW w AS (PARTITION BY host ORDER BY s, page))
SELECT page, next_page, count(*) FROM n WHERE next_s - s <= 1800 GROUP BY 1, 2
"""


def merged_site(site: str | None) -> str | None:
    """One spelling for all those of a site: composed Unicode in lower case,
    without the scheme's usual port, host names in their ASCII form."""
    if site is None:
        return None
    scheme, slashes, rest = unicodedata.normalize("NFC", site).lower().partition("//")
    if not slashes:
        return scheme
    host, port = re.fullmatch(r"(.*?)(:[0-9]+)?", rest, re.DOTALL).groups()
    if (scheme, port) in (("http:", ":80"), ("https:", ":443")):
        port = None
    labels = (p if p.isascii() else "xn--" + p.encode("punycode").decode("ascii") for p in host.split("."))
    return f"{scheme}//{'.'.join(labels)}{port or ''}"


def referrer_sites_merged(spark: SparkSession, data_dir: str,
                          merge: Callable[[str | None], str | None] = merged_site) -> DataFrame:
    """Requests per referring site with its spellings merged by ``merge``, a
    Python function of the site's text. It runs once per spelling, not per line."""
    fields = with_log_fields(log_lines(spark, data_dir)).where("matched")
    spellings = (fields.where(~is_direct(F.col("referrer"))).groupBy(url_origin(F.col("referrer")).alias("site"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (map_column(spellings, "site", merge, "string").groupBy("site")
            .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("spellings")))


def log_file_audit(spark: SparkSession, path: str) -> DataFrame:
    """Lines, malformed lines and time range of each web log text file in ``path``."""
    lines = read_lines(spark, path).select("value", F.col("_metadata.file_name").alias("file_name"))
    ts = F.when(F.col("matched"), log_time(F.col("time")))
    return with_log_fields(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("matched")).alias("malformed"),
        F.min(ts).alias("first_time"), F.max(ts).alias("last_time"))


_DUCK_LINES = "(SELECT translate(value, chr(13) || chr(10), '  ') AS value FROM access_log)"
ACCESS_LOG_FILE_AUDIT_SQL = f"""
SELECT 'log-' || length(value) % 8 || '.txt' AS file_name, count(*) AS lines,
       CAST(count_if(NOT matched) AS BIGINT) AS malformed,
       timezone('UTC', min(ts) FILTER (matched)) AS first_time, timezone('UTC', max(ts) FILTER (matched)) AS last_time
FROM {_DUCK_PARSED.replace("FROM access_log", f"FROM {_DUCK_LINES}")} GROUP BY 1
"""
