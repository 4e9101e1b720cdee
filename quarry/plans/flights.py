"""Flights: airport and carrier statistics, data quality, layouts, exports,
joins and the route network.

Input: ``flights``, one row per scheduled flight. Clock columns are HHmm
integers (see ``quarry.functions.clock``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.clock import clock_delay, clock_minutes, valid_clock
from quarry.functions.dates import month_start
from quarry.operators.aggregates import aggregate_by, rollup_levels, top_n_per_group
from quarry.operators.joins import broadcast_join, bucketed_join, shuffle_join
from quarry.operators.layout import partition_profile, rebalance
from quarry.operators.sampling import stratified_sample
from quarry.operators.windows import trailing_mean
from quarry.session import job_database, shared_path
from quarry.sinks.files import AVRO_FORMAT, counted, publish_table, write_avro, write_bucketed, write_partitioned
from quarry.sources.files import load_table, read_json

log = logging.getLogger(__name__)

FLIGHTS = "flights"
FLIGHT_COLUMNS = ("id", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "ORIGIN_CITY_NAME", "DEST",
                  "DEST_CITY_NAME", "CRS_DEP_TIME", "DEP_TIME", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME",
                  "ARR_TIME", "CANCELLED", "DISTANCE")
FLIGHT_DDL = ("id BIGINT, FL_DATE DATE, OP_CARRIER STRING, OP_CARRIER_FL_NUM INT, ORIGIN STRING, "
              "ORIGIN_CITY_NAME STRING, DEST STRING, DEST_CITY_NAME STRING, CRS_DEP_TIME INT, DEP_TIME INT, "
              "WHEELS_ON INT, TAXI_IN INT, CRS_ARR_TIME INT, ARR_TIME INT, CANCELLED INT, DISTANCE INT")
ON_TIME_MINUTES = 15
SAMPLE_SEED = 42

# DuckDB forms of the clock rules, used by the SQL statements below.
def _duck_minutes(c: str) -> str:
    return f"(CASE WHEN {c} = 2400 THEN 0 ELSE CAST(floor({c} / 100) AS INTEGER) * 60 + (({c} % 100) + 100) % 100 END)"


def _duck_delay(s: str, a: str) -> str:
    return f"(((({_duck_minutes(a)} - {_duck_minutes(s)} + 720) % 1440) + 1440) % 1440 - 720)"


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights table as stored."""
    return load_table(spark, data_dir, FLIGHTS)


def carrier_origin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw departure clock value and total distance per carrier and origin."""
    return aggregate_by(flights(spark, data_dir), ["OP_CARRIER", "ORIGIN"],
                        {"avg_dep_time": F.avg("DEP_TIME"), "total_distance": F.sum("DISTANCE")})


CARRIER_ORIGIN_STATS_SQL = """
SELECT OP_CARRIER, ORIGIN, avg(DEP_TIME) AS avg_dep_time, CAST(sum(DISTANCE) AS BIGINT) AS total_distance
FROM flights GROUP BY 1, 2
"""


def flight_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, cancellations and distance per directed route."""
    df = flights(spark, data_dir)
    return (df.groupBy("ORIGIN", "DEST")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 F.avg("DISTANCE").alias("avg_distance"))
            .select("ORIGIN", "DEST", "flights", "cancelled",
                    (F.col("cancelled") / F.col("flights")).alias("cancel_rate"), "avg_distance"))


FLIGHT_ROUTE_STATS_SQL = """
SELECT ORIGIN, DEST, count(*) AS flights, CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled,
       count_if(CANCELLED = 1) / count(*) AS cancel_rate, avg(DISTANCE) AS avg_distance
FROM flights GROUP BY 1, 2
"""


def airport_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, cancellations and mean departure delay per origin and day."""
    df = flights(spark, data_dir)
    return (df.groupBy("ORIGIN", "FL_DATE")
            .agg(F.count(F.lit(1)).alias("departures"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 F.avg(clock_delay(F.col("CRS_DEP_TIME"), F.col("DEP_TIME"))).alias("avg_dep_delay")))


AIRPORT_DAILY_DEPARTURES_SQL = f"""
SELECT ORIGIN, FL_DATE, count(*) AS departures, CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled,
       avg({_duck_delay('CRS_DEP_TIME', 'DEP_TIME')}) AS avg_dep_delay
FROM flights GROUP BY 1, 2
"""


def carrier_on_time_performance(spark: SparkSession, data_dir: str, on_time: int = ON_TIME_MINUTES) -> DataFrame:
    """Monthly arrivals, on-time share, mean arrival delay and cancellations per carrier."""
    df = flights(spark, data_dir)
    arrived = (F.col("CANCELLED") != 1) & F.col("ARR_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull()
    delay = F.when(arrived, clock_delay(F.col("CRS_ARR_TIME"), F.col("ARR_TIME")))
    out = (df.groupBy("OP_CARRIER", month_start(F.col("FL_DATE")).alias("month"))
           .agg(F.count(F.lit(1)).alias("scheduled"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                F.count_if(arrived).alias("arrived"), F.count_if(delay <= on_time).alias("on_time"),
                F.avg(delay).alias("avg_arrival_delay")))
    rate = F.when(F.col("arrived") > 0, F.col("on_time") / F.col("arrived"))
    return out.select("OP_CARRIER", "month", "scheduled", "cancelled", "arrived", "on_time",
                      rate.alias("on_time_rate"), "avg_arrival_delay")


CARRIER_ON_TIME_PERFORMANCE_SQL = f"""
WITH f AS (SELECT *, (CANCELLED IS DISTINCT FROM 1) AND ARR_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL AS arrived,
                  {_duck_delay('CRS_ARR_TIME', 'ARR_TIME')} AS delay FROM flights)
SELECT OP_CARRIER, CAST(date_trunc('month', FL_DATE) AS DATE) AS month, count(*) AS scheduled,
       CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled, CAST(count_if(arrived) AS BIGINT) AS arrived, CAST(count_if(arrived AND delay <= 15) AS BIGINT) AS on_time,
       CASE WHEN count_if(arrived) > 0 THEN count_if(arrived AND delay <= 15) / count_if(arrived) END AS on_time_rate,
       avg(CASE WHEN arrived THEN delay END) AS avg_arrival_delay
FROM f GROUP BY 1, 2
"""


def with_anomalies(df: DataFrame) -> DataFrame:
    """Flight rows with the consistency rules each one breaks, in ``reasons``."""
    cancelled = F.col("CANCELLED")
    actual = ["DEP_TIME", "WHEELS_ON", "TAXI_IN", "ARR_TIME"]
    clocks = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]
    any_actual = F.greatest(*[F.col(c).isNotNull() for c in actual])
    bad_clock = F.greatest(*[F.coalesce(~valid_clock(F.col(c)), F.lit(False)) for c in clocks])
    taxi = (F.col("WHEELS_ON").isNotNull() & F.col("TAXI_IN").isNotNull() & F.col("ARR_TIME").isNotNull()
            & (F.pmod(clock_minutes(F.col("WHEELS_ON")) + F.col("TAXI_IN"), F.lit(1440))
               != clock_minutes(F.col("ARR_TIME"))))
    rules = {
        "cancelled_with_times": (cancelled == 1) & any_actual,
        "missing_arrival": (cancelled == 0) & F.col("ARR_TIME").isNull(),
        "bad_cancel_flag": cancelled.isNull() | ~cancelled.isin(0, 1),
        "bad_clock": bad_clock,
        "taxi_mismatch": taxi,
        "missing_distance": F.col("DISTANCE").isNull() | (F.col("DISTANCE") <= 0),
    }
    reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def flight_record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows breaking consistency rules, one row per row and rule.

    All rows are judged once and written in one pass: those that break none to
    the folder ``clean=true`` of the job's output, the flagged to ``clean=false``.
    """
    df = flights(spark, data_dir)
    root = shared_path(spark, "flight_record_anomalies", data_dir)
    judged = with_anomalies(df).withColumn("clean", F.size("reasons") == 0)
    judged.write.mode("overwrite").partitionBy("clean").parquet(root)
    flagged = spark.read.schema(judged.schema).parquet(root).where(~F.col("clean"))
    return flagged.select("id", F.explode("reasons").alias("reason"))


_DUCK_BAD_CLOCK = " OR ".join(f"({c} IS NOT NULL AND ({c} < 0 OR {c} > 2400 OR (({c} % 100) + 100) % 100 >= 60))"
                               for c in ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"])

FLIGHT_RECORD_ANOMALIES_SQL = f"""
SELECT id, 'cancelled_with_times' AS reason FROM flights WHERE CANCELLED = 1
  AND (DEP_TIME IS NOT NULL OR WHEELS_ON IS NOT NULL OR TAXI_IN IS NOT NULL OR ARR_TIME IS NOT NULL)
UNION ALL SELECT id, 'missing_arrival' FROM flights WHERE CANCELLED = 0 AND ARR_TIME IS NULL
UNION ALL SELECT id, 'bad_cancel_flag' FROM flights WHERE CANCELLED IS NULL OR CANCELLED NOT IN (0, 1)
UNION ALL SELECT id, 'bad_clock' FROM flights WHERE {_DUCK_BAD_CLOCK}
UNION ALL SELECT id, 'taxi_mismatch' FROM flights WHERE WHEELS_ON IS NOT NULL AND TAXI_IN IS NOT NULL
  AND ARR_TIME IS NOT NULL AND ((({_duck_minutes('WHEELS_ON')} + TAXI_IN) % 1440) + 1440) % 1440 <> {_duck_minutes('ARR_TIME')}
UNION ALL SELECT id, 'missing_distance' FROM flights WHERE DISTANCE IS NULL OR DISTANCE <= 0
"""


def airport_monthly_rank(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top origin airports by departures in each month, ties sharing a rank."""
    df = flights(spark, data_dir)
    counts = (df.groupBy(month_start(F.col("FL_DATE")).alias("month"), "ORIGIN")
              .agg(F.count(F.lit(1)).alias("departures")))
    return top_n_per_group(counts, ["month"], [F.col("departures").desc()], n, dense=True)


AIRPORT_MONTHLY_RANK_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', FL_DATE) AS DATE) AS month, ORIGIN, count(*) AS departures FROM flights GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY departures DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def flight_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and cancellations per carrier and origin, with carrier
    subtotals and a grand total."""
    measures = {"flights": F.count(F.lit(1)), "cancelled": F.count_if(F.col("CANCELLED") == 1)}
    return rollup_levels(flights(spark, data_dir), ["OP_CARRIER", "ORIGIN"], measures)


FLIGHT_COUNTS_ROLLUP_SQL = """
SELECT OP_CARRIER, ORIGIN, CAST(grouping(OP_CARRIER) + grouping(ORIGIN) AS INTEGER) AS level,
       count(*) AS flights, CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled
FROM flights GROUP BY ROLLUP (OP_CARRIER, ORIGIN)
"""


def carrier_delay_moving_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily mean departure delay per carrier and its trailing ``days``-day mean."""
    df = flights(spark, data_dir)
    daily = (df.groupBy("OP_CARRIER", "FL_DATE")
             .agg(F.avg(clock_delay(F.col("CRS_DEP_TIME"), F.col("DEP_TIME"))).alias("daily_delay"))
             .where(F.col("daily_delay").isNotNull()))
    return trailing_mean(daily, "daily_delay", ["OP_CARRIER"], "FL_DATE", days, "avg_7d")


CARRIER_DELAY_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT OP_CARRIER, FL_DATE, avg({_duck_delay('CRS_DEP_TIME', 'DEP_TIME')}) AS daily_delay
           FROM flights GROUP BY 1, 2 HAVING daily_delay IS NOT NULL)
SELECT *, avg(daily_delay) OVER (PARTITION BY OP_CARRIER ORDER BY FL_DATE
          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_7d FROM d
"""


def flight_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of flights, drawn independently within each carrier."""
    df = flights(spark, data_dir)
    return stratified_sample(df, "OP_CARRIER", fraction, seed, ["id"]).select("id", "OP_CARRIER", "FL_DATE")


def flight_rebalance(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Flights spread evenly over exactly ``partitions`` partitions."""
    return rebalance(flights(spark, data_dir), partitions)


def flight_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Rows per partition after rebalancing flights into ``partitions``."""
    return partition_profile(flight_rebalance(spark, data_dir, partitions))


def flight_avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights converted to Avro (replacing earlier output), read back. The rows
    of each written file are kept in the folder ``<output>_partitions``."""
    df = flights(spark, data_dir)
    path = shared_path(spark, "flight_avro_export", data_dir)
    write_avro(df, path)
    written = spark.read.format(AVRO_FORMAT).load(path)
    (written.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{path}_partitions"))
    return written.select(*FLIGHT_COLUMNS)


def flight_partitioned_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights as JSON Lines in one folder per carrier and origin, read back
    with the flights schema."""
    df = flights(spark, data_dir)
    path = shared_path(spark, "flight_partitioned_json_export", data_dir)
    write_partitioned(df, path, ["OP_CARRIER", "ORIGIN"], "json")
    return spark.read.schema(FLIGHT_DDL).json(path).select(*FLIGHT_COLUMNS)


FLIGHTS_DATABASE = "flight_tables"
# CSV storage that keeps empty strings, padding and line breaks as they are.
CSV_TABLE_OPTIONS = {"nullValue": "\\N", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def flight_bucketed_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights published as a managed CSV table, 5 buckets hashed and sorted on
    carrier and origin; the database listing is reported and the table read back."""
    db = job_database(spark, FLIGHTS_DATABASE)
    table = "flights_by_carrier_origin"
    tables = publish_table(flights(spark, data_dir), db, table, buckets=5, by=["OP_CARRIER", "ORIGIN"],
                           sort_by=["OP_CARRIER", "ORIGIN"], fmt="csv", options=CSV_TABLE_OPTIONS)
    log.info("tables in %s: %s", db, tables)
    return spark.table(f"{db}.{table}").select(*FLIGHT_COLUMNS)


FLIGHTS_SQL = "SELECT * FROM flights"


def _in_flight_order(joined: DataFrame) -> DataFrame:
    return joined.select(*[c for c in FLIGHT_COLUMNS if c in joined.columns])


def broadcast_flight_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two column halves of flight records on ``id``, copying the right
    half to every task (in slices if it is large) so the left half stays in
    place; the run that reads the result
    counts its rows (see ``quarry.sinks.files.counted``)."""
    return counted(_in_flight_order(broadcast_join(left, right, "id")), "broadcast_flight_join")


def shuffle_flight_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """The same join with both halves repartitioned on ``id`` and nothing broadcast."""
    return counted(_in_flight_order(shuffle_join(left, right, "id")), "shuffle_flight_join")


def bucketed_flight_join(left: DataFrame, right: DataFrame, buckets: int = 3) -> DataFrame:
    """Save both halves as managed Parquet tables in ``buckets`` buckets on
    ``id`` (replacing earlier ones), then join the tables by name: both sides
    are already partitioned alike, so no row moves between tasks."""
    spark = left.sparkSession
    db = job_database(spark, FLIGHTS_DATABASE)
    write_bucketed(left, f"{db}.flights_left", buckets, ["id"], ["id"])
    write_bucketed(right, f"{db}.flights_right", buckets, ["id"], ["id"])
    return counted(_in_flight_order(bucketed_join(spark, f"{db}.flights_left", f"{db}.flights_right", "id")), "bucketed_flight_join")


def typed_json_load(spark: SparkSession, path: str) -> DataFrame:
    """Flight records from JSON Lines against the declared flights schema
    (a DDL string), dates as month/day/year; a malformed record fails the read."""
    return read_json(spark, path, FLIGHT_DDL, date_format="M/d/y", mode="FAILFAST").select(*FLIGHT_COLUMNS)


def flight_cancellations_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and cancellation rate per carrier and scheduled
    departure hour, to show when in the day each carrier cancels."""
    df = flights(spark, data_dir).where(F.col("CRS_DEP_TIME").isNotNull())
    hour = F.floor(clock_minutes(F.col("CRS_DEP_TIME")) / 60).cast("int")
    out = (df.groupBy("OP_CARRIER", hour.alias("dep_hour"))
           .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled")))
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


FLIGHT_CANCELLATIONS_BY_DEPARTURE_HOUR_SQL = f"""
SELECT OP_CARRIER, CAST(floor({_duck_minutes('CRS_DEP_TIME')} / 60) AS INTEGER) AS dep_hour, count(*) AS flights,
       CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled, count_if(CANCELLED = 1) / count(*) AS cancel_rate
FROM flights WHERE CRS_DEP_TIME IS NOT NULL GROUP BY 1, 2
"""


# Origin airports and days with at least 10 departures of which at least a
# fifth were cancelled (what the cancellation-alert stream maintains).
AIRPORT_CANCELLATION_ALERTS_SQL = """
SELECT ORIGIN, FL_DATE, count(*) AS departures, CAST(count_if(CANCELLED = 1) AS BIGINT) AS cancelled,
       count_if(CANCELLED = 1) / count(*) AS cancel_rate
FROM flights GROUP BY 1, 2 HAVING count(*) >= 10 AND count_if(CANCELLED = 1) / count(*) >= 0.2
"""


def scheduled_flights(rows: DataFrame) -> DataFrame:
    """Flights that weren't cancelled, with their scheduled departure and
    arrival as minutes since 1970: ``leaves`` and ``arrives``. An arrival clock
    below the departure clock means the next day; clocks count as one zone."""
    def minutes(hhmm: str):
        return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100

    taken = rows.where("CANCELLED = 0 and CRS_DEP_TIME is not null and CRS_ARR_TIME is not null")
    day = F.unix_date("FL_DATE").cast("bigint") * 1440
    next_day = F.when(minutes("CRS_ARR_TIME") < minutes("CRS_DEP_TIME"), 1440).otherwise(0)
    return taken.select("id", "ORIGIN", "DEST", (day + minutes("CRS_DEP_TIME")).alias("leaves"),
                        (day + minutes("CRS_ARR_TIME") + next_day).alias("arrives"))


def flight_connections(spark: SparkSession, data_dir: str, shortest: int = 45, longest: int = 180) -> DataFrame:
    """How many onward flights each arriving flight could connect to: those that
    leave its airport ``shortest`` to ``longest`` minutes later for anywhere
    but where it came from.

    Departures are counted per minute first, so no arrival meets single
    flights: the count is all departures of the span less those going back.
    """
    taken = scheduled_flights(flights(spark, data_dir))
    departures = taken.select(F.col("ORIGIN").alias("airport"), F.col("DEST").alias("other"),
                              F.col("leaves").alias("minute"), F.lit(1).alias("n"))
    arrivals = taken.select(F.col("DEST").alias("airport"), F.col("ORIGIN").alias("other"),
                            F.col("arrives").alias("minute"), F.lit(0).alias("n"))
    per_route = departures.unionByName(arrivals).groupBy("airport", "other", "minute").agg(F.sum("n").alias("n"))
    per_airport = per_route.groupBy("airport", "minute").agg(F.sum("n").alias("n"))

    def following(*keys: str):
        span = Window.partitionBy(*keys).orderBy("minute").rangeBetween(shortest, longest)
        return F.coalesce(F.sum("n").over(span), F.lit(0))

    onward = (per_route.withColumn("back", following("airport", "other"))
              .join(per_airport.withColumn("all", following("airport")), ["airport", "minute"])
              .select(F.col("airport").alias("DEST"), F.col("other").alias("ORIGIN"), F.col("minute").alias("arrives"),
                      (F.col("all") - F.col("back")).alias("onward_flights")))
    wall_clock = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, int(arrives))")
    return taken.join(onward, ["DEST", "ORIGIN", "arrives"]).select("id", "DEST", wall_clock.alias("arrival"), "onward_flights")


FLIGHT_CONNECTIONS_SQL = """
WITH m AS (SELECT id, ORIGIN, DEST, FL_DATE, CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS d,
    CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100 AS a
  FROM flights WHERE CANCELLED = 0 AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL),
t AS (SELECT id, ORIGIN, DEST, FL_DATE + to_minutes(d) AS leaves,
    FL_DATE + to_minutes(a + CASE WHEN a < d THEN 1440 ELSE 0 END) AS arrives FROM m)
SELECT x.id, x.DEST, x.arrives, count(y.id) AS onward_flights
FROM t x LEFT JOIN t y ON y.ORIGIN = x.DEST AND y.DEST <> x.ORIGIN
  AND y.leaves BETWEEN x.arrives + INTERVAL 45 MINUTE AND x.arrives + INTERVAL 180 MINUTE
GROUP BY 1, 2, 3
"""


def route_overlaps(rows: DataFrame) -> DataFrame:
    """For each flight of ``rows``, how many others are in the air on the same
    route at the same time (see ``scheduled_flights`` for which count).

    Flights that overlap one are those that left before it arrives, less those
    that had arrived when it leaves. Both are running counts over the minutes
    of a route, so no two flights are ever compared, and a busy route costs a
    task one row per minute.
    """
    route = ["ORIGIN", "DEST"]
    taken = scheduled_flights(rows)
    events = [taken.select(*route, F.col(at).alias("minute"), *(F.lit(int(kind == at)).alias(kind) for kind in ("leaves", "arrives")),
                           (F.col("leaves") == F.col("arrives")).cast("int").alias("instant")) for at in ("leaves", "arrives")]
    minutes = events[0].unionByName(events[1]).groupBy(*route, "minute").agg(*(F.sum(c).alias(c) for c in ("leaves", "arrives", "instant")))
    running = Window.partitionBy(*route).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = minutes.select(*route, "minute", (F.sum("leaves").over(running) - F.col("leaves")).alias("left_before"),
                            F.sum("arrives").over(running).alias("arrived"),
                            # Each of these stands among the departures and the arrivals of its minute.
                            (F.col("instant") / 2).cast("bigint").alias("instant"))
    at_arrival = counts.select(*route, F.col("minute").alias("arrives"), "left_before")
    at_departure = counts.select(*route, F.col("minute").alias("leaves"), "arrived", "instant")
    # A flight that takes no time neither leaves before it arrives nor overlaps another such one of its minute.
    itself = F.when(F.col("leaves") == F.col("arrives"), -F.col("instant")).otherwise(1)
    overlaps = F.col("left_before") - F.col("arrived") - itself
    return (taken.join(at_arrival, [*route, "arrives"], "left").join(at_departure, [*route, "leaves"], "left")
            .select("id", F.coalesce(overlaps, F.lit(0)).alias("overlaps")))


def flight_route_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that compete with each other: on one route at the same time."""
    return route_overlaps(flights(spark, data_dir))


FLIGHT_ROUTE_OVERLAPS_SQL = """
WITH m AS (SELECT id, ORIGIN, DEST, FL_DATE, CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS d,
    CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100 AS a
  FROM flights WHERE CANCELLED = 0 AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL),
t AS (SELECT id, ORIGIN, DEST, FL_DATE + to_minutes(d) AS leaves,
    FL_DATE + to_minutes(a + CASE WHEN a < d THEN 1440 ELSE 0 END) AS arrives FROM m)
SELECT x.id, count(y.id) AS overlaps
FROM t x LEFT JOIN t y ON y.ORIGIN = x.ORIGIN AND y.DEST = x.DEST AND y.id <> x.id AND y.leaves < x.arrives AND x.leaves < y.arrives
GROUP BY 1
"""


def json_field_report(spark: SparkSession, path: str) -> DataFrame:
    """Fields found in JSON Lines whose schema nobody declared, with the type
    that all their values share and the number of records that hold them."""
    found = read_json(spark, path)
    if not found.columns:
        return spark.createDataFrame([], "field STRING, type STRING, records BIGINT")
    fields = [F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString().upper()).alias("type"),
                       F.count(F.col(f"`{f.name}`")).alias("records")) for f in found.schema.fields]
    return found.agg(F.array(*fields).alias("fields")).select(F.inline("fields"))


FLIGHT_JSON_FIELD_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS field, '{'BIGINT' if kind == 'INT' or kind == 'BIGINT' else 'STRING'}' AS type, count({c}) AS records "
    f"FROM flights HAVING count({c}) > 0" for c, kind in (pair.split(" ") for pair in FLIGHT_DDL.split(", ")))
