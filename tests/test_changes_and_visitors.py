"""Table changes, merged histories, overlaps, trends, sheets and visitors'
parameters against brute force and worked cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import median
from urllib.parse import unquote_to_bytes

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.trend import trend_over
from quarry.functions.urls import parameters
from quarry.operators.changes import apply_changes, table_changes
from quarry.plans import flights, invoices, visitors, weblogs
from tests.conftest import same_rows

FLIGHT = "id long, ORIGIN string, DEST string, FL_DATE date, CANCELLED int, CRS_DEP_TIME int, CRS_ARR_TIME int"


def test_applying_changes_gives_the_new_table(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None), ("d", None)], "k string, v double")
    new = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", None), ("e", None)], "k string, v double")
    changes = table_changes(old, new, "k", "v")
    assert same_rows(changes.collect(), [("b", "changed", 2.0, 3.0), ("d", "removed", None, None), ("e", "added", None, None)])
    assert same_rows(apply_changes(old, changes, "k", "v").collect(), new.collect())


def test_overlaps_of_instant_and_overnight_flights(spark):
    """Made-up schedules, with flights that take no time, cross midnight or lack an airport."""
    pick = random.Random(3)
    clock = lambda: pick.choice([0, 5, 600, 605, 610, 2350, 2400])
    rows = [(i, pick.choice(["A", "B", None]), "C", f"2000-01-0{pick.randrange(1, 4)}", int(i % 9 == 0), clock(), clock()) for i in range(300)]
    table = spark.createDataFrame(rows, FLIGHT.replace("FL_DATE date", "FL_DATE string")).withColumn("FL_DATE", F.to_date("FL_DATE"))
    con = duckdb.connect()
    con.register("flights", table.toArrow())
    assert same_rows(flights.route_overlaps(table).collect(), con.execute(flights.FLIGHT_ROUTE_OVERLAPS_SQL).fetchall())


def test_overlaps_compare_no_two_flights(spark, sf001):
    plan = flights.flight_route_overlaps(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_trend_ignores_a_bulk_order(spark):
    """Made-up sales: two more units each month, and one bulk order."""
    series = [5000 if m == 9 else 10 + 2 * m for m in range(24)]
    slopes = [(series[j] - series[i]) / (j - i) for i in range(24) for j in range(i + 1, 24)]
    monthly = spark.createDataFrame(list(enumerate(series)), "month int, units long").repartition(3)
    assert monthly.groupBy(F.lit(1)).agg(trend_over(24, "month", "units").alias("t")).first().t == median(slopes) == 2.0


def test_query_parameters():
    assert parameters("q=blue+mug&page=2&x&&=") == {("q", "blue mug"), ("page", "2"), ("x", ""), ("", "")}
    assert parameters("a=%C3%A9%2B%zz%4&a=%C3%A9%2B%zz%4") == {("a", "é+%zz%4")}
    # Bytes that aren't UTF-8 leave the text as written, escapes and all.
    assert parameters("b+c=%ff+%20&%e9=1") == {("b c", "%ff+%20"), ("%e9", "1")}
    assert parameters("a=b=c") == {("a", "b=c")}


def test_parameters_and_profiles_against_brute_force(spark, sf001):
    def decode(text):
        raw = unquote_to_bytes(text.replace("+", " "))
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return text

    requests, hosts, latest = Counter(), defaultdict(set), {}
    # Parsed lines come from the tested log parser.
    for r in weblogs.parse_log(weblogs.log_lines(spark, sf001)).where("matched").select("host", "path", "ts").collect():
        pieces = [p for p in r.path.partition("?")[2].split("&") if p]
        for name, value in {(decode(p.partition("=")[0]), decode(p.partition("=")[2])) for p in pieces}:
            requests[name, value] += 1
            hosts[name, value].add(r.host)
            if r.ts is not None:
                latest[r.host, name] = max(latest.get((r.host, name), (r.ts, value)), (r.ts, value))
    found = visitors.access_log_url_parameters(spark, sf001).collect()
    assert len(found) > 5 and {tuple(r) for r in found} == {(*k, n, len(hosts[k])) for k, n in requests.items()}
    profiles = defaultdict(dict)
    for (host, name), (_, value) in latest.items():
        profiles[host][name] = value
    assert {r.host: r.parameters for r in visitors.access_log_visitor_profiles(spark, sf001).collect()} == profiles
