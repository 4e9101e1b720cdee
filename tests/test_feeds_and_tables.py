"""Reads without a declared schema, merged site spellings, and the tables that
jobs write beside their result."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import flights, orders, survey, weblogs
from quarry.session import shared_path


def test_survey_feed_takes_names_and_types_from_the_data(spark):
    # Made-up answers: the header comes second and is repeated nowhere.
    records = ['2014-08-27 11:29:31,37,"F",NA,"said ""no"", then\r\nleft \\ "',
               'Timestamp,Age,Gender,state,comments',
               "", '2014-08-27 11:29:32,41,"",,', '2014-08-27 11:29:33,329', '2014-08-27 11:29:34,8,M,IL,x,surplus']
    df = survey.read_survey_feed(spark.createDataFrame([(r,) for r in records], "value STRING"))
    assert [t for _, t in df.dtypes] == ["timestamp_ntz", "bigint", "string", "string", "string"]
    assert sorted(tuple(r) for r in df.collect()) == [
        (dt.datetime(2014, 8, 27, 11, 29, 31), 37, "F", "NA", 'said "no", then\r\nleft \\ '),
        (dt.datetime(2014, 8, 27, 11, 29, 32), 41, None, None, None),
        (dt.datetime(2014, 8, 27, 11, 29, 33), 329, None, None, None),
        (dt.datetime(2014, 8, 27, 11, 29, 34), 8, "M", "IL", "x")]


def test_survey_feed_needs_a_header(spark):
    with pytest.raises(ValueError, match="header"):
        survey.read_survey_feed(spark.createDataFrame([("1,2",)], "value STRING"))


def test_few_unreadable_values_do_not_change_a_column_type(spark):
    rows = spark.createDataFrame([(str(i), "NA") for i in range(99)] + [("oops", "1")], "n STRING, t STRING")
    typed = survey.typed_from_text(rows)
    assert typed.dtypes == [("n", "bigint"), ("t", "string")]
    assert typed.where("n is null").count() == 1


@pytest.mark.parametrize("site,merged", [
    ("https://bücher.example", "https://xn--bcher-kva.example"),
    ("HTTPS://xn--bcher-kva.example:443", "https://xn--bcher-kva.example"),
    ("https://bücher.example:80", "https://xn--bcher-kva.example:80"),
    ("http://Shop.example:80", "http://shop.example"),
    ("Android-App", "android-app"), ("", ""), (None, None)])
def test_merged_site(site, merged):
    assert weblogs.merged_site(site) == merged


def test_merged_sites_keep_every_request(spark, sf001):
    merged = weblogs.referrer_sites_merged(spark, sf001)
    counted = weblogs.access_log_referrer_counts_valid(spark, sf001)
    assert merged.agg({"requests": "sum"}).first()[0] == counted.agg({"count": "sum"}).first()[0]


def test_steps_are_requests_less_sessions(spark, sf001):
    steps = weblogs.access_log_next_pages(spark, sf001).agg({"steps": "sum"}).first()[0]
    sessions = weblogs.access_log_sessions(spark, sf001)
    assert steps == sessions.selectExpr("sum(requests) - count(1)").first()[0]


def test_allotted_and_left_add_up_to_the_stock(spark):
    lines = spark.createDataFrame([("1", "a", 3), ("2", "a", 4), ("3", "a", 1), ("4", None, 2), ("5", "z", 2),
                                   ("6", "b", -1)], "order_id STRING, prod_id STRING, qty BIGINT")
    stock = spark.createDataFrame([("a", 5), ("b", 2), ("c", -3)], "prod_id STRING, qty BIGINT")
    served, left = orders.allot_stock(lines, stock)
    assert [r.allotted for r in served.orderBy("order_id").collect()] == [3, 2, 0, 0, 0, 0]
    assert {r.prod_id: r.units_left for r in left.collect()} == {"a": 0, "b": 2, "c": 0}


def test_corrections_applied_twice_change_nothing(spark, sf001):
    once = orders.product_catalogue_corrections(spark, sf001)
    fixes = spark.createDataFrame(orders.CATALOGUE_CORRECTIONS, once.schema)
    assert orders.corrected_catalogue(once, fixes).exceptAll(once).count() == 0


def test_anomalies_split_the_flights(spark, sf001):
    flagged = flights.flight_record_anomalies(spark, sf001).select("id").distinct().count()
    clean = spark.read.parquet(shared_path(spark, "flight_record_anomalies", sf001) + "/clean=true").count()
    assert clean + flagged == flights.flights(spark, sf001).count()


def test_sessions_are_summed_up_before_the_shuffle(spark, sf001):
    plan = weblogs.access_log_sessions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan_side = plan[plan.rindex("Exchange"):]
    assert "partial_count" in scan_side and "Window" not in scan_side
