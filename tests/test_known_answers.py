"""Hand-worked cases for the column rules and the small reports, on rows
the tests build themselves (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.clock import clock_delay, clock_minutes
from quarry.functions.dates import day_month_year, iso_week, parse_date
from quarry.functions.text import normalize_gender, register_recode_function
from quarry.functions.weblog import url_origin
from quarry.operators.joins import enrich
from quarry.operators.windows import running_total
from quarry.plans.invoices import weekly_sales
from quarry.plans.survey import count_under_age, country_counts_from_lines
from quarry.plans.weblogs import referrer_counts


def test_country_count_bound_is_strict(spark):
    df = spark.createDataFrame([("A", 39), ("A", 40), ("A", None), ("B", -5), ("b", 1)], "Country string, Age bigint")
    assert sorted(map(tuple, count_under_age(df).collect())) == [("A", 1), ("B", 1), ("b", 1)]


def test_sample_survey_counts(spark):
    rows = [("United States", a) for a in (37, 44, 31, 33, 35, 42)] + [("Canada", 32), ("Canada", 39),
                                                                        ("United Kingdom", 31)]
    df = spark.createDataFrame(rows, "Country string, Age bigint")
    assert dict(map(tuple, count_under_age(df).collect())) == {"United States": 4, "Canada": 2, "United Kingdom": 1}


def test_counts_from_quoted_lines(spark):
    # Made-up survey lines with quoting, an empty age and a line break.
    lines = spark.createDataFrame([
        ('1,2014-08-01,30,M,"Korea, South",NA',),
        ('2,2014-08-01,41,F,"Korea, South",NA',),
        ('3,2014-08-01,22,"a ""quoted"" one",Canada,NA',),
        ('4,2014-08-01,,F,Canada,NA',),
        ('5,2014-08-01,20,"two\nlines",Canada,NA',),
    ], "value string")
    assert dict(map(tuple, country_counts_from_lines(lines).collect())) == {"Korea, South": 1, "Canada": 2}


@pytest.mark.parametrize("text,label", [
    ("F", "Female"), ("Female", "Female"), ("woman", "Female"), ("female", "Female"),
    ("M", "Male"), ("Male", "Male"), ("msle", "Male"), ("human", "Male"),
    ("non-binary", "Unknown"), ("NA", "Unknown"), ("", "Unknown"), ("f ", "Unknown"), (None, "Unknown"),
])
def test_gender_rules(spark, text, label):
    df = spark.createDataFrame([(text,)], "Gender string")
    assert df.select(normalize_gender(F.col("Gender"))).first()[0] == label
    name = register_recode_function(spark, "test_gender")
    assert "test_gender" in [f.name for f in spark.catalog.listFunctions()]
    assert df.select(F.expr(f"{name}(Gender)")).first()[0] == label


def test_month_first_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["04/05/2020", "4/5/2020", "04/5/2020", "4/05/2020", "x", "2/30/1999"]],
                               "d string")
    got = [r[0] for r in df.select(parse_date(F.col("d"), "M/d/y")).collect()]
    assert got == [dt.date(2020, 4, 5)] * 4 + [None, None]


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([("x",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_date(F.col("d"), "M/d/y", strict=True)).collect()


@pytest.mark.parametrize("text,week", [
    ("01-01-2010 9.00", 53), ("1-12-2010", 48), ("06-12-2010 8.26", 49), ("31-02-2011", None),
    ("2010-12-01 08:26", None), ("", None), (None, None), ("garbage", None), ("1-1-0", None),
    (" \t000000001-000000012-000002010 x", 48), ("0000000001-12-2010", None), ("1-12-10000", None), ("1-12-2010x", None), ("1-12-2010-1", None),
])
def test_week_from_text(spark, text, week):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(iso_week(day_month_year(F.col("d")))).first()[0] == week


def test_day_month_year_reads_its_text_once(spark):
    df = spark.createDataFrame([("1-12-2010",)], "day_text string").select(day_month_year(F.col("day_text")).alias("day"))
    assert df._jdf.queryExecution().analyzed().expressions().mkString().count("day_text") == 1


def test_pooling_and_year_weeks(spark):
    schema = "InvoiceNo string, Country string, Quantity int, UnitPrice double, InvoiceDate string"
    df = spark.createDataFrame([("1", "X", 1, 1.0, "01-12-2010 8.00"), ("2", "X", 1, 1.0, "01-01-2010 9.00"),
                                ("3", "X", 1, 1.0, "1-12-2010 8.00")], schema)
    got = {(r.WeekNumber, r.NumInvoices) for r in weekly_sales(df, 2010).collect()}
    assert got == {(48, 1), (53, 1)}


def test_empty_summary(spark):
    from quarry.plans import invoices
    df = spark.createDataFrame([], "InvoiceNo string, Quantity int, UnitPrice double")
    row = df.agg(F.count(F.lit(1)), F.sum("Quantity"), F.avg("UnitPrice"), F.count_distinct("InvoiceNo")).first()
    assert tuple(row) == (0, None, None, 0)
    assert invoices.INVOICE_OVERALL_SUMMARY_SQL


def test_running_total(spark):
    df = spark.createDataFrame([("X", 1, 10.0), ("X", 2, None), ("X", 3, -3.0), ("Y", 1, 0.1)],
                               "Country string, WeekNumber int, InvoiceValue double")
    got = {(r.Country, r.WeekNumber): r.RunningTotal
           for r in running_total(df, "InvoiceValue", ["Country"], ["WeekNumber"]).collect()}
    assert got == {("X", 1): 10.0, ("X", 2): 10.0, ("X", 3): 7.0, ("Y", 1): 0.1}


def test_url_origin(spark):
    df = spark.createDataFrame([("https://a.example:8443/x?y=1",), ("https://b.example",), ("x",)], "u string")
    assert [r[0] for r in df.select(url_origin(F.col("u"))).collect()] == [
        "https://a.example:8443", "https://b.example", "x"]


def test_referrers_direct_and_malformed(spark):
    # Made-up log lines; 'garbage' and '' are deliberately malformed.
    good = '1.2.3.4 - - [01/Mar/2021:00:00:01 +0000] "GET /a HTTP/1.1" 200 5 "{}" "agent"'
    lines = spark.createDataFrame([(good.format("-"),), (good.format(" - "),), (good.format("https://a.example/p"),),
                                   ("garbage",), ("",)], "value string")
    # A padded ' - ' cannot match the quoted referrer group, so that whole line
    # is malformed and counts under '' with the garbage and empty lines.
    assert dict(map(tuple, referrer_counts(lines).collect())) == {"https://a.example": 1, "": 3}
    assert dict(map(tuple, referrer_counts(lines, drop_malformed=True).collect())) == {"https://a.example": 1}


def test_enrichment_fallbacks(spark):
    orders = spark.createDataFrame([("1", None, 5, 1), ("2", "P1", 7, 2), ("3", "P2", 9, 3), ("4", "1", 1, 1)],
                                   "order_id string, prod_id string, unit_price bigint, qty bigint")
    products = spark.createDataFrame([("P1", "one", None, 10), ("P2", "two", 20, 11), ("P3", "three", 30, 12)],
                                     "prod_id string, prod_name string, list_price bigint, qty bigint")
    out = enrich(orders, products, "prod_id", fallbacks={"list_price": "unit_price"}, renames={"qty": "qty_right"})
    got = {r.order_id: (r.prod_name, r.list_price, r.qty_right) for r in out.collect()}
    assert got == {"1": (None, 5, None), "2": ("one", 7, 10), "3": ("two", 20, 11), "4": (None, 1, None)}


def test_clock_delays(spark):
    df = spark.createDataFrame([(2350, 10), (10, 2350), (2400, 5), (830, 845)], "s int, a int")
    got = [tuple(r) for r in df.select(clock_delay(F.col("s"), F.col("a")), clock_minutes(F.col("s"))).collect()]
    assert got == [(20, 1430), (-20, 10), (5, 0), (15, 510)]


def test_python_column_function_matches_rules(spark):
    import re

    from quarry.functions.udf import map_column, register_function

    def label(text):
        if text is None:
            return "Unknown"
        low = text.lower()
        if re.search(r"^f$|f.m|w.m", low):
            return "Female"
        if re.search(r"m$|ma|m.l", low):
            return "Male"
        return "Unknown"

    df = spark.createDataFrame([(t,) for t in ["F", "woman", "human", "NA", None, "Female"]], "Gender string")
    via_python = [r.Gender for r in map_column(df, "Gender", label, "string").collect()]
    native = [r[0] for r in df.select(normalize_gender(F.col("Gender"))).collect()]
    assert via_python == native
    register_function(spark, "py_gender", label, "string")
    assert [r[0] for r in df.select(F.expr("py_gender(Gender)")).collect()] == native


def test_weekly_merge_is_idempotent(spark, sf001):
    from quarry.plans import invoices

    dated = invoices.lines_of_year(invoices.invoice_lines(spark, sf001), 2010)
    split = dt.date(2010, 7, 1)
    base = invoices.weekly_summary(dated.where(F.col("_date") < F.lit(split))).select(*invoices.SUMMARY_COLUMNS)
    increment = dated.where(F.col("_date") >= F.lit(split))
    once = invoices.merge_weekly_summary(base, dated, increment)
    twice = invoices.merge_weekly_summary(once, dated, increment)
    full = invoices.weekly_sales(invoices.invoice_lines(spark, sf001), 2010)
    def rows(df):
        return sorted(map(tuple, df.select(*invoices.SUMMARY_COLUMNS).collect()))

    assert rows(once) == rows(twice) == rows(full)


def test_counts_from_csv_with_header(spark, sf001, scratch):
    import os

    from quarry.plans import survey

    path = os.path.join(scratch, "survey_csv")
    table = spark.read.parquet(os.path.join(sf001, "survey_responses.parquet"))
    (table.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    got = survey.country_counts_from_csv(spark, path).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, survey.survey_country_counts(spark, sf001).collect()))


def test_line_fields_keep_surrounding_spaces(spark):
    # Made-up survey lines; the second country has a leading space as stored.
    lines = spark.createDataFrame([("1,2014-08-01,30,M,Canada,NA",), ("2,2014-08-01,30,M, Canada,NA",),
                                   ("3,2014-08-01,30,M,Canada ,NA",)], "value string")
    got = dict(map(tuple, country_counts_from_lines(lines).collect()))
    assert got == {"Canada": 1, " Canada": 1, "Canada ": 1}
