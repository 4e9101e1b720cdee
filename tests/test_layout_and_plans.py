"""Physical plans and file layouts: join strategies, pushdown, partition
folders, Avro and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import normalize_gender
from quarry.operators.joins import broadcast_join, bucketed_join, planned_bytes, shuffle_join
from quarry.plans import flights as fl
from quarry.session import job_database
from quarry.sinks.files import AVRO_FORMAT, materialize, write_avro, write_bucketed, write_partitioned
from tests.conftest import same_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def halves(spark, sf001):
    df = fl.flights(spark, sf001)
    left = df.select("id", "FL_DATE", "OP_CARRIER", "ORIGIN")
    right = df.select("id", "CANCELLED", "ARR_TIME")
    return df, left, right


def test_broadcast_join_plan(spark, sf001):
    _, left, right = halves(spark, sf001)
    joined = broadcast_join(left, right, "id")
    plan = plan_of(joined)
    assert "BroadcastHashJoin" in plan
    assert materialize(joined) == left.count()


def test_broadcast_beyond_bound_is_an_error(spark, sf001):
    _, left, right = halves(spark, sf001)
    with pytest.raises(ValueError, match="bytes"):
        broadcast_join(left, right, "id", max_bytes=10)


def test_large_side_is_broadcast_in_slices(spark):
    left = spark.createDataFrame([(i % 50 if i % 7 else None, i) for i in range(200)], "id int, x int")
    right = spark.range(150).selectExpr("if(id % 9 = 0, null, id % 60) AS id", "concat('text ', id) AS x")
    joined = broadcast_join(left, right, "id", slice_bytes=2000)
    assert "BroadcastExchange" not in plan_of(joined) and joined.columns == ["id", "x", "x"]
    assert same_rows(joined.collect(), shuffle_join(left, right, "id").collect())


def test_gender_rules_see_whole_text(spark):
    table = spark.createDataFrame([("F\nM",), ("f\n",), ("m\n",), ("f",), ("m",)], "g string")
    assert [r[0] for r in table.select(normalize_gender(table["g"])).collect()] == ["Female", "Unknown", "Unknown", "Female", "Male"]


def test_shuffle_join_plan(spark, sf001):
    _, left, right = halves(spark, sf001)
    plan = plan_of(shuffle_join(left, right, "id"))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_bucketed_join_has_no_exchange(spark, sf001):
    _, left, right = halves(spark, sf001)
    db = job_database(spark, "quarry_test_db")
    write_bucketed(left, f"{db}.l", 3, ["id"], ["id"])
    write_bucketed(right, f"{db}.r", 3, ["id"], ["id"])
    joined = bucketed_join(spark, f"{db}.l", f"{db}.r", "id")
    plan = plan_of(joined)
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Broadcast" not in plan
    assert joined.count() == left.count()
    # A second save replaces the tables.
    write_bucketed(left, f"{db}.l", 3, ["id"], ["id"])
    assert spark.table(f"{db}.l").count() == left.count()


def test_large_buckets_are_written_by_several_tasks(spark, sf001):
    df, _, _ = halves(spark, sf001)
    db = job_database(spark, "quarry_test_db")
    write_bucketed(df, f"{db}.split", 2, ["ORIGIN"], ["ORIGIN"], file_bytes=planned_bytes(df) // 8)
    table = spark.table(f"{db}.split")
    files = [r[0] for r in table.select(F.input_file_name()).distinct().collect()]
    assert 2 < len(files) <= 16 and same_rows(table.select(*df.columns).collect(), df.collect())
    assert "Exchange" not in plan_of(table.groupBy("ORIGIN").count())


def test_join_rows_are_counted_by_the_run_that_reads_them(spark, sf001):
    df, left, right = halves(spark, sf001)
    joined = fl.shuffle_flight_join(left, right)
    joined.collect()
    metrics = joined._jdf.queryExecution().observedMetrics()
    assert metrics.apply("shuffle_flight_join").getLong(0) == df.count()


def test_pushdown_and_pruning(spark, sf001):
    df = fl.flights(spark, sf001).where(F.col("OP_CARRIER") == "QZ").select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(OP_CARRIER), EqualTo(OP_CARRIER,QZ)]" in plan
    assert "ReadSchema: struct<id:bigint,OP_CARRIER:string>" in plan


def test_avro_round_trip(spark, sf001, scratch):
    df = fl.flights(spark, sf001)
    path = os.path.join(scratch, "avro")
    write_avro(df, path)
    write_avro(df, path)
    back = spark.read.format(AVRO_FORMAT).load(path)
    assert back.schema == df.schema
    assert same_rows(back.collect(), df.collect())


def test_partitioned_json_layout(spark, sf001, scratch):
    df = fl.flights(spark, sf001)
    path = os.path.join(scratch, "json")
    write_partitioned(df, path, ["OP_CARRIER", "ORIGIN"])
    carrier = sorted(d for d in os.listdir(path) if d.startswith("OP_CARRIER="))[0]
    origin = sorted(os.listdir(os.path.join(path, carrier)))[0]
    assert origin.startswith("ORIGIN=")
    part = [f for f in os.listdir(os.path.join(path, carrier, origin)) if f.endswith(".json")][0]
    with open(os.path.join(path, carrier, origin, part)) as fh:
        record = fh.readline()
    assert '"OP_CARRIER"' not in record and '"ORIGIN"' not in record
    back = spark.read.schema(fl.FLIGHT_DDL).json(path)
    pruned = back.where((F.col("OP_CARRIER") == carrier.split("=", 1)[1]))
    assert "PartitionFilters: [isnotnull(OP_CARRIER" in plan_of(pruned)
    assert same_rows(back.select(*fl.FLIGHT_COLUMNS).collect(), df.collect())


def test_csv_table_keeps_values(spark, scratch):
    # Made-up rows with a comma, padding, an empty string and a line break.
    rows = [(1, "a, b", " pad ", ""), (2, "x\ny", None, "q\"uote")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    db = job_database(spark, "quarry_test_csv")
    write_bucketed(df, f"{db}.t", 2, ["a"], ["a"], fmt="csv", options=fl.CSV_TABLE_OPTIONS)
    assert same_rows(spark.table(f"{db}.t").select("id", "a", "b", "c").collect(), rows)


def test_log_ingest_one_pass_layout(spark, scratch):
    from quarry.plans.weblogs import TABLE_COLUMNS, ingest_access_log, read_log_table

    # Made-up log lines; the second is deliberately malformed.
    good = '1.2.3.4 - - [01/Mar/2021:23:30:00 -0700] "GET /a HTTP/1.1" 200 - "-" "bot/1.0"'
    lines = spark.createDataFrame([(good,), ("not a log line\nwith a break",)], "value string")
    table, quarantine = ingest_access_log(lines, os.path.join(scratch, "ingest"))
    days = [d for d in os.listdir(table) if d.startswith("day=")]
    assert days == ["day=2021-03-02"]
    rows = read_log_table(spark, table).collect()
    assert len(rows) == 1 and rows[0].bytes is None and rows[0].status == 200
    assert read_log_table(spark, table).columns == list(TABLE_COLUMNS)
    bad = spark.read.schema("value STRING").json(quarantine).collect()
    assert [r.value for r in bad] == ["not a log line\nwith a break"]
    only_bad = spark.createDataFrame([("x",)], "value string")
    empty_table, _ = ingest_access_log(only_bad, os.path.join(scratch, "ingest2"))
    assert read_log_table(spark, empty_table).count() == 0


def test_invoice_clean_load_keeps_every_line(spark, sf001, scratch):
    from quarry.plans import invoices

    lines = invoices.invoice_lines(spark, sf001)
    table, quarantine = invoices.clean_load(lines, os.path.join(scratch, "clean"))
    good = invoices.read_clean_part(spark, table)
    bad = invoices.read_clean_part(spark, quarantine)
    assert good.count() + bad.count() == lines.count()
    assert bad.where(F.col("InvoiceTs").isNotNull()).count() == 0
    assert good.schema["InvoiceTs"].dataType.simpleString() == "timestamp_ntz"


def test_typed_csv_read_fails_fast(spark, sf001, scratch):
    from quarry.sources.files import read_csv

    df = fl.flights(spark, sf001).drop("id")
    path = os.path.join(scratch, "flights_csv")
    df.write.option("header", True).option("dateFormat", "M/d/yyyy").csv(path)
    schema = fl.FLIGHT_DDL.split(", ", 1)[1]
    back = read_csv(spark, path, schema, date_format="M/d/y", mode="FAILFAST")
    assert same_rows(back.collect(), df.collect())
    # A made-up file with text in an integer column.
    bad = os.path.join(scratch, "bad_csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        fh.write(",".join(fl.FLIGHT_COLUMNS[1:]) + "\n")
        fh.write('4/5/2000,AA,oops,ABC,"C, ST",DEF,"T, ST",800,805,900,5,910,905,0,300\n')
    with pytest.raises(Exception):
        read_csv(spark, bad, schema, date_format="M/d/y", mode="FAILFAST").collect()


def test_weekly_summary_is_one_file(spark, sf001):
    from quarry.plans import invoices
    from quarry.session import shared_path

    invoices.weekly_sales_year(spark, sf001)
    folder = shared_path(spark, "weekly_sales_year", f"{sf001}|{invoices.REPORT_YEAR}")
    local = folder.split("file:", 1)[-1]
    assert len([f for f in os.listdir(local) if f.endswith(".parquet")]) == 1
