"""Retail invoices: totals, weekly sales, cancellations, customers, baskets.

Input: ``invoice_lines``, one row per invoice line. Money is always
quantity x unit price summed exactly in decimal and rounded once
(see ``quarry.functions.money``).

Distinct-invoice counts are computed in two aggregation steps: first per
invoice (which spreads a dominant country over its many invoices and
collapses lines map-side), then per report key.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import INVOICE_DATE_FORMAT, INVOICE_DATE_LOOSE_FORMAT, day_month_year, iso_week, month_start, parse_wall_clock
from quarry.functions.money import line_amount, rounded
from quarry.operators.aggregates import rollup_levels, summarize, top_n, top_n_per_group
from quarry.operators.windows import previous_value, running_total
from quarry.session import shared_path, stage
from quarry.sinks.files import write_compact
from quarry.sources.files import load_table

log = logging.getLogger(__name__)

INVOICES = "invoice_lines"
REPORT_YEAR = 2010
POOLED_COUNTRIES = ("EIRE", "France")
POOLED_MIN_WEEK = 48
RFM_REFERENCE_DATE = dt.date(2011, 12, 10)
SUMMARY_COLUMNS = ("Country", "WeekNumber", "NumInvoices", "TotalQuantity", "InvoiceValue")

# DuckDB forms of the shared rules, used by the SQL statements below.
_DUCK_MONEY = "round(sum(Quantity * CAST(UnitPrice AS DECIMAL(18,4))), 2)::DOUBLE"
_DUCK_STRICT_DATE = ("CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}\\.[0-9]{2}') "
                     "THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END")
_DUCK_DMY_DATE = """(CASE WHEN regexp_full_match(regexp_extract(InvoiceDate, '^\\s*(\\S+)', 1), '[0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9}')
  THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}',
        TRY_CAST(split_part(regexp_extract(InvoiceDate, '^\\s*(\\S+)', 1), '-', 3) AS INTEGER),
        TRY_CAST(split_part(regexp_extract(InvoiceDate, '^\\s*(\\S+)', 1), '-', 2) AS INTEGER),
        TRY_CAST(split_part(regexp_extract(InvoiceDate, '^\\s*(\\S+)', 1), '-', 1) AS INTEGER)) AS DATE) END)"""


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice lines as stored."""
    return load_table(spark, data_dir, INVOICES)


def strict_invoice_date(text: Column) -> Column:
    """Date of 'dd-MM-yyyy H.mm' text; null for anything else."""
    return F.try_to_date(text, INVOICE_DATE_FORMAT)


def weekly_summary(lines: DataFrame) -> DataFrame:
    """Per (Country, WeekNumber) of lines carrying a ``WeekNumber``: distinct
    invoices, total quantity and rounded value."""
    per_invoice = (lines.groupBy("Country", "WeekNumber", "InvoiceNo")
                   .agg(F.sum("Quantity").alias("_qty"),
                        F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).alias("_value")))
    return (per_invoice.groupBy("Country", "WeekNumber")
            .agg(F.count("InvoiceNo").alias("NumInvoices"), F.sum("_qty").alias("TotalQuantity"),
                 rounded(F.sum("_value")).alias("InvoiceValue")))


def lines_of_year(lines: DataFrame, year: int) -> DataFrame:
    """Lines whose strict date falls in calendar ``year``, with their ISO week."""
    date = strict_invoice_date(F.col("InvoiceDate"))
    dated = lines.withColumn("_date", date)
    in_year = (F.col("_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("_date") < F.lit(dt.date(year + 1, 1, 1)))
    return dated.where(in_year).withColumn("WeekNumber", iso_week(F.col("_date")))


def weekly_sales(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """The one-year weekly summary (week numbers carry no year, so early
    January may be week 53)."""
    return weekly_summary(lines_of_year(lines, year))


def weekly_sales_year(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Weekly summary of one year, saved as one compact Parquet file and read back."""
    path = shared_path(spark, "weekly_sales_year", f"{data_dir}|{year}")
    write_compact(weekly_sales(invoice_lines(spark, data_dir), year), path)
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


WEEKLY_SALES_YEAR_SQL = f"""
WITH d AS (SELECT *, {_DUCK_STRICT_DATE} AS d FROM invoice_lines)
SELECT Country, CAST(weekofyear(d) AS INTEGER) AS WeekNumber, count(DISTINCT InvoiceNo) AS NumInvoices,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, {_DUCK_MONEY} AS InvoiceValue
FROM d WHERE year(d) = 2010 GROUP BY 1, 2
"""


def weekly_running_total(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """From raw lines to each country's running invoice value, week by week:
    the weekly summary is saved, read back, and cumulated in week order."""
    summary = weekly_sales_year(spark, data_dir, year)
    return running_total(summary, "InvoiceValue", ["Country"], ["WeekNumber"])


WEEKLY_RUNNING_TOTAL_SQL = f"""
WITH s AS ({WEEKLY_SALES_YEAR_SQL})
SELECT *, sum(CAST(InvoiceValue AS DECIMAL(38,2))) OVER (PARTITION BY Country ORDER BY WeekNumber
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS RunningTotal
FROM s
"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and rounded value of every invoice, per country."""
    lines = invoice_lines(spark, data_dir)
    return invoice_value_by_invoice(lines)


def invoice_value_by_invoice(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("Country", "InvoiceNo")
            .agg(F.sum("Quantity").alias("TotalQuantity"),
                 rounded(F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice")))).alias("InvoiceValue")))


INVOICE_TOTALS_SQL = f"""
SELECT Country, InvoiceNo, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, {_DUCK_MONEY} AS InvoiceValue
FROM invoice_lines GROUP BY Country, InvoiceNo
"""


def invoice_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, total quantity, mean unit price, distinct invoices."""
    lines = invoice_lines(spark, data_dir)
    return lines.agg(F.count(F.lit(1)).alias("row_count"), F.sum("Quantity").alias("TotalQuantity"),
                     F.avg("UnitPrice").alias("AvgUnitPrice"),
                     F.count_distinct("InvoiceNo").alias("CountDistinctInvoiceNo"))


INVOICE_OVERALL_SUMMARY_SQL = """
SELECT count(*) AS row_count, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, avg(UnitPrice) AS AvgUnitPrice,
       count(DISTINCT InvoiceNo) AS CountDistinctInvoiceNo FROM invoice_lines
"""


def invoice_null_aware_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row separating all lines from lines with a stock code."""
    return summarize(invoice_lines(spark, data_dir), "count(1) AS count_1", "count(StockCode) AS count_field",
                     "sum(Quantity) AS TotalQuantity", "avg(UnitPrice) AS AvgUnitPrice")


INVOICE_NULL_AWARE_COUNTS_SQL = """
SELECT count(*) AS count_1, count(StockCode) AS count_field, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       avg(UnitPrice) AS AvgUnitPrice FROM invoice_lines
"""


def invoice_week_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week of every line from its day-month-year date text."""
    lines = invoice_lines(spark, data_dir)
    return lines.select("InvoiceDate", iso_week(day_month_year(F.col("InvoiceDate"))).alias("WeekNumber"))


INVOICE_WEEK_FROM_TEXT_SQL = f"""
SELECT InvoiceDate, CAST(weekofyear({_DUCK_DMY_DATE}) AS INTEGER) AS WeekNumber FROM invoice_lines
"""


def weekly_sales_pooled(spark: SparkSession, data_dir: str,
                        countries: tuple[str, ...] = POOLED_COUNTRIES,
                        min_week: int = POOLED_MIN_WEEK) -> DataFrame:
    """Weekly summary pooled over all years (same week of different years
    together), for chosen countries from ``min_week`` on, sorted."""
    lines = invoice_lines(spark, data_dir).where(F.col("Country").isin(*countries))
    weeks = lines.withColumn("WeekNumber", iso_week(day_month_year(F.col("InvoiceDate"))))
    summary = weekly_summary(weeks.where(F.col("WeekNumber").isNotNull()))
    return summary.where(F.col("WeekNumber") >= min_week).orderBy("Country", "WeekNumber")


WEEKLY_SALES_POOLED_SQL = f"""
WITH d AS (SELECT *, CAST(weekofyear({_DUCK_DMY_DATE}) AS INTEGER) AS WeekNumber FROM invoice_lines)
SELECT Country, WeekNumber, count(DISTINCT InvoiceNo) AS NumInvoices, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       {_DUCK_MONEY} AS InvoiceValue
FROM d WHERE WeekNumber IS NOT NULL AND Country IN ('EIRE', 'France') AND WeekNumber >= 48
GROUP BY 1, 2 ORDER BY 1, 2
"""


def top_country_weeks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-value country-weeks of the one-year summary."""
    summary = weekly_sales(invoice_lines(spark, data_dir))
    order = [F.col("InvoiceValue").desc(), F.col("Country").asc(), F.col("WeekNumber").asc()]
    return top_n(summary, order, n)


TOP_COUNTRY_WEEKS_SQL = f"""
WITH s AS ({WEEKLY_SALES_YEAR_SQL})
SELECT CAST(row_number() OVER (ORDER BY InvoiceValue DESC, Country, WeekNumber) AS INTEGER) AS rank, *
FROM s ORDER BY InvoiceValue DESC, Country, WeekNumber LIMIT 10
"""


def weekly_sales_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country-week's value against the country's previous reported week."""
    summary = weekly_sales(invoice_lines(spark, data_dir)).select("Country", "WeekNumber", "InvoiceValue")
    with_prev = previous_value(summary, "InvoiceValue", ["Country"], ["WeekNumber"], "prev_value")
    change = (F.col("InvoiceValue").cast("decimal(38,2)") - F.col("prev_value").cast("decimal(38,2)")).cast("double")
    return with_prev.withColumn("change", change)


WEEKLY_SALES_WEEK_OVER_WEEK_SQL = f"""
WITH s AS ({WEEKLY_SALES_YEAR_SQL}), p AS (
  SELECT Country, WeekNumber, InvoiceValue,
         lag(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber) AS prev_value FROM s)
SELECT *, (CAST(InvoiceValue AS DECIMAL(38,2)) - CAST(prev_value AS DECIMAL(38,2)))::DOUBLE AS change FROM p
"""


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines with a readable day-month-year date in ``_date``."""
    return lines.withColumn("_date", day_month_year(F.col("InvoiceDate"))).where(F.col("_date").isNotNull())


def country_monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value per country, with country subtotals and a grand total."""
    lines = dated_lines(invoice_lines(spark, data_dir)).withColumn("month", month_start(F.col("_date")))
    measures = {"lines": F.count(F.lit(1)),
                "InvoiceValue": rounded(F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))))}
    return rollup_levels(lines, ["Country", "month"], measures)


COUNTRY_MONTHLY_SALES_ROLLUP_SQL = f"""
WITH d AS (SELECT *, CAST(date_trunc('month', {_DUCK_DMY_DATE}) AS DATE) AS month FROM invoice_lines)
SELECT Country, month, CAST(grouping(Country) + grouping(month) AS INTEGER) AS level, count(*) AS lines,
       {_DUCK_MONEY} AS InvoiceValue
FROM d WHERE month IS NOT NULL GROUP BY ROLLUP (Country, month)
"""


def invoice_cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: invoices, cancelled invoices, cancel rate and reversed value."""
    lines = invoice_lines(spark, data_dir)
    per_invoice = (lines.groupBy("Country", "InvoiceNo")
                   .agg(F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).alias("_value"))
                   .withColumn("_cancel", F.col("InvoiceNo").startswith("C")))
    out = (per_invoice.groupBy("Country")
           .agg(F.count_if(~F.col("_cancel")).alias("invoices"),
                F.count_if(F.col("_cancel")).alias("cancelled_invoices"),
                rounded(F.sum(F.when(F.col("_cancel"), F.col("_value")))).alias("cancelled_value")))
    rate = F.col("cancelled_invoices") / (F.col("invoices") + F.col("cancelled_invoices"))
    return out.select("Country", "invoices", "cancelled_invoices", rate.alias("cancel_rate"), "cancelled_value")


INVOICE_CANCELLATION_SUMMARY_SQL = """
SELECT Country,
       count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS cancelled_invoices,
       count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) / count(DISTINCT InvoiceNo) AS cancel_rate,
       round(sum(CASE WHEN starts_with(InvoiceNo, 'C') THEN Quantity * CAST(UnitPrice AS DECIMAL(18,4)) END), 2)::DOUBLE
         AS cancelled_value
FROM invoice_lines GROUP BY Country
"""


def customer_rfm(spark: SparkSession, data_dir: str, reference: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per identified customer
    (purchases only, cancellations left out)."""
    lines = invoice_lines(spark, data_dir)
    buying = lines.where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
    per_invoice = (dated_lines(buying).groupBy("CustomerID", "InvoiceNo")
                   .agg(F.max("_date").alias("_last"),
                        F.sum(line_amount(F.col("Quantity"), F.col("UnitPrice"))).alias("_value")))
    out = (per_invoice.groupBy("CustomerID")
           .agg(F.max("_last").alias("last_purchase"), F.count("InvoiceNo").alias("frequency"),
                rounded(F.sum("_value")).alias("monetary")))
    recency = F.datediff(F.lit(reference), F.col("last_purchase"))
    return out.select("CustomerID", "last_purchase", recency.alias("recency_days"), "frequency", "monetary")


CUSTOMER_RFM_SQL = f"""
WITH d AS (SELECT *, {_DUCK_DMY_DATE} AS d FROM invoice_lines
           WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C'))
SELECT CustomerID, max(d) AS last_purchase, CAST(DATE '2011-12-10' - max(d) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency, {_DUCK_MONEY} AS monetary
FROM d WHERE d IS NOT NULL GROUP BY CustomerID
"""


def top_stock_codes_by_country(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` stock codes with the largest total quantity in each country."""
    lines = invoice_lines(spark, data_dir).where(F.col("StockCode").isNotNull())
    totals = lines.groupBy("Country", "StockCode").agg(F.sum("Quantity").alias("total_quantity"))
    ranked = top_n_per_group(totals, ["Country"], [F.col("total_quantity").desc(), F.col("StockCode").asc()], n)
    return ranked.select("Country", "rank", "StockCode", "total_quantity")


TOP_STOCK_CODES_BY_COUNTRY_SQL = """
WITH t AS (SELECT Country, StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity
           FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY total_quantity DESC, StockCode) AS INTEGER) AS rank FROM t)
SELECT Country, rank, StockCode, total_quantity FROM r WHERE rank <= 5
"""


def monthly_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified customers per country and month."""
    lines = invoice_lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    dated = dated_lines(lines).select("Country", month_start(F.col("_date")).alias("month"), "CustomerID")
    return (dated.distinct()
            .groupBy("Country", "month").agg(F.count(F.lit(1)).alias("customers")))


MONTHLY_DISTINCT_CUSTOMERS_SQL = f"""
SELECT Country, CAST(date_trunc('month', {_DUCK_DMY_DATE}) AS DATE) AS month, count(DISTINCT CustomerID) AS customers
FROM invoice_lines WHERE CustomerID IS NOT NULL AND {_DUCK_DMY_DATE} IS NOT NULL GROUP BY 1, 2
"""


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile invoice value per country.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most 1 / ``accuracy`` of the group's size.
    """
    totals = invoice_value_by_invoice(invoice_lines(spark, data_dir))
    q = F.percentile_approx("InvoiceValue", [0.5, 0.9], accuracy)
    return (totals.groupBy("Country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("Country", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def invoice_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct invoice line once (all eight columns compared, null equal to null)."""
    return invoice_lines(spark, data_dir).dropDuplicates()


INVOICE_LINES_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_lines"


def clean_load(lines: DataFrame, root: str) -> tuple[str, str]:
    """Split invoice lines in one pass by whether their date reads as
    'd-M-yyyy H.mm' (wall clock): readable lines become a typed table with
    ``InvoiceTs`` and ``is_cancellation`` (``<root>/lines/readable=true``),
    the others keep their raw values in the quarantine
    (``<root>/lines/readable=false``). Returns (table, quarantine); both are
    replaced on every run."""
    ts = parse_wall_clock(F.col("InvoiceDate"), INVOICE_DATE_LOOSE_FORMAT)
    typed = lines.withColumns({"InvoiceTs": ts, "is_cancellation": F.col("InvoiceNo").startswith("C")})
    typed = typed.withColumn("readable", F.col("InvoiceTs").isNotNull())
    typed.write.mode("overwrite").partitionBy("readable").parquet(f"{root}/lines")
    return f"{root}/lines/readable=true", f"{root}/lines/readable=false"


CLEAN_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
                 "Country", "InvoiceTs", "is_cancellation")


def read_clean_part(spark: SparkSession, part: str) -> DataFrame:
    """One side of ``clean_load``'s output (empty when that side has no line)."""
    parent, flag = part.rsplit("/readable=", 1)
    return (spark.read.parquet(parent).where(F.col("readable").cast("boolean") == (flag == "true"))
            .select(*CLEAN_COLUMNS))


def invoice_lines_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines with a real timestamp; unreadable dates quarantined."""
    table, _ = clean_load(invoice_lines(spark, data_dir), shared_path(spark, "invoice_lines_clean_load", data_dir))
    return read_clean_part(spark, table)


INVOICE_LINES_CLEAN_LOAD_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}\\.[0-9]{2}')
                     THEN try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') END AS InvoiceTs FROM invoice_lines)
SELECT *, starts_with(InvoiceNo, 'C') AS is_cancellation FROM t WHERE InvoiceTs IS NOT NULL
"""


def basket_pair_support(baskets: DataFrame, min_support: float, hot_items: int = 2000,
                        salts: int = 32) -> DataFrame:
    """Pairs of items bought together in at least ``min_support`` of baskets.

    ``baskets`` holds distinct (basket, item) rows in columns ``basket`` and
    ``item``. A pair is never more frequent than either of its items, so only
    items that are frequent on their own are paired (the a-priori rule); the
    pair counts themselves are exact.

    A basket with more than ``hot_items`` such items would put all of its
    pairs in one task, so its pairing is split ``salts`` ways: each left item
    goes to the slice its hash picks and the basket's items are copied to
    every slice, which still forms each pair exactly once.
    """
    spark = baskets.sparkSession
    # Baskets feed four steps below; write them once.
    baskets = stage(baskets, "baskets")
    n = baskets.select("basket").distinct().count()
    if n == 0:
        return spark.createDataFrame(
            [], "code_a STRING, code_b STRING, invoices BIGINT, support DOUBLE")
    frequent = (baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") / F.lit(n) >= min_support).select("item"))
    kept = baskets.join(frequent, "item", "left_semi")
    hot = (kept.groupBy("basket").agg(F.count(F.lit(1)).alias("_size"))
           .where(F.col("_size") > hot_items).select("basket", F.lit(True).alias("_hot")))
    kept = stage(kept.join(hot, "basket", "left"), "kept")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    left = kept.select("basket", F.col("item").alias("code_a"),
                       F.when(is_hot, F.pmod(F.xxhash64("item"), F.lit(salts))).otherwise(F.lit(0)).alias("_salt"))
    all_salts = F.array(*[F.lit(i).cast("bigint") for i in range(salts)])
    right = kept.select("basket", F.col("item").alias("code_b"),
                        F.explode(F.when(is_hot, all_salts).otherwise(F.array(F.lit(0).cast("bigint")))).alias("_salt"))
    pairs = left.join(right, ["basket", "_salt"]).where(F.col("code_a") < F.col("code_b"))
    counted = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices"))
    support = F.col("invoices") / F.lit(n)
    return counted.where(support >= min_support).withColumn("support", support)


def stock_code_pair_support(spark: SparkSession, data_dir: str, min_support: float = 0.002) -> DataFrame:
    """Stock codes bought together on at least ``min_support`` of purchase invoices."""
    lines = invoice_lines(spark, data_dir)
    baskets = (lines.where(~F.col("InvoiceNo").startswith("C") & F.col("StockCode").isNotNull())
               .select(F.col("InvoiceNo").alias("basket"), F.col("StockCode").alias("item")).distinct())
    return basket_pair_support(baskets, min_support)


STOCK_CODE_PAIR_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM b)
SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS invoices, count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode, n
GROUP BY 1, 2 HAVING count(*) / any_value(n.n) >= 0.002
"""


def merge_weekly_summary(current: DataFrame, lines: DataFrame, increment: DataFrame) -> DataFrame:
    """Replace every (Country, WeekNumber) the increment touches by its value
    over ``lines`` (all lines already merged, the increment included); other
    rows stay. Recomputing from the lines, not adding deltas, makes a
    repeated merge of the same increment a no-op."""
    keys = ["Country", "WeekNumber"]
    touched = increment.select(*keys).distinct()
    recomputed = weekly_summary(lines.join(touched, keys, "left_semi"))
    return current.join(touched, keys, "left_anti").unionByName(recomputed.select(*SUMMARY_COLUMNS))


def weekly_summary_upsert(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR,
                          split: dt.date = dt.date(2010, 7, 1)) -> DataFrame:
    """Keep the weekly summary table current: save the summary of lines dated
    before ``split``, then merge the later lines into it."""
    root = shared_path(spark, "weekly_summary_upsert", f"{data_dir}|{year}|{split}")
    dated = lines_of_year(invoice_lines(spark, data_dir), year)
    first = dated.where(F.col("_date") < F.lit(split))
    increment = dated.where(F.col("_date") >= F.lit(split))
    weekly_summary(first).select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(f"{root}/base")
    merged = merge_weekly_summary(spark.read.parquet(f"{root}/base"), dated, increment)
    merged.write.mode("overwrite").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/current")


WEEKLY_SUMMARY_UPSERT_SQL = WEEKLY_SALES_YEAR_SQL


def customer_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: identified customers with a purchase, those with purchases
    on two or more invoices, and the repeat share (cancellations left out)."""
    lines = invoice_lines(spark, data_dir)
    buying = lines.where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
    per_customer = (buying.select("Country", "CustomerID", "InvoiceNo").distinct()
                    .groupBy("Country", "CustomerID").agg(F.count(F.lit(1)).alias("_invoices")))
    out = per_customer.groupBy("Country").agg(F.count(F.lit(1)).alias("customers"),
                                              F.count_if(F.col("_invoices") >= 2).alias("repeat_customers"))
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


CUSTOMER_REPEAT_RATE_SQL = """
WITH c AS (SELECT Country, CustomerID, count(DISTINCT InvoiceNo) AS n FROM invoice_lines
           WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') GROUP BY 1, 2)
SELECT Country, count(*) AS customers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_customers, count_if(n >= 2) / count(*) AS repeat_rate
FROM c GROUP BY Country
"""
