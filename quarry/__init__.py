"""quarry: batch and streaming analytics on Spark DataFrames.

The package turns raw survey answers, flight records and feeds, web access
logs, retail invoices and product orders into reports. Every job is a plain
function over DataFrames; Spark plans and runs all of it.

Layout:
    functions/  column expressions (dates, clocks, money, log parsing, recoding)
    sources/    readers for Parquet, CSV, JSON, text lines and catalog tables
    sinks/      writers for Avro, partitioned JSON, compact Parquet, bucketed tables
    operators/  reusable DataFrame operators (joins, roll-ups, windows, graphs, sampling)
    plans/      the reports themselves, one function of (spark, data_dir) each
    streaming/  the same reports kept current with Structured Streaming
"""
