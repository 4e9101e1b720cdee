"""The reports. Each public job is a function ``(spark, data_dir)`` that reads
the raw tables under ``data_dir`` and returns a DataFrame; where a job also
writes files or tables, it writes them below the session's shared folder and
returns what it wrote, read back. The SQL constants beside a job state the
same result for DuckDB over the raw tables; the tests compare the two."""
