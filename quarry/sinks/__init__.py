"""Writers: Avro, partitioned JSON, compact Parquet, bucketed catalog tables,
and an evaluate-and-count action. Every writer replaces earlier output."""

from quarry.sinks.files import (AVRO_FORMAT, counted, list_tables, materialize, publish_table,
                                write_avro, write_bucketed, write_compact,
                                write_partitioned)

__all__ = ["AVRO_FORMAT", "counted", "list_tables", "materialize", "publish_table", "write_avro",
           "write_bucketed", "write_compact", "write_partitioned"]
