"""Sources and sinks: Parquet tables, CSV files in GBK or UTF-8, JDBC databases, published copies."""
