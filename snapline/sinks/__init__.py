"""Writers: the Parquet lake, CSV and JSON exports, and warehouse tables (Parquet folders or JDBC)."""
