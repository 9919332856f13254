"""The landing zone: one Parquet table per feed below a root folder.

Each row of a landing table is one landed file (or one line or article of one), with the file's
path and modification time. Tables are read lazily, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapline.session import use_utc

# Landing tables and the column that identifies a landed document in each.
LANDED_TABLES = {
    "index_docs": "doc_id",
    "index_history_docs": "doc_id",
    "gauge_docs": "doc_id",
    "news_pages": "page_id",
    "news_articles": "item_id",
    "category_docs": "doc_id",
    "asset_docs": "doc_id",
    "fund_docs": "doc_id",
    "fund_flow_csv": "line_id",
    "fund_flow_html": "page_id",
    "price_docs": "doc_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table below ``root``."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
