"""Loading the stored Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("follow_edges", "user_nodes", "edge_lines", "text_lines",
          "web_links", "page_ranks")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))
