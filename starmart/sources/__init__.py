"""Sources of the feed and the star: Parquet folders, CSV files and JDBC."""

from starmart.sources.csv import read_feed_csv
from starmart.sources.jdbc import read_feed_jdbc, read_jdbc_query, read_jdbc_table
from starmart.sources.tables import read_feed, read_star, read_table

__all__ = [
    "read_feed", "read_feed_csv", "read_feed_jdbc", "read_jdbc_query", "read_jdbc_table",
    "read_star", "read_table",
]
