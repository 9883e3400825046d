"""Sinks: versioned Parquet tables, serving stores and JDBC."""

from starmart.sinks.jdbc import append_jdbc, write_jdbc_truncate, write_star_jdbc
from starmart.sinks.versioned import TableStore

__all__ = ["TableStore", "append_jdbc", "write_jdbc_truncate", "write_star_jdbc"]
