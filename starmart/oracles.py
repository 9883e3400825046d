"""DuckDB SQL stating what a query returns, for testing the Spark jobs.

Each ``<query>.sql`` file beside the job code (in ``starmart/plans``) is a
DuckDB query over the same tables registered as views under their names
(``sales_feed``, ``dim_*``, ``fact_sales``).  Money is handled as integer
cents so that rounding is exact, and every output is cast to the job's type.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
