"""Jobs over the marketplace tables: each takes (spark, tables_dir) and returns a DataFrame."""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, tables as views under their own names) that
    states what the job ``name`` returns, for the jobs plain SQL can express."""
    return (_SQL / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql"))
