"""Entry points: one function per report, each taking ``(spark, warehouse_dir)``.

``warehouse_dir`` holds one Parquet table per name (``src_person.parquet``,
``sat_person_profile.parquet``, ``catalog_columns.parquet`` ...). Every job reads
the whole tables it needs and returns a lazy DataFrame; jobs that keep a history
or write reports do so below the session's shared folder (``spark.checkpoint.dir``).
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def sql_statement(name: str) -> str | None:
    """Plain SQL stating what job ``name`` returns, for checking it on another engine.

    The text reads the input tables as views named after them. Not every job has
    one: streams, histories and estimates are checked by other means.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
