"""Reference SQL (DuckDB dialect) that states some results directly, for cross-checking the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with ``{sales_facts}`` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if "{sales_facts}" in text:
        text = text.replace("{sales_facts}", (SQL_DIR / "sales_facts.sql").read_text().split("\n", 3)[3])
    return text


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
