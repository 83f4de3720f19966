"""Reference SQL for the reports, runnable on DuckDB over the raw tables.

Each ``sql/<report>.sql`` file states a report's result declaratively over
the cleaned views of ``sql/cleaned_tables.sql`` (``n_<table>`` with missing
tokens nulled, ``c_<table>`` also deduplicated).  Tests run the file on
DuckDB, with the raw tables registered as views under their names, and
compare the result with the Spark report.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("mallscope.plans") / "sql"


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "cleaned_tables.sql"
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for report ``name``: the cleaned views, then its query."""
    prelude = (_SQL / "cleaned_tables.sql").read_text().rstrip()
    body = (_SQL / f"{name}.sql").read_text().strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"{prelude},\n{body[4:].lstrip()}"
    return f"{prelude}\n{body}"
