"""DuckDB statements: independent statements of what some jobs return.

Each ``sql/<job>.sql`` file states a job's result over the raw tables
registered as views under their table names.  Tests run them in DuckDB and
compare with the Spark job.  Shared parsing rules live in ``sql/_clean.sql``
as common table expressions and are prepended to every statement that uses
the clean ledger or clean vendor master.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE_MARK = "-- uses: clean"


def _read(name: str) -> str:
    return resources.files("ledgerscope.plans").joinpath("sql", name).read_text(encoding="utf-8")


def sql_for(job: str) -> str:
    body = _read(f"{job}.sql")
    if body.startswith(_PRELUDE_MARK):
        return "WITH " + _read("_clean.sql").strip() + ",\n" + body.split("\n", 1)[1]
    return body


def all_sql() -> dict[str, str]:
    names = sorted(
        p.name[:-4]
        for p in resources.files("ledgerscope.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: sql_for(n) for n in names}
