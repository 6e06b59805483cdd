"""Reference SQL for the jobs, as an independent check of their results.

Each ``<job>.sql`` file holds the final ``SELECT`` of one job, written for
DuckDB over views named after the raw input tables.  It builds on the shared
definitions in ``valid_inputs.sql`` (valid rows, calendar, the settlement
chain) and ``literal_ledger.sql`` (the original behaviour), written in a different form from the Spark plans: range joins
against a calendar instead of expanded runs, correlated subqueries instead of
pre-aggregation, one window per account instead of two-level sums.
"""

from __future__ import annotations

from importlib import resources

from encore.functions.horizon import DEFAULT_END, DEFAULT_START

PRELUDES = ("valid_inputs", "literal_ledger")


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in PRELUDES)


def reference_sql(name: str, start=DEFAULT_START, end=DEFAULT_END) -> str:
    """The full statement for job ``name`` over the given horizon."""
    folder = resources.files(__package__)
    prelude = ",\n".join(folder.joinpath(f"{p}.sql").read_text() for p in PRELUDES)
    body = folder.joinpath(f"{name}.sql").read_text()
    prelude = "\n".join(line for line in prelude.splitlines() if not line.startswith("--"))
    sql = f"WITH {prelude}\n{body}"
    return sql.replace("{start}", str(start)).replace("{end}", str(end))
