"""End-to-end reports and load jobs, each taking ``(spark, source_dir)``.

Reference SQL for DuckDB sits beside the code, as ``<report>.sql`` files for
the price reports and as constants in ``payload_sql`` for the landing-area
reports and jobs; it states each result independently of the Spark
implementation and is used by the test suite. :func:`reference_sql` loads
one by name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states the result of report ``name``."""
    from pricebars.plans.payload_sql import REFERENCE_SQL

    if name in REFERENCE_SQL:
        return REFERENCE_SQL[name]
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    from pricebars.plans.payload_sql import REFERENCE_SQL

    files = {p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | set(REFERENCE_SQL))
