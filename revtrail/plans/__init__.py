"""Runnable jobs: read raw tables under a folder, run operators, publish marts.

Each job is a function of ``(spark, root)`` returning a DataFrame.  Some jobs
come with a reference SQL text (``reference_sql(name)``) stating the same result
for DuckDB over the raw tables registered as views; the test suite runs both
and compares them.  A SQL file may embed another one with ``@include(name)``,
which is replaced by that file's text.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@include\((\w+)\)")


def reference_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``<name>.sql``, includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)
