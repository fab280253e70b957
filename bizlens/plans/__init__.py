"""Runnable jobs: each reads a data folder and runs one analysis with the business defaults.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame``. Parameters default
to the values the analysts use (freeze 2023-01-01, holdout to 2024-01-01, family PLANNER,
as-of 2024-06-30); pass others to rerun at a different date or product.

Some jobs have a reference SQL text beside them (``<name>.sql``) that states the same
result for an independent engine; ``reference_sql`` returns it with its inclusions
expanded.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@([a-z_0-9]+)@")


def reference_sql(name: str) -> str:
    """SQL text of ``<name>.sql`` with ``@other@`` replaced by ``(<other>.sql)``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip().rstrip(";")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
