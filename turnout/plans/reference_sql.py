"""DuckDB statements that state, in plain SQL, what several queries return.

They serve as independent checks of the Spark plans: each one is written in a
different form (brute-force joins, window functions over whole tables) and runs
over the same landed tables registered as views under their own names. The
statements live in ``sql/<query>.sql``; those that use the shared definitions in
``sql/_common.sql`` get them prepended as common table expressions, and ``{name}``
stands for the statement of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_COMMON_NAMES = (
    "cur_tags", "clean", "cur_cities", "resolved", "row_tag", "row_kw", "city_kw", "known_kw",
    "cur_places", "cur_events", "in_range", "matches", "kept", "kw_att",
)


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if any(re.search(rf"\b{n}\b", code) for n in _COMMON_NAMES) and not re.search(r"\bcur_tags AS\b", code):
        common = (SQL_DIR / "_common.sql").read_text()
        body = f"WITH {common},\n_q AS (\n{body}\n)\nSELECT * FROM _q"
    names = set(available())
    return re.sub(r"\{(\w+)\}", lambda m: f"({reference_sql(m[1])})" if m[1] in names else m[0], body)
