"""Load the reference SQL definitions stored alongside the Spark code.

Each `.sql` file defines a job's expected output in DuckDB SQL, without optimizing for scale, and
tests validate the Spark plans against it. A `$name` placeholder expands to a column of the
single-row `dates` table if one matches, otherwise to the query in `name.sql`.
"""

import re
from datetime import date
from pathlib import Path

from cashtally import defaults

_DEFAULT_DATES = {
    "run_date": defaults.RUN_DATE,
    "mid_month_run_date": defaults.MID_MONTH_RUN_DATE,
    "report_date": defaults.REPORT_DATE,
    "first_date": defaults.MONTH_START,
    "last_date": defaults.MONTH_END,
}


def render_sql_definition(name: str, **dates: date) -> str:
    """Render the definition `name` as self-contained SQL; `dates` override the default dates."""
    columns = ", ".join(
        f"DATE '{day}' AS {column}" for column, day in (_DEFAULT_DATES | dates).items()
    )
    return f"WITH dates AS (SELECT {columns})\nSELECT * FROM {_expand_subquery(name)}"


def _expand_subquery(name: str) -> str:
    if name in _DEFAULT_DATES:
        return f"(SELECT {name} FROM dates)"
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = re.sub(
        r"\$([a-z_]+)",
        lambda match: _expand_subquery(match[1]),
        path.read_text(encoding="utf-8"),
    )
    return f"(\n{sql})"
