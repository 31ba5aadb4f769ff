"""Loading the DuckDB statements that state, in plain SQL, what a job returns.

Each statement lives in a ``.sql`` file beside the job's module and reads the
source tables under their own names.  A statement may use another one as a
subquery by writing its name between ``@`` signs (``FROM @fact_ventes@ f``).
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` found under the package."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    text = matches[0].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)@", lambda m: f"({_body(statement(m.group(1)))})", text)


def _body(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
