"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the operators and sources is a statement
over the landed tables (registered as views under their names) that
returns the same rows as the job of that name. The test suite runs them in
an embedded SQL engine to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for folder in ("operators", "sources"):
        for f in sorted((_ROOT / folder).glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
