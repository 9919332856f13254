"""Reference SQL (DuckDB dialect) stating what each query returns, over the landing tables as views.

Each file is one SELECT named after the query it specifies. Tests run it with DuckDB and compare
the result with the Spark query; it is a specification, not an execution path. ``{{name}}`` stands
for the statement of another query.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    text = (FOLDER / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: "\n" + reference_sql(other[1]), text)


def available() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))
