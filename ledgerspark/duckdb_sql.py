"""DuckDB SQL that states what each report returns, used to test the Spark jobs.

Each ``<query>.sql`` file sits beside the operator module that implements the
query. A file may start with ``-- uses: a, b`` to pull in shared common table
expressions (``_a.sql``, ``_b.sql`` in the same folders), and may write
``PARSE_DATE(x)`` for the lenient business-date rule.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDERS = ("operators", "sources")
_DATE = (
    "(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}"
    "([T ]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d(\\.\\d+)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?$') "
    "THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
)


def _files() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for f in resources.files(f"ledgerspark.{folder}").iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


def _expand_dates(sql: str) -> str:
    prev = None
    while prev != sql:
        prev = sql
        sql = re.sub(r"PARSE_DATE\(([^()]*)\)", lambda m: _DATE.format(x=m.group(1)), sql)
    return sql


def _compose(name: str, files: dict[str, str]) -> str:
    body = files[name]
    m = re.match(r"--\s*uses:\s*([\w, ]+)\n", body)
    ctes: list[str] = []
    if m:
        seen: list[str] = []

        def add(dep: str) -> None:
            text = files[f"_{dep}"]
            dm = re.match(r"--\s*uses:\s*([\w, ]+)\n", text)
            if dm:
                for d in dm.group(1).replace(" ", "").split(","):
                    if d and d not in seen:
                        add(d)
            if dep not in seen:
                seen.append(dep)
                ctes.append(re.sub(r"^--\s*uses:.*\n", "", text).strip())

        for dep in m.group(1).replace(" ", "").split(","):
            if dep:
                add(dep)
        body = body[m.end():]
    body = body.strip().rstrip(";")
    if ctes:
        joined = ",\n".join(ctes)
        if re.match(r"(?is)^with\s", body):
            body = f"WITH {joined},\n" + body[4:].lstrip()
        else:
            body = f"WITH {joined}\n{body}"
    return _expand_dates(body)


def duckdb_statements() -> dict[str, str]:
    files = _files()
    return {name: _compose(name, files) for name in sorted(files) if not name.startswith("_")}
