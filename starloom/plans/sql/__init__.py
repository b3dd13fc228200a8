"""DuckDB SQL stating what some jobs return; the tests compare those jobs with it.

Each ``<name>.sql`` holds one query over tables registered as views under
their own names (``export_rows``, ``wh_fact_sales`` ...). Header comments
declare what a file builds on:

* ``-- needs: a b``: warehouse tables (other files here) it reads, added as CTEs;
* ``-- over: stored``: dimension and fact names mean the stored ``wh_`` tables;
* ``-- union-of: a b``: the result is the union of those queries, by check_name.

``raw`` is always the raw rows of ``raw_rows.sql``. Jobs without a query here are
tested against rows worked out by hand.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent

STORED_TABLES = (
    "dim_date",
    "dim_product_category",
    "dim_pet_category",
    "dim_customer",
    "dim_seller",
    "dim_store",
    "dim_supplier",
    "dim_product",
    "fact_sales",
)


def _read(name: str) -> tuple[dict[str, list[str]], str]:
    headers: dict[str, list[str]] = {}
    body = []
    for line in (_DIR / f"{name}.sql").read_text().splitlines():
        stripped = line.strip()
        if stripped.startswith("--"):
            text = stripped[2:].strip()
            for tag in ("needs:", "over:", "union-of:"):
                if text.startswith(tag):
                    headers[tag[:-1]] = text[len(tag):].split()
            continue
        body.append(line)
    return headers, "\n".join(body).strip()


def _body(name: str) -> str:
    headers, body = _read(name)
    parts = headers.get("union-of")
    if parts:
        union = "\nUNION ALL\n".join(f"SELECT * FROM ({_body(p)})" for p in parts)
        return f"SELECT * FROM (\n{union}\n) ORDER BY check_name"
    return body


def _needs(name: str, seen: list[str]) -> None:
    headers, _ = _read(name)
    deps = list(headers.get("needs", []))
    for part in headers.get("union-of", []):
        deps += _read(part)[0].get("needs", [])
    for dep in deps:
        if dep not in seen:
            _needs(dep, seen)
            seen.append(dep)


def names() -> list[str]:
    """Every job that has a DuckDB query."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "raw_rows")


def with_tables(tables: list[str]) -> str:
    """A WITH clause defining ``raw`` and the given built tables, for ad hoc queries."""
    deps: list[str] = []
    for t in tables:
        _needs(t, deps)
        if t not in deps:
            deps.append(t)
    ctes = [("raw", _read("raw_rows")[1])] + [(d, _body(d)) for d in deps]
    return "WITH " + ",\n".join(f"{n} AS (\n{sql}\n)" for n, sql in ctes)


def duckdb_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    headers, _ = _read(name)
    ctes = [("raw", _read("raw_rows")[1])]
    if headers.get("over") == ["stored"]:
        ctes += [(t, f"SELECT * FROM wh_{t}") for t in STORED_TABLES]
    else:
        deps: list[str] = []
        _needs(name, deps)
        ctes += [(d, _body(d)) for d in deps]
    body = _body(name)
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    with_clause = ",\n".join(f"{n} AS (\n{sql}\n)" for n, sql in ctes)
    return f"WITH {with_clause}\n{body}"
