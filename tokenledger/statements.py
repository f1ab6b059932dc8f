"""DuckDB statements that state what a query returns, kept as ``.sql`` files beside its code.

Each file reads the tables under their own names (``chain_events``, ``probes`` and so on).
They document the semantics in plain SQL and let tests compare a Spark job with an
independent engine on small tables. A file whose first line names ``ledger_tables.sql`` goes on
where that file's list of tables ends.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "sources", "plans", "streaming")
_SHARED = "ledger_tables.sql"


def _text(file) -> str:
    first, _, rest = file.read_text().partition("\n")
    if first != f"-- uses {_SHARED}":
        return f"{first}\n{rest}"
    return resources.files("tokenledger").joinpath(_SHARED).read_text() + rest


def duckdb_statement(name: str) -> str:
    """The SQL text of ``name``.sql from the package folders."""
    for folder in _FOLDERS:
        f = resources.files("tokenledger").joinpath(folder, f"{name}.sql")
        if f.is_file():
            return _text(f)
    raise KeyError(name)


def all_statements() -> dict[str, str]:
    """Every statement shipped with the package, by query name."""
    out = {}
    for folder in _FOLDERS:
        for f in resources.files("tokenledger").joinpath(folder).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = _text(f)
    return dict(sorted(out.items()))
