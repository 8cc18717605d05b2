"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is a plain SQL statement over the
stored tables registered as views under their own names.  Shared common
table expressions live in files starting with ``_`` and are spliced in where
a statement names them in braces, such as ``{feed_typed}``.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (_FOLDER / f"_{name}.sql").read_text().strip()


def statement(name: str) -> str:
    text = (_FOLDER / f"{name}.sql").read_text()
    for fragment in ("feed_typed", "readings", "clean", "replay"):
        token = "{" + fragment + "}"
        if token in text:
            text = text.replace(token, _fragment(fragment))
    return text.strip()


def names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql") if not p.stem.startswith("_"))


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
