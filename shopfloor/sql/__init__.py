"""SQL statements shipped with the library, loaded as text."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql`` from this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
