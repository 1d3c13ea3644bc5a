"""Helpers for column names derived from data."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(
    base_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to colliding names, ignoring case like Spark: ``a``, ``A`` become ``a``, ``A_2``."""
    used = {"", *(name.lower() for name in taken)}
    names = []
    for base in base_names:
        name, suffix = base, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names
