"""Column-name normalization for loaded form sheets."""

from __future__ import annotations

import re

_UNDERSCORED = re.compile(r"[ /.]")
_DISALLOWED = re.compile(r"[^0-9A-Za-z_]")


def normalize_name(name: str) -> str:
    """Safe column name: trim; space, slash and dot to ``_``; drop ``-``; ``#`` to ``num``; drop the rest."""
    out = _UNDERSCORED.sub("_", name.strip())
    out = out.replace("-", "").replace("#", "num")
    return _DISALLOWED.sub("", out)


def normalized_names(names: list[str]) -> list[str]:
    """Normalize every name, failing when two end up the same."""
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return out
