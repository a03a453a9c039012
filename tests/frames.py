"""Rows of a DataFrame in a fixed order, for comparisons."""

from __future__ import annotations


def rows(df, *order):
    """Collected rows as dicts, sorted for comparison."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    keys = order or tuple(df.columns)
    return sorted(out, key=lambda r: tuple("" if r[k] is None else str(r[k]) for k in keys))
