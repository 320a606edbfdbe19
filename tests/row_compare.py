"""Comparing small result tables row by row, doubles within a relative tolerance."""

from __future__ import annotations

import math


def _sort_key(row: tuple) -> tuple:
    """Order rows by their non-double values, then by doubles to 6 significant digits."""
    exact = tuple((v is None, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(float(f"{v:.6g}") if v == v else 0.0 for v in row if isinstance(v, float))
    return exact + approx


def rows_of(df) -> list[tuple]:
    """The rows of a small DataFrame as tuples, in a stable order."""
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(a, b, rel: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles equal within ``rel`` relative difference."""
    assert list(a.columns) == list(b.columns)
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), (x, y)


def assert_rows_close(a: list, b: list, rel: float = 1e-9) -> None:
    """Two lists of rows equal as multisets, doubles within ``rel``."""
    ra = sorted((tuple(r) for r in a), key=_sort_key)
    rb = sorted((tuple(r) for r in b), key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(u, v, rel) for u, v in zip(x, y)), (x, y)
