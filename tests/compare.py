"""Comparing result rows as multisets, with a tolerance for doubles."""

import contextlib
import io
import math
from collections import Counter


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(actual, expected):
    a, b = rows_of(actual), rows_of(expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"


def plan_text(df) -> str:
    """The formatted physical plan that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
