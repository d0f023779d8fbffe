"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e6:
            return round(v, 9) + 0.0
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _numeric(v):
    """JSON values compared as JSON: 331.0 and 331 are the same number."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _numeric(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numeric(x) for x in v]
    return v


def json_norm(text):
    return None if text is None else json.dumps(_numeric(json.loads(text)), sort_keys=True)


def rows_of(df, json_columns=()):
    out = []
    names = df.columns
    for r in df.collect():
        vals = []
        for n, v in zip(names, r):
            vals.append(json_norm(v) if n in json_columns else norm(v))
        out.append(tuple(vals))
    return out


def assert_same(actual, expected, label=""):
    a = Counter(tuple(norm(x) for x in r) for r in actual)
    e = Counter(tuple(norm(x) for x in r) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )
