import datetime as dt
import math

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    """Collect a small result as a list of tuples with UTC-aware times."""
    cols = cols or df.columns
    picked = df.select(*[f"`{c}`" for c in cols]).collect()
    return [tuple(norm(v) for v in r) for r in picked]


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_table(got, want, key_len):
    """Compare two lists of tuples keyed by their first key_len values,
    floats with a relative tolerance."""
    g = {t[:key_len]: t for t in got}
    w = {t[:key_len]: t for t in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w), key=str)[:5], sorted(set(w) - set(g), key=str)[:5])
    for k in w:
        for x, y in zip(g[k], w[k]):
            assert close(x, y), (k, g[k], w[k])
