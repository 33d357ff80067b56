"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v if v is not None else 0)
                 for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, con, sql, rel=1e-9, columns=True):
    got = rows_of(spark_df)
    res = con.execute(sql)
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    if columns:
        names = [d[0] for d in res.description]
        assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=_sort_key)
    exp_sorted = sorted(expected, key=_sort_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
