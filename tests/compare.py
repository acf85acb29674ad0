"""Order-insensitive comparison of Spark rows with DuckDB rows."""
import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records):
    return [tuple(norm(x) for x in r) for r in records]


def same_rows(spark_df, con, sql):
    res = con.execute(sql)
    want_cols = [d[0].lower() for d in res.description]
    want = rows(res.fetchall())
    got = rows(spark_df.collect())
    assert [c.lower() for c in spark_df.columns] == want_cols
    g, w = Counter(got), Counter(want)
    assert g == w, f"only in Spark: {list((g - w).items())[:3]}; only in DuckDB: {list((w - g).items())[:3]}"
    return got, want
