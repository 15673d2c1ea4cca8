import collections
import datetime
import decimal

import duckdb

TABLES = [
    "wire_records", "emitted_events", "emitter_ticks", "event_counts", "tracking_sessions", "product_lookups",
    "stream_batches", "dashboard_polls",
]


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return v.astimezone(datetime.timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(df):
    cols = df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_multiset(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in cur.fetchall())


def null_last(row):
    return tuple((0, x) if x is not None else (1, "") for x in row)


def rows(df, *cols):
    """Collected rows as tuples, sorted with NULLs last."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=null_last)
