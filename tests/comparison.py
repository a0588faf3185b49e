"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

import datetime
import decimal
import math
import os

import duckdb

VIEW_TABLES = [
    "hospital_visits", "scenario_requests", "doctor_tariffs", "surgery_tariffs", "lab_tariffs",
    "room_tariffs", "drug_brands", "drug_type_tariffs", "care_types", "branches",
    "payment_methods", "review_labels",
]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalised(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, tables_dir, sql, places=6):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.collect()], places)
    want = normalised(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
