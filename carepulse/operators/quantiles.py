"""Exact quantiles by distributed selection.

``percentile`` gathers every distinct value of a column into one task, which
does not survive a large table. Here each wanted rank is located by repeated
bucket counting: one aggregation per pass counts the values of every open
target in equal-width buckets of its current interval, the bucket holding the
rank becomes the next interval, and once an interval holds at most
``collect_limit`` values (or a single distinct value) those few values are
fetched and the rank is read off. Only bucket counts and that bounded slice
reach the driver; every pass is a two-phase hash aggregate.

Quantile ``p`` of ``n`` sorted values ``v0..v(n-1)`` is linear between the
neighbours at position ``(n - 1) p``.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.lookups import sql_literal

BUCKETS = 1024
COLLECT_LIMIT = 20_000


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-NULL cell of ``columns``, values as double."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.DoubleType()).alias("value"))
        for c in columns
    ])
    return (df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))


def column_counts(values: DataFrame) -> dict[str, tuple[int, float | None, float | None]]:
    rows = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).collect()
    return {r["column_name"]: (r["n"], r["lo"], r["hi"]) for r in rows}


def _select_ranks(values: DataFrame, targets: dict, buckets: int, collect_limit: int) -> dict:
    """Values at the wanted ranks. ``targets`` maps (column, rank) to [lo, hi, below]."""
    found = {}
    open_targets = dict(targets)
    while open_targets:
        names = list(open_targets)
        by_column: dict[str, list[str]] = {}
        for i, ((c, _r), (lo, hi, _b)) in enumerate(open_targets.items()):
            by_column.setdefault(c, []).append(
                f"named_struct('t', {i}, 'lo', CAST({float(lo)!r} AS DOUBLE), "
                f"'hi', CAST({float(hi)!r} AS DOUBLE))"
            )
        spec = ", ".join(f"{sql_literal(c)}, array({', '.join(v)})" for c, v in by_column.items())
        wanted = F.try_element_at(F.expr(f"map({spec})"), F.col("column_name"))
        matched = values.select("value", F.explode(wanted).alias("_t")).filter(
            (F.col("value") >= F.col("_t.lo")) & (F.col("value") <= F.col("_t.hi"))
        )
        width = (F.col("_t.hi") - F.col("_t.lo")) / F.lit(buckets)
        bucket = F.when(width > 0, F.least(
            F.floor((F.col("value") - F.col("_t.lo")) / width), F.lit(buckets - 1)
        )).otherwise(F.lit(0)).cast(T.IntegerType())
        counts = matched.groupBy(F.col("_t.t").alias("t"), bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
        ).collect()
        per_target: dict[int, list] = {}
        for r in counts:
            per_target.setdefault(r["t"], []).append((r["b"], r["n"], r["vmin"], r["vmax"]))
        to_fetch = {}
        next_open = {}
        for i, key in enumerate(names):
            lo, hi, below = open_targets[key]
            rank = key[1]
            running = below
            for b, n, vmin, vmax in sorted(per_target.get(i, [])):
                if running + n > rank:
                    if vmin == vmax:
                        found[key] = vmin
                    elif n <= collect_limit or (vmin, vmax) == (lo, hi):
                        # Few rows left, or no progress (an interval of adjacent
                        # doubles): fetch its distinct values with their counts.
                        to_fetch[key] = (vmin, vmax, running)
                    else:
                        next_open[key] = [vmin, vmax, running]
                    break
                running += n
            else:
                found[key] = None
        if to_fetch:
            found.update(_fetch_ranks(values, to_fetch))
        open_targets = next_open
    return found


def _fetch_ranks(values: DataFrame, to_fetch: dict) -> dict:
    cond = None
    for (c, _r), (lo, hi, _below) in to_fetch.items():
        part = (F.col("column_name") == F.lit(c)) & F.col("value").between(float(lo), float(hi))
        cond = part if cond is None else cond | part
    rows = values.filter(cond).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")).collect()
    out = {}
    for (c, r), (lo, hi, below) in to_fetch.items():
        running = below
        for value, n in sorted((x["value"], x["n"]) for x in rows
                               if x["column_name"] == c and lo <= x["value"] <= hi):
            running += n
            if running > r:
                out[(c, r)] = value
                break
    return out


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    buckets: int = BUCKETS, collect_limit: int = COLLECT_LIMIT) -> dict:
    """``{column: {p: value}}`` with linear interpolation; NULL for a column without values."""
    values = long_values(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = column_counts(values)
        targets = {}
        positions = {}
        for c in columns:
            n, lo, hi = stats.get(c, (0, None, None))
            for p in probs:
                if n == 0:
                    continue
                pos = (n - 1) * p
                base = int(math.floor(pos))
                positions[(c, p)] = (pos, base, min(base + 1, n - 1))
                for r in {base, min(base + 1, n - 1)}:
                    targets[(c, r)] = [lo, hi, 0]
        found = _select_ranks(values, targets, buckets, collect_limit) if targets else {}
    finally:
        values.unpersist()
    out = {c: {p: None for p in probs} for c in columns}
    for (c, p), (pos, base, nxt) in positions.items():
        a, b = found[(c, base)], found[(c, nxt)]
        out[c][p] = a + (pos - base) * (b - a)
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     relative_error: float = 0.001) -> dict:
    """Greenwald-Khanna estimates (``approxQuantile``): rank error at most ``relative_error`` x n."""
    present = df.select([F.col(c).cast(T.DoubleType()).alias(c) for c in columns])
    result = present.approxQuantile(columns, probs, relative_error)
    out = {}
    for c, qs in zip(columns, result):
        out[c] = {p: (qs[i] if i < len(qs) else None) for i, p in enumerate(probs)}
    return out
