"""Feature preparation for the branch-month models.

Fits are aggregations whose small results (means, deviations, categories)
become literals of the transform, so a transform is a projection that runs in
the same stage as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.lookups import sql_literal

# Columns standardised for the comparison models, in feature order.
SCALED_COLUMNS = ["month", "year", "jumlah_pasien", "avg_review", "cogs", "total_revenue",
                  "total_profit"]
# Inputs of the performance-index model, in order.
INDEX_FEATURES = ["jumlah_pasien", "avg_review", "total_revenue", "total_profit"]
CATEGORY_LIMIT = 10_000


def fit_standard(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (as double)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardised(c: str, stats: tuple[float, float]) -> F.Column:
    """(x - mean) / deviation, or x - mean when the deviation is 0."""
    mean, sd = stats
    x = F.col(c).cast(T.DoubleType())
    if mean is None:
        return F.lit(None).cast(T.DoubleType())
    centred = x - F.lit(mean)
    return centred / F.lit(sd) if sd else centred


def standard_scale(df: DataFrame, columns: list[str], stats: dict | None = None,
                   prefix: str = "z_") -> DataFrame:
    stats = fit_standard(df, columns) if stats is None else stats
    return df.withColumns({f"{prefix}{c}": standardised(c, stats[c]) for c in columns})


def fit_categories(df: DataFrame, column: str, limit: int = CATEGORY_LIMIT) -> list:
    """Distinct non-NULL values sorted by code point; fails above ``limit`` categories."""
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct()
              .orderBy(column).limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} categories")
    return values


def one_hot(column: str, categories: list) -> F.Column:
    """Indicator array in category order; a value outside the categories is all zeros."""
    if not categories:
        return F.expr("CAST(array() AS array<double>)")
    items = ", ".join(
        f"CASE WHEN `{column}` = {sql_literal(c)} THEN 1.0D ELSE 0.0D END" for c in categories
    )
    return F.expr(f"array({items})")


def fit_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(F.col(c).cast(T.DoubleType())).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: list[str], means: dict | None = None) -> DataFrame:
    """Columns as double with NULLs replaced by the mean of the non-NULL values."""
    means = fit_means(df, columns) if means is None else means
    out = {}
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        out[c] = x if means[c] is None else F.coalesce(x, F.lit(means[c]))
    return df.withColumns(out)


def degree_two_terms(columns: list[str]) -> F.Column:
    """1, each column, then every product ``a x b`` with a before or equal to b."""
    xs = [F.col(c).cast(T.DoubleType()) for c in columns]
    terms = [F.lit(1.0)] + xs
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            terms.append(xs[i] * xs[j])
    return F.array(*terms)
