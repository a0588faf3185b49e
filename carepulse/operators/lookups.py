"""Label lookups against the small fixed dimension tables.

Dimensions are joined with a broadcast hint only after their row count has been
checked against a limit; a dimension above the limit is joined without the hint
and adaptive execution picks the strategy. Labels match exactly as stored:
case, spaces and accents count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row limit under which a dimension is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000
# Row limit under which a dimension is inlined into the plan as a literal map.
INLINE_ROW_LIMIT = 1_000


@dataclass(frozen=True)
class LabelLookup:
    """A raw visit column whose label is replaced by a dimension's key."""

    visit_column: str
    fact_column: str
    table: str
    label: str
    key: str


# The nine label columns of a visit and the dimension that encodes each.
LABEL_LOOKUPS = (
    LabelLookup("branch", "id_branch", "branches", "branch_name", "branch_id"),
    LabelLookup("hospital_care", "id_hospital_care", "care_types", "hospital_care", "hospitalcare_id"),
    LabelLookup("room", "id_room", "room_tariffs", "room_type", "room_id"),
    LabelLookup("doctor", "id_doctor", "doctor_tariffs", "doctor_type", "doctor_id"),
    LabelLookup("surgery", "id_surgery", "surgery_tariffs", "surgery_type", "surgery_id"),
    LabelLookup("lab", "id_lab", "lab_tariffs", "lab_name", "lab_id"),
    LabelLookup("drug_brands", "id_drug", "drug_brands", "drug_brand", "drug_id"),
    LabelLookup("payment", "id_payment", "payment_methods", "payment_name", "payment_id"),
    LabelLookup("review", "id_review", "review_labels", "review_name", "review_id"),
)


def small_side(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` when its row count is at most ``limit``, else ``dim`` unchanged."""
    if dim.limit(limit + 1).count() <= limit:
        return F.broadcast(dim)
    return dim


def broadcastable(dims: dict[str, DataFrame], limit: int = BROADCAST_ROW_LIMIT) -> dict[str, bool]:
    """Which dimensions have at most ``limit`` rows, counted together in one job."""
    if not dims:
        return {}
    parts = [df.limit(limit + 1).select(F.lit(name).alias("table")) for name, df in dims.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = {r["table"]: r["n"] for r in stacked.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) <= limit for name in dims}


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def collect_small_tables(tables: dict[str, DataFrame], limit: int = INLINE_ROW_LIMIT):
    """Rows of every table that has at most ``limit`` rows, gathered in one job.

    Returns ``{name: [dict, ...]}`` for the small tables; a table above the limit
    is absent, so callers fall back to a join for it. Values keep their Spark
    types (decimals stay ``Decimal``).
    """
    if not tables:
        return {}
    parts = []
    for name, df in tables.items():
        parts.append(df.limit(limit + 1).select(
            F.lit(name).alias("_table"), F.struct(*df.columns).alias("_row")
        ).select("_table", F.to_json("_row").alias("_json")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    grouped: dict[str, list] = {name: [] for name in tables}
    for r in stacked.collect():
        grouped[r["_table"]].append(r["_json"])
    out = {}
    for name, rows in grouped.items():
        if len(rows) <= limit:
            schema = tables[name].schema
            out[name] = [_typed_row(json_text, schema) for json_text in rows]
    return out


def _typed_row(json_text: str, schema: T.StructType) -> dict:
    import decimal
    import json

    raw = json.loads(json_text, parse_float=decimal.Decimal)
    row = {}
    for field in schema.fields:
        value = raw.get(field.name)
        if value is not None and isinstance(field.dataType, T.DecimalType):
            value = decimal.Decimal(str(value))
        row[field.name] = value
    return row


def sql_literal(value, dtype: T.DataType | None = None) -> str:
    """A Spark SQL literal for a Python value, cast to ``dtype`` when given."""
    import decimal

    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "TRUE" if value else "FALSE"
    elif isinstance(value, (int, decimal.Decimal)):
        text = f"'{value}'" if isinstance(value, decimal.Decimal) else str(value)
    elif isinstance(value, float):
        text = repr(value)
    else:
        escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
        text = f"'{escaped}'"
    return f"CAST({text} AS {dtype.simpleString()})" if dtype is not None else text


def literal_map(pairs: list[tuple], key_type: T.DataType, value_type: T.DataType) -> Column:
    """A literal ``map`` column built from (key, value) pairs; NULL keys are skipped.

    Values are Python scalars, or dicts for struct values. The whole map is one
    SQL expression, parsed once on the JVM side.
    """
    items = []
    for key, value in pairs:
        if key is None:
            continue
        if isinstance(value_type, T.StructType):
            fields = ", ".join(
                f"'{f.name}', {sql_literal(value.get(f.name), f.dataType)}" for f in value_type.fields
            )
            rendered = f"named_struct({fields})"
        else:
            rendered = sql_literal(value, value_type)
        items += [sql_literal(key, key_type), rendered]
    if not items:
        return F.expr(f"CAST(map() AS {T.MapType(key_type, value_type).simpleString()})")
    return F.expr(f"map({', '.join(items)})")


def encoded_label(column: str, rows: list[dict], label: str, key: str) -> Column:
    """The expression ``lookup_encode`` computes, for an inlined dimension.

    A literal map from label to key replaces the join; the smallest key wins
    when a label repeats.
    """
    keys: dict[str, int] = {}
    for r in rows:
        if r[label] is not None and r[key] is not None:
            keys[r[label]] = min(keys.get(r[label], r[key]), r[key])
    mapping = literal_map([(k, str(v)) for k, v in keys.items()], T.StringType(), T.StringType())
    return F.coalesce(F.try_element_at(mapping, F.col(column)), F.col(column))


def label_keys(dim: DataFrame, label: str, key: str) -> DataFrame:
    """One key per label (the smallest), so a lookup never multiplies rows."""
    return dim.filter(F.col(label).isNotNull()).groupBy(label).agg(F.min(key).alias(key))


def lookup_encode(df: DataFrame, column: str, dim: DataFrame, label: str, key: str,
                  output: str | None = None, small: bool | None = None) -> DataFrame:
    """Replaces a label by its key as decimal text; an unmatched label stays as it was.

    ``small`` says whether the dimension's size was checked to be broadcastable;
    when not given it is counted here.
    """
    output = output or column
    tmp_label, tmp_key = f"_lk_{column}_label", f"_lk_{column}_key"
    keys = label_keys(dim, label, key)
    keys = small_side(keys) if small is None else maybe_broadcast(keys, small)
    keys = keys.select(
        F.col(label).alias(tmp_label), F.col(key).alias(tmp_key)
    )
    joined = df.join(keys, df[column] == keys[tmp_label], "left")
    encoded = F.coalesce(F.col(tmp_key).cast(T.StringType()), F.col(column))
    return joined.withColumn(output, encoded).drop(tmp_label, tmp_key)


def unmatched_labels(visits: DataFrame, dims: dict[str, DataFrame],
                     lookups=LABEL_LOOKUPS, sentinel: str = "-", small: bool | None = None) -> DataFrame:
    """Per visit column, each label matching no dimension label, with its visit count.

    NULL and the not-applicable sentinel are not labels and are never reported.
    The visit columns are unpivoted so one aggregation counts them all.
    """
    stacked = visits.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(lk.visit_column).alias("column_name"),
                         F.col(lk.visit_column).alias("label"))
                for lk in lookups
            ])
        ).alias("_p")
    ).select("_p.column_name", "_p.label")
    stacked = stacked.filter(F.col("label").isNotNull() & (F.col("label") != F.lit(sentinel)))
    known = None
    for lk in lookups:
        part = dims[lk.table].select(
            F.lit(lk.visit_column).alias("column_name"), F.col(lk.label).alias("label")
        )
        known = part if known is None else known.unionByName(part)
    known = known.distinct()
    known = small_side(known) if small is None else maybe_broadcast(known, small)
    counted = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("visits"))
    return counted.join(known, ["column_name", "label"], "left_anti")
