"""Cleaning the fact table and the tariff tables.

The fact table arrives with keys, quantity and money as text. Cleaning turns
the not-applicable sentinel into NULL and coerces each column to its numeric
type, junk becoming NULL. Tariff prices arrive as money text (``$172,500.00``)
and become decimals, junk and NULL becoming 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.text import MONEY, money_text_to_decimal, sentinel_to_null, to_decimal, to_whole

# Target type of each coerced fact column.
FACT_NUMERIC_TYPES = {
    "id_branch": T.IntegerType(),
    "id_patient": T.LongType(),
    "id_hospital_care": T.IntegerType(),
    "id_room": T.IntegerType(),
    "id_doctor": T.IntegerType(),
    "id_surgery": T.IntegerType(),
    "id_lab": T.IntegerType(),
    "id_drug": T.IntegerType(),
    "drug_qty": T.IntegerType(),
    "admin_price": MONEY,
    "cogs": MONEY,
    "id_payment": T.IntegerType(),
    "id_review": T.IntegerType(),
}

# Whole-value label repairs applied to the tariff tables: the surgery table
# spells the "special" class "Kusus"; billing shows it as "Khusus".
LABEL_REPAIRS = {"surgery_tariffs": ("surgery_type", {"Kusus": "Khusus"})}

# Price columns of each tariff table, with the table's id and label column.
TARIFF_PRICES = {
    "doctor_tariffs": ("doctor_id", "doctor_type", ["doctor_price"]),
    "surgery_tariffs": ("surgery_id", "surgery_type", ["surgery_price"]),
    "lab_tariffs": ("lab_id", "lab_name", ["lab_price"]),
    "room_tariffs": ("room_id", "room_type", ["room_price", "food_price"]),
    "drug_type_tariffs": ("drug_type_id", "drug_type", ["drug_price"]),
    "care_types": ("hospitalcare_id", "hospital_care", ["infusion_cost"]),
}


def sentinels_to_null(df: DataFrame, columns: list[str], token: str = "-") -> DataFrame:
    return df.withColumns({c: sentinel_to_null(c, token) for c in columns})


def coerce_numeric(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Number text to the given types; integers must be whole (``2.0`` is 2, ``2.5`` NULL)."""
    out = {}
    for column, dtype in types.items():
        if isinstance(dtype, T.DecimalType):
            out[column] = to_decimal(column, dtype)
        else:
            out[column] = to_whole(column, dtype)
    return df.withColumns(out)


def clean_fact(fact: DataFrame) -> DataFrame:
    """The normalised fact table with its 13 text columns coerced to numbers."""
    cols = list(FACT_NUMERIC_TYPES)
    return coerce_numeric(sentinels_to_null(fact, cols), FACT_NUMERIC_TYPES).select(*fact.columns)


def replace_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Whole-value replacement of labels in one column."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def clean_tariffs(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tariff tables with decimal prices and repaired labels; other tables pass through."""
    out = dict(dims)
    for table, (_key, _label, prices) in TARIFF_PRICES.items():
        df = dims[table].withColumns({p: money_text_to_decimal(p) for p in prices})
        if table in LABEL_REPAIRS:
            column, mapping = LABEL_REPAIRS[table]
            df = replace_values(df, column, mapping)
        out[table] = df
    return out


def tariff_catalog(dims: dict[str, DataFrame]) -> DataFrame:
    """One row per tariff table, item and price column with the cleaned price."""
    cleaned = clean_tariffs(dims)
    parts = []
    for table, (key, label, prices) in TARIFF_PRICES.items():
        for price in prices:
            parts.append(
                cleaned[table].select(
                    F.lit(table).alias("table_name"),
                    F.col(key).cast(T.IntegerType()).alias("item_id"),
                    F.col(label).alias("label"),
                    F.lit(price).alias("price_name"),
                    F.col(price).cast(MONEY).alias("price"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
