"""From current visits to the fact table, and from the fact table to billed visits.

Billing formula, with ``z(x) = coalesce(x, 0)``:

    Durasi_Rawat = date_out - date_in + 1
    revenue = Durasi_Rawat * (infusion_cost + z(room_price) + z(food_price) + z(doctor_price))
              + z(surgery_price) + z(lab_price) + z(drug_price) * z(drug_qty) + z(admin_price)
    profit  = revenue - cogs

``infusion_cost`` and ``cogs`` are not zero-filled: an unknown care type leaves
revenue NULL and missing cogs leaves profit NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.dates import stay_days
from carepulse.functions.text import MONEY, sentinel_to_null, to_whole
from carepulse.operators import cleaning
from carepulse.operators.cleaning import clean_tariffs
from carepulse.operators.lookups import (
    LABEL_LOOKUPS,
    broadcastable,
    collect_small_tables,
    encoded_label,
    literal_map,
    lookup_encode,
    maybe_broadcast,
)
from carepulse.operators.patients import encode_patients, patient_age, patient_dimension, with_first_record

FACT_COLUMNS = [
    "id_trx", "date_in", "date_out", "id_branch", "id_patient", "id_hospital_care", "id_room",
    "id_doctor", "id_surgery", "id_lab", "id_drug", "drug_qty", "admin_price", "cogs",
    "id_payment", "id_review",
]

# The billed visit table: its columns in order, with their types.
BILLED_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype in {
    "id_trx": T.LongType(), "date_in": T.DateType(), "date_out": T.DateType(),
    "drug_qty": T.IntegerType(), "admin_price": MONEY, "cogs": MONEY,
    "Durasi_Rawat": T.IntegerType(), "hospital_care": T.StringType(), "infusion_cost": MONEY,
    "room_type": T.StringType(), "room_price": MONEY, "food_price": MONEY,
    "doctor_type": T.StringType(), "doctor_price": MONEY, "surgery_type": T.StringType(),
    "surgery_price": MONEY, "lab_name": T.StringType(), "lab_price": MONEY,
    "drug_brand": T.StringType(), "drug_type": T.StringType(), "drug_price": MONEY,
    "branch_name": T.StringType(), "patient_name": T.StringType(), "gender": T.StringType(),
    "age": T.IntegerType(), "payment_name": T.StringType(), "review_name": T.StringType(),
    "revenue": MONEY, "profit": MONEY,
}.items()])
BILLED_COLUMNS = BILLED_SCHEMA.names
PATIENT_COLUMNS = ("patient_name", "gender", "age")

# Prices that are zero when missing, and the quantity.
ZERO_FILLED = ["room_price", "food_price", "doctor_price", "surgery_price", "lab_price",
               "drug_price", "admin_price", "drug_qty"]


def inline_dimensions(dims: dict[str, DataFrame]) -> dict[str, list[dict]]:
    """Raw and cleaned rows of every small dimension, fetched in one job.

    Keys are ``raw:<table>`` and ``clean:<table>``. A dimension over the inline
    limit is missing and is joined instead.
    """
    cleaned = clean_tariffs(dims)
    wanted = {f"raw:{n}": df for n, df in dims.items()}
    wanted.update({f"clean:{n}": df for n, df in cleaned.items()})
    return collect_small_tables(wanted)


def normalize_visits(visits: DataFrame, dims: dict[str, DataFrame], patients: DataFrame | None,
                     small: dict[str, bool] | None = None,
                     inline: dict[str, list[dict]] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current visits to the fact table: labels become lookup keys (as text).

    An unmatched label stays as raw text; the patient becomes the lowest id of
    its name and gender, or NULL when no patient table is given. Age, food and
    the typed drug class are dropped; columns in ``keep`` are carried along.
    Dimensions in ``inline`` become literal map lookups inside one projection;
    others are joined, broadcast when ``small`` says their size was checked.
    """
    inline = inline_dimensions(dims) if inline is None else inline
    df = visits
    by_map = {lk.fact_column: encoded_label(lk.visit_column, inline[f"raw:{lk.table}"], lk.label, lk.key)
              for lk in LABEL_LOOKUPS if f"raw:{lk.table}" in inline}
    df = df.withColumns(by_map)
    joined = [lk for lk in LABEL_LOOKUPS if f"raw:{lk.table}" not in inline]
    if joined and small is None:
        small = broadcastable({lk.table: dims[lk.table] for lk in joined})
    for lk in joined:
        df = lookup_encode(df, lk.visit_column, dims[lk.table], lk.label, lk.key, lk.fact_column,
                           small=small[lk.table])
    if patients is None:
        df = df.withColumn("id_patient", F.lit(None).cast(T.StringType()))
    else:
        df = encode_patients(df, patients, "id_patient")
    return df.select(
        F.col("id").alias("id_trx"), "date_in", "date_out", "id_branch", "id_patient",
        "id_hospital_care", "id_room", "id_doctor", "id_surgery", "id_lab", "id_drug",
        "drug_qty", F.col("admin").alias("admin_price"), "cogs", "id_payment", "id_review", *keep,
    )


def _attach(df: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: list[str],
            small: bool) -> DataFrame:
    """Left join on a key that is unique in the dimension; keeps every fact row.

    ``small`` dimensions (size checked) are broadcast; the patient table, which
    grows with the data, is shuffle-joined.
    """
    key_alias = f"_dim_{dim_key}"
    side = dim.select(F.col(dim_key).alias(key_alias), *columns)
    if small:
        side = F.broadcast(side.dropDuplicates([key_alias]))
    return df.join(side, df[fact_key] == side[key_alias], "left").drop(key_alias)


def visit_revenue(days: str = "Durasi_Rawat") -> F.Column:
    """The billing formula on zero-filled prices; decimal arithmetic, exact cents."""
    d = F.col(days).cast(T.DecimalType(10, 0))
    daily = F.col("infusion_cost") + F.col("room_price") + F.col("food_price") + F.col("doctor_price")
    once = F.col("surgery_price") + F.col("lab_price") + F.col("admin_price")
    drugs = F.col("drug_price") * F.col("drug_qty").cast(T.DecimalType(10, 0))
    return (d * daily + once + drugs).try_cast(MONEY)


# Dimension attributes a billed visit takes, by fact key: (table, key, columns).
BILLING_LOOKUPS = [
    ("id_hospital_care", "care_types", "hospitalcare_id", ["hospital_care", "infusion_cost"]),
    ("id_room", "room_tariffs", "room_id", ["room_type", "room_price", "food_price"]),
    ("id_doctor", "doctor_tariffs", "doctor_id", ["doctor_type", "doctor_price"]),
    ("id_surgery", "surgery_tariffs", "surgery_id", ["surgery_type", "surgery_price"]),
    ("id_lab", "lab_tariffs", "lab_id", ["lab_name", "lab_price"]),
    ("id_drug", "drugs", "drug_id", ["drug_brand", "drug_type", "drug_price"]),
    ("id_branch", "branches", "branch_id", ["branch_name"]),
    ("id_payment", "payment_methods", "payment_id", ["payment_name"]),
    ("id_review", "review_labels", "review_id", ["review_name"]),
]


def _drug_rows(inline: dict[str, list[dict]]) -> list[dict] | None:
    """Brands with their type's label and price: the snowflake hop, on inlined rows."""
    if "clean:drug_brands" not in inline or "clean:drug_type_tariffs" not in inline:
        return None
    types = {}
    for r in inline["clean:drug_type_tariffs"]:
        types.setdefault(r["drug_type_id"], r)
    out = []
    for b in inline["clean:drug_brands"]:
        t = types.get(b["drug_type_id"], {})
        out.append({"drug_id": b["drug_id"], "drug_brand": b["drug_brand"],
                    "drug_type": t.get("drug_type"), "drug_price": t.get("drug_price")})
    return out


def _looked_up(fact_key: str, rows: list[dict], key: str, columns: list[str],
               types: dict[str, T.DataType]) -> dict[str, F.Column]:
    """Columns of the row whose ``key`` equals the fact key, via one literal map."""
    first = {}
    for r in rows:
        if r[key] is not None:
            first.setdefault(r[key], r)
    value_type = T.StructType([T.StructField(c, types[c]) for c in columns])
    pairs = list(first.items())
    found = F.try_element_at(literal_map(pairs, T.IntegerType(), value_type), F.col(fact_key))
    return {c: found.getField(c) for c in columns}


def bill_visits(fact: DataFrame, dims: dict[str, DataFrame], patients: DataFrame | None,
                small: dict[str, bool] | None = None,
                inline: dict[str, list[dict]] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned fact table joined to every lookup, with stay length, revenue and profit.

    The drug price hangs off the brand's type (a snowflake hop). Small
    dimensions are inlined as literal maps, so the star join is one projection;
    the patient table, which grows with the data, is a shuffle join. Without one,
    the fact table must bring ``patient_name``, ``gender`` and ``age`` itself.
    Columns in ``keep`` are carried along.
    """
    inline = inline_dimensions(dims) if inline is None else inline
    tariffs = clean_tariffs(dims)
    drug_rows = _drug_rows(inline)
    if drug_rows is not None:
        inline = {**inline, "clean:drugs": drug_rows}
    if all(f"clean:{table}" in inline for _k, table, _key, _cols in BILLING_LOOKUPS):
        types = {}
        for df in tariffs.values():
            types.update({f.name: f.dataType for f in df.schema.fields})
        lookups = {}
        for fact_key, table, key, columns in BILLING_LOOKUPS:
            lookups.update(_looked_up(fact_key, inline[f"clean:{table}"], key, columns, types))
        df = fact.withColumn("Durasi_Rawat", stay_days("date_in", "date_out")).withColumns(lookups)
        return _priced(_with_patient(df, patients), keep)
    small = broadcastable(dims) if small is None else small
    drugs = tariffs["drug_brands"].join(
        maybe_broadcast(tariffs["drug_type_tariffs"].dropDuplicates(["drug_type_id"]),
                        small["drug_type_tariffs"]),
        "drug_type_id", "left",
    ).select("drug_id", "drug_brand", "drug_type", "drug_price")
    both_drugs = small["drug_brands"] and small["drug_type_tariffs"]
    df = fact.withColumn("Durasi_Rawat", stay_days("date_in", "date_out"))
    df = _attach(df, tariffs["care_types"], "id_hospital_care", "hospitalcare_id",
                 ["hospital_care", "infusion_cost"], small["care_types"])
    df = _attach(df, tariffs["room_tariffs"], "id_room", "room_id",
                 ["room_type", "room_price", "food_price"], small["room_tariffs"])
    df = _attach(df, tariffs["doctor_tariffs"], "id_doctor", "doctor_id",
                 ["doctor_type", "doctor_price"], small["doctor_tariffs"])
    df = _attach(df, tariffs["surgery_tariffs"], "id_surgery", "surgery_id",
                 ["surgery_type", "surgery_price"], small["surgery_tariffs"])
    df = _attach(df, tariffs["lab_tariffs"], "id_lab", "lab_id", ["lab_name", "lab_price"],
                 small["lab_tariffs"])
    df = _attach(df, drugs, "id_drug", "drug_id", ["drug_brand", "drug_type", "drug_price"],
                 both_drugs)
    df = _attach(df, tariffs["branches"], "id_branch", "branch_id", ["branch_name"],
                 small["branches"])
    df = _with_patient(df, patients)
    df = _attach(df, tariffs["payment_methods"], "id_payment", "payment_id", ["payment_name"],
                 small["payment_methods"])
    df = _attach(df, tariffs["review_labels"], "id_review", "review_id", ["review_name"],
                 small["review_labels"])
    return _priced(df, keep)


def _with_patient(df: DataFrame, patients: DataFrame | None) -> DataFrame:
    if patients is None:
        return df
    return _attach(df, patients, "id_patient", "patient_id", ["patient_name", "gender", "age"], small=False)


def _priced(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Zero-fills prices and quantity, then adds revenue and profit."""
    zero_money = F.lit(0).cast(MONEY)
    fills = {c: F.coalesce(F.col(c), zero_money) for c in ZERO_FILLED if c != "drug_qty"}
    fills["drug_qty"] = F.coalesce(F.col("drug_qty"), F.lit(0))
    df = df.withColumns(fills)
    df = df.withColumn("revenue", visit_revenue())
    df = df.withColumn("profit", (F.col("revenue") - F.col("cogs")).try_cast(MONEY))
    return df.select(*BILLED_COLUMNS, *keep)


def bill_without_patients(visits: DataFrame, dims: dict[str, DataFrame],
                          inline: dict[str, list[dict]] | None = None,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Visits (or any invoice versions) billed without looking up their patient.

    One projection and no shuffle, for reports on money, beds and dates. The
    patient columns are NULL; columns in ``keep`` are carried along.
    """
    fact = cleaning.clean_fact(normalize_visits(visits, dims, None, inline=inline, keep=keep))
    nobody = {c: F.lit(None).cast(BILLED_SCHEMA[c].dataType) for c in PATIENT_COLUMNS}
    return bill_visits(fact.withColumns(nobody), dims, None, inline=inline, keep=keep)


def bill_as_recorded(visits: DataFrame, dims: dict[str, DataFrame],
                     inline: dict[str, list[dict]] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visits (or any invoice versions) billed with the name, gender and age they were sent with.

    One projection and no shuffle; ``with_patients`` puts the patient table's
    record in their place.
    """
    own = visits.withColumns({"patient_name": F.col("name"), "age": patient_age("age")})
    fact = cleaning.clean_fact(normalize_visits(own, dims, None, inline=inline, keep=(*PATIENT_COLUMNS, *keep)))
    return bill_visits(fact, dims, None, inline=inline, keep=keep)


def names_patient_by_id(name: str = "name", gender: str = "gender") -> F.Column:
    """Whether a visit has no gender and a name that reads as a number: it means the patient of that id."""
    return F.col(gender).isNull() & to_whole(name, T.LongType()).isNotNull()


def with_patients(billed: DataFrame) -> DataFrame:
    """All current visits, billed as recorded, with the patient that the patient table gives them."""
    visits = billed.withColumnRenamed("patient_name", "name").withColumn("age", F.col("age").cast(T.StringType()))
    if visits.filter(names_patient_by_id()).isEmpty():
        return with_first_record(visits).select(*billed.columns)
    patients = patient_dimension(visits)
    encoded = encode_patients(visits, patients, "id_patient").drop("name", "gender", "age")
    known = encoded.withColumn("id_patient", to_whole(sentinel_to_null("id_patient"), T.LongType()))
    return _with_patient(known, patients).select(*billed.columns)


def with_countable_patients(billed: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """All current visits, billed as recorded, with patient columns that are good for counting patients.

    Visits of one name and gender have one patient record, so they count as one
    patient without a look at it: they get no age and are joined to nothing. Two
    kinds of visit need more. Where a name or gender holds an underscore, ``A_B``
    and ``C`` may be the same identity as ``A`` and ``B_C``, depending on age; those
    visits alone are joined to their records. And one visit that names its patient
    by id makes the whole patient table necessary. Whether there are such visits is
    looked up in ``versions``, if given: stored rows that hold at least those of ``billed``.
    """
    underscore = F.coalesce(F.col("patient_name").contains("_") | F.col("gender").contains("_"), F.lit(False))
    found = (versions or billed).agg(F.max(names_patient_by_id("patient_name")).alias("by_id"),
                       F.max(underscore).alias("underscore")).first()
    if found["by_id"]:
        return with_patients(billed)
    ageless = billed.withColumn("age", F.lit(None).cast(BILLED_SCHEMA["age"].dataType))
    if not found["underscore"]:
        return ageless
    return ageless.filter(~underscore).unionByName(with_patients(billed.filter(underscore)))


def bill_few_visits(few: DataFrame, visits: DataFrame, dims: dict[str, DataFrame],
                    inline: dict[str, list[dict]] | None = None) -> DataFrame:
    """A handful of the current ``visits``, billed as ``bill_current_visits`` bills them.

    Only visits with the name and gender of one of the ``few`` are looked through for patient records.
    """
    if not few.filter(names_patient_by_id()).isEmpty():
        patients = patient_dimension(visits)
        fact = cleaning.clean_fact(normalize_visits(few, dims, patients, inline=inline))
        return bill_visits(fact, dims, patients, inline=inline)
    people = F.broadcast(few.select("name", "gender").distinct())
    same_people = visits.select("name", "gender", "age").join(people, ["name", "gender"], "left_semi")
    fact = normalize_visits(with_first_record(few, same_people), dims, None, inline=inline, keep=PATIENT_COLUMNS)
    return bill_visits(cleaning.clean_fact(fact), dims, None, inline=inline)


def bill_current_visits(visits: DataFrame, dims: dict[str, DataFrame],
                        inline: dict[str, list[dict]] | None = None) -> DataFrame:
    """Current visits billed with the patient that the patient table would give them.

    That patient is the first record of the visit's name and gender, so one join
    on both finds it and no surrogate ids are needed. The one exception is a
    visit without a gender whose name reads as a number: it means the patient of
    that id, and only if there is one is the patient table built.
    """
    if not visits.filter(names_patient_by_id()).isEmpty():
        patients = patient_dimension(visits)
        fact = cleaning.clean_fact(normalize_visits(visits, dims, patients, inline=inline))
        return bill_visits(fact, dims, patients, inline=inline)
    fact = normalize_visits(with_first_record(visits), dims, None, inline=inline, keep=PATIENT_COLUMNS)
    return bill_visits(cleaning.clean_fact(fact), dims, None, inline=inline)
