"""Recognising one person across visits.

Visits carry a typed name, a gender and an age in whole years, but no number
that stays with the patient. An age on a date says that the birth date lies
within one particular year. So two visits of one name and gender can be the same
person exactly when those years overlap, and the fewest people that explain all
visits of a name are found by taking, again and again, the earliest of the
visits' latest possible birth dates as somebody's birth date.

Visits are first reduced to one span per name, gender and latest birth date. A
name then has at most one span for each day on which somebody alive can be born,
however many visits it has, and at most one person a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.patients import patient_age

# Names that stand for nobody in particular.
ANONYMOUS_NAMES = ("", "-", "pasien umum")
# Spellings of each gender, in lower case.
GENDERS = {"f": "F", "perempuan": "F", "m": "M", "laki-laki": "M"}
OLDEST = 120
PERSON_COLUMNS = ["person_name", "gender", "birth_date"]


def person_name(c: str = "name") -> Column:
    """Lower case, no outer spaces, single inner spaces; NULL for placeholder names."""
    name = F.regexp_replace(F.trim(F.lower(F.col(c))), " +", " ")
    return F.when(~name.isin(*ANONYMOUS_NAMES), name)


def person_gender(c: str = "gender") -> Column:
    typed = F.lower(F.trim(F.col(c)))
    found = F.lit(None).cast(T.StringType())
    for spelling, gender in GENDERS.items():
        found = F.when(typed == spelling, gender).otherwise(found)
    return found


def _birth_spans(visits: DataFrame) -> DataFrame:
    """The visits with the person's name and gender and the span of days in which that person was born."""
    age = patient_age("age")
    people = visits.withColumns({"person_name": person_name(), "gender": person_gender(),
                                 "_age": F.when(age.between(0, OLDEST), age)})
    return people.withColumns({"_after": F.add_months("date_in", -12 * (F.col("_age") + 1)),
                               "_latest": F.add_months("date_in", -12 * F.col("_age"))})


def link_patients(visits: DataFrame, among: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per visit with the person it belongs to; NULLs where that cannot be told.

    ``visits`` needs ``id``, ``name``, ``gender``, ``age`` and ``date_in``; columns in
    ``keep`` are carried along. People are told apart by all visits in ``among``, by
    default the same visits.
    """
    linkable = F.col("person_name").isNotNull() & F.col("gender").isNotNull() & F.col("_latest").isNotNull()
    born = birth_dates(_birth_spans(visits if among is None else among).filter(linkable))
    spans = _birth_spans(visits).select("id", "person_name", "gender", "_after", "_latest", *keep)
    # A visit without a person gets a key of its own, so that they do not all meet in one task.
    key = F.when(linkable, F.col("person_name")).otherwise(F.concat(F.lit("-"), F.col("id").cast("string")))
    joined = spans.withColumn("_key", key).withColumn("_gender", F.when(linkable, F.col("gender"))).join(
        born, (F.col("_key") == F.col("_born_name")) & (F.col("_gender") == F.col("_born_gender")), "left")
    after = F.col("_after")
    birth_date = F.try_element_at(F.filter("_births", lambda birth: birth > after), F.lit(1))
    return joined.select("id", F.when(linkable, F.col("person_name")).alias("person_name"),
                         F.col("_gender").alias("gender"), birth_date.alias("birth_date"), *keep)


def birth_dates(spans: DataFrame) -> DataFrame:
    """Per name and gender, the birth dates of its people, earliest first."""
    keys = [F.col("person_name").alias("_born_name"), F.col("gender").alias("_born_gender")]
    distinct = spans.groupBy(*keys, "_latest").agg(F.max("_after").alias("_after"))
    listed = distinct.groupBy("_born_name", "_born_gender").agg(
        F.array_sort(F.collect_list(F.struct("_latest", "_after"))).alias("_spans"))
    nobody = F.array().cast(T.ArrayType(T.DateType()))

    def next_person(births: Column, span: Column) -> Column:
        unexplained = (F.size(births) == 0) | (F.try_element_at(births, F.lit(-1)) <= span["_after"])
        return F.when(unexplained, F.concat(births, F.array(span["_latest"]))).otherwise(births)

    return listed.select("_born_name", "_born_gender",
                         F.aggregate("_spans", nobody, next_person).alias("_births"))
