"""Merges write only what is new; updated KPIs equal those computed anew. All rows are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from carepulse.operators import billing, kpis
from carepulse.operators.versions import current_versions, set_aside_versions, split_repeated, with_copies
from carepulse.sources import tables

VISIT = ("id_trx long, recorded_at long, branch_name string, date_out date, patient_name string, gender string, "
         "age int, review_name string, cogs decimal(19,2), revenue decimal(19,2), profit decimal(19,2)")


def _visit(invoice, version, month, name, gender="F", age=30):
    return (invoice, version, "RSKB", datetime.date(2024, month, 1), name, gender, age, "Puas", None, None, None)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_copies_of_a_frequent_invoice_are_folded(spark):
    feed = spark.createDataFrame([(1, "a", 1)] * 5 + [(1, "b", 2)] * 4 + [(2, "c", 1)],
                                 "id long, v string, recorded_at long")
    folded = with_copies(feed, frequent_rows=3)
    assert sorted((r.v, r.copies) for r in folded.collect()) == [("a", 1), ("a", 4), ("b", 1), ("b", 3), ("c", 1)]
    assert sorted(r.v for r in current_versions(feed).collect()) == ["b", "c"]
    assert sorted((r.v, r.copies) for r in set_aside_versions(feed).collect()) == [("a", 5), ("b", 3)]


def test_patients_added_after_billing_are_those_of_the_patient_table(spark, small_dir):
    visits = current_versions(tables.read_feed(spark, small_dir)).limit(60).localCheckpoint()
    by_id = F.col("id") % 7 == 0
    visits = visits.withColumns({"name": F.when(by_id, F.lit("4")).otherwise(F.col("name")),
                                 "gender": F.when(~by_id, F.col("gender"))})
    dims = tables.read_lookups(spark, small_dir)
    got = billing.with_patients(billing.bill_as_recorded(visits, dims))
    assert _rows(got) == _rows(billing.bill_current_visits(visits, dims))


def test_patients_are_counted_without_moving_visits_to_their_records(spark):
    """Only the visits whose names or genders hold an underscore are joined."""
    people = [("Ani", "F", 30), ("Ani", "F", 20), ("Ani", "M", 30), ("A_B", "C", 30), ("A", "B_C", 30),
              ("A", "B_C", 20), (None, "F", 1), ("Budi", None, 2)]
    visits = spark.createDataFrame([_visit(i, 1, 1 + i % 2, *p) for i, p in enumerate(people * 2)], VISIT)
    plain = visits.filter("concat(patient_name, gender) NOT LIKE '%\\_%'")
    for rows in (visits, plain):
        counted = kpis.monthly_kpis(billing.with_countable_patients(rows))
        assert _rows(counted) == _rows(kpis.monthly_kpis(billing.with_patients(rows)))
    counted = billing.with_countable_patients(plain)
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_repeated_invoices_are_moved(spark):
    once = spark.range(1000).select("id", F.lit("a").alias("v"), F.lit(1).alias("recorded_at"))
    feed = once.unionByName(spark.createDataFrame([(7, "b", 2), (8, "a", 1), (None, "c", 1), (None, "d", 2)],
                                                      "id long, v string, recorded_at int"))
    single, repeated = split_repeated(feed)
    assert sorted(r.id or -1 for r in repeated.collect()) == [-1, -1, 7, 7, 8, 8]
    assert single.count() == 998
    colliding = split_repeated(feed, hash_values=1)
    assert (colliding[0].count(), colliding[1].count()) == (0, 1004)
    assert {r.id: r.v for r in current_versions(feed).collect()} == {i: "a" for i in range(1000)} | {7: "b", None: "d"}


def test_few_visits_are_billed_like_all_visits(spark, small_dir):
    visits = current_versions(tables.read_feed(spark, small_dir)).limit(200).localCheckpoint()
    by_id = visits.withColumns({"name": F.when(F.col("id") % 7 == 0, F.lit("4")).otherwise(F.col("name")),
                                "gender": F.when(F.col("id") % 7 != 0, F.col("gender"))}).localCheckpoint()
    dims = tables.read_lookups(spark, small_dir)
    for rows in (visits, by_id):
        few = rows.orderBy("id").limit(9).localCheckpoint()
        billed = billing.bill_current_visits(rows, dims).orderBy("id_trx").limit(9)
        got = billing.bill_few_visits(few, rows, dims)
        assert _rows(got) == _rows(billed)
        assert got.columns == billed.columns
