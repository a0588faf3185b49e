"""Report operators on rows built here, against plain-Python versions and their laws."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepulse.operators import forecasts, people, ratings, restatement, stays

DAY = dt.date(2024, 1, 1)


def _years_before(day, years):
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def _fewest_people(visits):
    """Visit id to birth date, for visits (id, day, age) of one name."""
    out, rest = {}, list(visits)
    while rest:
        birth = min(_years_before(day, age) for _, day, age in rest)
        for visit_id, day, age in rest:
            if _years_before(day, age + 1) < birth <= _years_before(day, age):
                out[visit_id] = birth
        rest = [v for v in rest if v[0] not in out]
    return out


def test_people_match_a_plain_search(spark):
    # Invented patients: few names, many ages, leap days included.
    rng = random.Random(5)
    names = ["Siti Aminah", "  siti   AMINAH ", "José", "Jose"]
    rows, by_name = [], {}
    for i in range(600):
        day = dt.date(2020, 2, 29) if i % 50 == 0 else DAY + dt.timedelta(rng.randrange(-1500, 300))
        name, gender, age = rng.choice(names), rng.choice(["F", " perempuan", "M"]), rng.randrange(0, 9)
        rows.append((i, name, gender, str(age), day))
        key = (" ".join(name.lower().split()), "M" if gender == "M" else "F")
        by_name.setdefault(key, []).append((i, day, age))
    nobody = [(1000, "Pasien Umum", "F", "30", DAY), (1001, None, "F", "30", DAY), (1002, "-", "M", "3", DAY),
              (1003, "Budi", "X", "3", DAY), (1004, "Budi", "M", "121", DAY), (1005, "Budi", "M", "45 thn", DAY),
              (1006, "Budi", "M", "4", None), (1007, " ", "M", "4", DAY)]
    df = spark.createDataFrame(rows + nobody, "id long, name string, gender string, age string, date_in date")
    got = {r.id: r for r in people.link_patients(df).collect()}
    assert len(got) == len(rows) + len(nobody)
    for (name, gender), visits in by_name.items():
        for visit_id, birth in _fewest_people(visits).items():
            assert (got[visit_id].person_name, got[visit_id].gender, got[visit_id].birth_date) == (name, gender, birth)
    for visit_id, *_ in nobody:
        assert tuple(got[visit_id])[1:] == (None, None, None)
    some = people.link_patients(df.filter("id % 7 = 0"), among=df, keep=("date_in",)).collect()
    days = {r[0]: r[4] for r in rows + nobody}
    assert {tuple(r) for r in some} == {(*got[i], days[i]) for i in got if i % 7 == 0}


def _stays(spark, rows):
    return spark.createDataFrame(rows, "id_trx long, hospital_care string, branch_name string, room_type string, "
                                       "date_in date, date_out date, person_name string, gender string, birth_date date")


def _random_stays(n):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        first = DAY + dt.timedelta(rng.randrange(0, 90))
        last = rng.choice([None, first - dt.timedelta(2)] + [first + dt.timedelta(rng.randrange(0, 12))] * 8)
        rows.append((i, rng.choice(["Rawat Inap"] * 4 + ["Rawat Jalan", None]), rng.choice(["B", "M", None]),
                     rng.choice(["VIP", None]), first, last, f"p{rng.randrange(12)}", "F", rng.choice([DAY, None])))
    return rows


def test_bed_occupancy_counts_every_day(spark):
    rows = _random_stays(300)
    want = {}
    for _, care, branch, room, first, last, *_ in rows:
        if care == "Rawat Inap" and branch and last and last >= first:
            for offset in range((last - first).days + 1):
                day = first + dt.timedelta(offset)
                tally = want.setdefault((branch, room, day), [0, 0, 0])
                tally[0] += 1
                tally[1] += day == first
                tally[2] += day == last
    got = {(r.branch_name, r.room_type, r.day): [r.patients, r.admissions, r.discharges]
           for r in stays.bed_occupancy(_stays(spark, rows)).collect()}
    assert got == want


def test_readmissions_match_a_plain_search(spark):
    rows = _random_stays(300)
    inpatient = [r for r in rows if r[1] == "Rawat Inap" and r[8]]
    discharges, back = Counter(), Counter()
    for visit in inpatient:
        if visit[2] and visit[5] and visit[5] >= visit[4]:
            month = (visit[2], visit[5].month, visit[5].year)
            discharges[month] += 1
            back[month] += any(o[6] == visit[6] and 1 <= (o[4] - visit[5]).days <= 30 for o in inpatient)
    got = {(r.branch_name, r.month, r.year): (r.discharges, r.readmitted, r.readmitted_pct)
           for r in stays.readmissions(_stays(spark, rows)).collect()}
    assert got == {m: (n, back[m], pytest.approx(100 * back[m] / n)) for m, n in discharges.items()}


def test_restatement_tells_the_close_from_now(spark):
    january, february = dt.date(2024, 1, 20), dt.date(2024, 2, 3)
    versions = [
        (1, dt.datetime(2024, 1, 21), "B", january, 100, 10),
        (1, dt.datetime(2024, 1, 21), "B", january, 100, 10),  # sent twice
        (1, dt.datetime(2024, 2, 1), "B", january, 150, 60),   # corrected as the month had closed
        (2, dt.datetime(2024, 1, 25), "B", january, 40, None),
        (2, dt.datetime(2024, 1, 30), "B", february, 40, None),  # moved to the next month before the close
        (3, dt.datetime(2024, 3, 9), "M", january, None, None),  # late
        (4, dt.datetime(2024, 1, 9), None, january, 5, 5),
    ]
    df = spark.createDataFrame(versions, "id_trx long, recorded_at timestamp, branch_name string, date_out date, "
                                         "revenue int, profit int")
    money = {c: F.col(c).cast("decimal(19,2)") for c in ("revenue", "profit")}
    got = {(r.branch_name, r.month): tuple(map(int, r[3:])) for r in
           restatement.kpi_restatement(df.withColumns(money)).collect()}
    assert got == {("B", 1): (1, 1, 100, 150, 10, 60), ("B", 2): (1, 1, 40, 40, 0, 0), ("M", 1): (0, 1, 0, 0, 0, 0)}


def test_forecasts_never_do_worse_than_the_last_value(spark):
    rng = random.Random(2)
    rows = [("steady", m % 12 + 1, 2020 + m // 12, 0.5 + rng.uniform(-0.2, 0.2)) for m in range(48)]
    rows += [("rising", m % 12 + 1, 2020 + m // 12, m / 48) for m in range(48) if m != 40]
    rows += [("new", 12, 2023, 0.3), ("unscored", 12, 2023, None), ("closed", 1, 2020, 0.9)]
    df = spark.createDataFrame(rows, "branch_name string, month int, year int, score double")
    got = {r.branch_name: r for r in forecasts.forecast_index(df).collect()}
    assert set(got) == {"steady", "rising", "new", "closed"}
    assert all((r.month, r.year) == (1, 2024) and 0 <= r.prediction <= 1 for r in got.values())
    assert got["steady"].backtest_mae < 0.8 * got["steady"].naive_mae
    assert got["rising"].backtest_mae == got["rising"].naive_mae == pytest.approx((11 - 1 + 2) / 11 / 48)
    assert got["rising"].prediction == 47 / 48
    assert got["new"].backtest_mae is None and got["new"].prediction == 0.3
    assert got["closed"].naive_mae is None


def test_standing_against_peers(spark):
    rows = [("B", 1, 2024, 0.6), ("M", 1, 2024, 0.2), ("S", 1, 2024, None), ("B", 2, 2024, 0.7), ("S", 3, 2024, None)]
    df = spark.createDataFrame(rows, "branch_name string, month int, year int, score double")
    got = {(r.branch_name, r.month): (r.difference, r.standing) for r in ratings.branches_vs_average(df).collect()}
    assert got == {("B", 1): (pytest.approx(0.2), "above"), ("M", 1): (pytest.approx(-0.2), "below"),
                   ("S", 1): (None, None), ("B", 2): (0.0, "average"), ("S", 3): (None, None)}


def test_scorecard_names_the_weakest_indicator(spark):
    rows = [("B", 8.0, 7.0, 7.0), ("B", 8.0, 7.0, None), ("M", 1.0, None, 1.0), ("S", None, None, None)]
    df = spark.createDataFrame(rows, "branch_name string, patients_rating double, profit_rating double, "
                                     "review_rating double")
    got = {r.branch_name: tuple(r[4:]) for r in ratings.branch_scorecard(df).collect()}
    assert got == {"B": (pytest.approx(22 / 3), True, "average", "profit"), "M": (None, None, None, "patients"),
                   "S": (None, None, None, None)}


def test_drug_demand_counts_empty_months_and_covers_past_errors(spark):
    rng = random.Random(8)
    rows, demand = [], Counter()
    for i in range(900):
        day = DAY + dt.timedelta(rng.randrange(0, 600))
        branch, brand, qty = rng.choice(["A", "B"]), rng.choice(["x", "y", "rare"]), rng.choice([None, -1, 1, 5, 20])
        if brand == "rare" and rng.random() < 0.95:
            continue
        swapped = i % 50 == 0
        rows.append((branch, brand, day, day - dt.timedelta(3) if swapped else rng.choice([day, None]), qty))
        if not swapped:
            demand[branch, brand, day.year * 12 + day.month - 1] += max(qty or 0, 0)
    rows += [(None, "x", DAY, DAY, 5), ("A", None, DAY, DAY, 5), ("A", "x", None, DAY, 5)]
    visits = spark.createDataFrame(
        rows, "branch_name string, drug_brand string, date_in date, date_out date, drug_qty int")
    first, last = min(k[2] for k in demand), max(k[2] for k in demand)
    found = forecasts.forecast_demand(visits).collect()
    assert {(r.branch_name, r.drug_brand) for r in found} == {k[:2] for k in demand}
    for r in found:
        values = [demand[r.branch_name, r.drug_brand, m] for m in range(first, last + 1)]
        tested = range(max(1, len(values) - 12), len(values))
        naive = sum(abs(values[k] - values[k - 1]) for k in tested) / len(tested)
        assert (r.year * 12 + r.month - 1) == last + 1
        assert r.naive_mae == pytest.approx(naive)
        assert r.backtest_mae <= naive + 1e-9 and 0 <= r.prediction <= max(values)
        assert r.stock_level >= r.prediction
    assert forecasts.forecast_demand(visits.limit(0)).isEmpty()
