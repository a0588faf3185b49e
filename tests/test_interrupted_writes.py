"""Runs that stop while they write leave the former tables; replays give all rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carepulse import settings
from carepulse.plans import index
from carepulse.sources import catalog, tables


class Stopped(Exception):
    pass


def test_a_replacement_that_stops_leaves_the_old_rows(spark, monkeypatch):
    old = catalog.write_table(spark.range(3), "switched")

    def stop(*_args):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "log_folders", stop)
        with pytest.raises(Stopped):
            catalog.write_table(spark.range(9), "switched")
    assert catalog.read_table(spark, "switched").count() == 3
    spark.sql(f"DROP TABLE {settings.qualified(spark, 'switched')}")
    assert catalog.read_table(spark, "switched").count() == 3
    catalog.write_table(spark.range(9).selectExpr("id", "id * 2 AS twice"), "switched")
    assert catalog.read_table(spark, "switched").columns == ["id", "twice"]
    assert old.count() == 3


def test_jobs_that_write_at_the_same_time_do_not_disturb_each_other(spark):
    def write(job):
        for size in range(1, 6):
            catalog.log_folders(spark, {f"together_{job}": f"folder_{size}"})

    with ThreadPoolExecutor(8) as jobs:
        list(jobs.map(write, range(8)))
    for job in range(8):
        assert catalog.newest_folders(spark, f"together_{job}") == {f"together_{job}": "folder_5"}
