"""Jobs carry on from what an earlier process left in the output folder."""

import os
import shutil
import subprocess
import sys

import numpy as np

from carepulse.operators.regression import variance_inflation
from conftest import ROOT

JOB = """
import sys
from pyspark.sql import SparkSession
from carepulse.plans import refresh
from carepulse.streaming import batches
scratch, tables, stop = sys.argv[1], sys.argv[2], int(sys.argv[3]) or None
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .config("spark.sql.warehouse.dir", f"{scratch}/warehouse").getOrCreate())
sizes = [refresh.normalize_visits(spark, tables).count(),
         refresh.resume_refresh(spark, tables, stop_after_jobs=stop).count(),
         batches.upsert_visit_versions(spark, tables, stop_after=stop).count()]
print("sizes", *sizes)
"""


def _run(scratch, tables, stop=0):
    command = [sys.executable, "-c", JOB, str(scratch), str(tables), str(stop)]
    done = subprocess.run(command, cwd=ROOT, env=os.environ, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return [int(n) for n in done.stdout.split("sizes")[1].split()]


def test_vif_of_columns_of_very_different_size():
    draw = np.random.default_rng(1)
    review = draw.normal(3, 1, 500)
    money = np.stack([draw.normal(5e9, 1e9, 500), draw.normal(2e9, 1e9, 500)], axis=1)
    columns = np.column_stack([review, money, money.sum(axis=1) * 0.3 + draw.normal(0, 1e8, 500)])
    found = variance_inflation(columns.T @ columns)
    scaled = columns / np.linalg.norm(columns, axis=0)
    for k in range(4):
        others = np.delete(scaled, k, axis=1)
        rest = scaled[:, k] - others @ np.linalg.lstsq(others, scaled[:, k], rcond=None)[0]
        assert abs(found[k] * (rest @ rest) - 1) < 1e-6
