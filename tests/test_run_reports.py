import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from vitalspark.plans import run_reports


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_run_history_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    history = run_reports.run_history(spark, folder).select(
        "run_id", "started_at", "run_name", "model_family", "tuned", "balanced_accuracy", "recall",
        F.size("params").cast("long").alias("n_params"))
    assert_matches_sql(history, folder, run_reports.RUN_HISTORY_SQL, key=["run_id"])
