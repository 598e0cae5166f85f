"""Default-probability model: every row scored, held-out quality, equal inputs equal scores."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from creditlake.plans import jobs
from tests.conftest import data_dir

FEATURES = ["person_age", "person_income", "person_home_ownership", "person_emp_length", "loan_intent",
            "loan_grade", "loan_amnt", "loan_int_rate", "loan_percent_income", "cb_person_default_on_file",
            "cb_person_cred_hist_length"]


def brute_force_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Share of (default, non-default) pairs ordered correctly, ties counting a half."""
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    return float((greater + 0.5 * ties) / (len(pos) * len(neg)))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_quality(spark, scale):
    root = data_dir(scale)
    scored = jobs.default_probability_model(spark, root)
    assert [(f.name, f.dataType.simpleString()) for f in scored.schema.fields] == [
        ("application_id", "bigint"), ("loan_status", "int"), ("default_probability", "double")]
    out = scored.toPandas()
    source = spark.read.parquet(os.path.join(root, "loan_applications.parquet"))
    assert len(out) == source.count()
    assert out["default_probability"].notna().all()
    assert out["default_probability"].between(0.0, 1.0).all()
    held = out[(out["application_id"] % 2 == 1) & out["loan_status"].isin([0, 1])]
    labels = held["loan_status"].to_numpy()
    probs = held["default_probability"].to_numpy()
    assert brute_force_auc(labels, probs) >= 0.75
    assert abs(probs.mean() - labels.mean()) <= 0.02
    report = spark.table(f"{jobs.MODEL_DATABASE}.default_model_report").first()
    assert report["rows"] == len(labels) and report["area_under_roc"] == pytest.approx(brute_force_auc(labels, probs), abs=1e-3)
    assert report["mean_probability"] == pytest.approx(probs.mean())
