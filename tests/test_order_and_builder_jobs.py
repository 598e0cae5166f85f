"""Jobs without reference SQL, checked against brute-force pandas restatements: whole-table
lag and moving average, per-customer loan sequence, status transitions, surrogate ids,
quantiles and approximate percent ranks, the seeded builders, publishing and layouts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlake.plans import jobs
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _table(spark, scale: str, name: str):
    return spark.read.parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def _num(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))


def _runs_of_unique_ids(ids: pd.Series, width: int) -> pd.Series:
    """True where a row's loan_id and the ``width`` ids before it (in id order) each
    occur once, so the rows of its window are fixed whatever order ties take."""
    single = ids.map(ids.value_counts()) == 1
    ok = single.copy()
    for k in range(1, width + 1):
        ok &= single.shift(k, fill_value=True)
    return ok


@pytest.mark.parametrize("scale", SCALES)
def test_previous_loan_amount(spark, scale):
    loans = _table(spark, scale, "loans").select("loan_id", "loan_amnt").toPandas()
    out = jobs.previous_loan_amount(spark, data_dir(scale)).toPandas()
    assert len(out) == len(loans)
    exp = loans.sort_values("loan_id", kind="stable").reset_index(drop=True)
    exp["previous_loan"] = exp["loan_amnt"].shift(1)
    got = out.sort_values("loan_id", kind="stable").reset_index(drop=True)
    # Same rows, and each previous value is one of the amounts, one row having none.
    assert sorted(_num(got["loan_amnt"]).fillna(-1)) == sorted(_num(exp["loan_amnt"]).fillna(-1))
    previous = Counter(_num(got["previous_loan"]).fillna(-1))
    amounts = _num(exp["loan_amnt"]).fillna(-1)
    last_group = exp.index[exp["loan_id"] == exp["loan_id"].max()]
    assert any(previous == Counter(amounts.drop(i)) + Counter([-1]) for i in last_group)
    fixed = _runs_of_unique_ids(exp["loan_id"], 1)
    e = exp[fixed].set_index("loan_id")["previous_loan"]
    g = got.set_index("loan_id").loc[e.index, "previous_loan"]
    assert (_num(g).fillna(-1).values == _num(e).fillna(-1).values).all()


@pytest.mark.parametrize("scale", SCALES)
def test_loan_amount_moving_average(spark, scale):
    loans = _table(spark, scale, "loans").select("loan_id", "loan_amnt").toPandas()
    out = jobs.loan_amount_moving_average(spark, data_dir(scale)).toPandas()
    assert len(out) == len(loans)
    exp = loans.sort_values("loan_id", kind="stable").reset_index(drop=True)
    amounts = _num(exp["loan_amnt"]).astype(float)
    exp["moving_avg"] = amounts.rolling(3, min_periods=1).mean()
    fixed = _runs_of_unique_ids(exp["loan_id"], 2)
    e = exp[fixed].set_index("loan_id")["moving_avg"]
    g = out.set_index("loan_id").loc[e.index, "moving_avg"].astype(float)
    assert np.allclose(g.fillna(-1).values, e.fillna(-1).values, rtol=0, atol=1e-9)
    assert fixed.sum() > len(exp) // 2


@pytest.mark.parametrize("scale", SCALES)
def test_borrower_loan_sequence(spark, scale):
    loans = _table(spark, scale, "loans").select("customer_id", "loan_id", "origination_date").toPandas()
    loans = loans[loans["customer_id"].notna()]
    out = jobs.borrower_loan_sequence(spark, data_dir(scale)).toPandas()
    assert len(out) == len(loans)
    out = out.sort_values(["customer_id", "loan_seq"]).reset_index(drop=True)
    # 1..n per customer, in (origination date with NULL last, loan id) order.
    n = out.groupby("customer_id")["loan_seq"].transform("size")
    assert (out.groupby("customer_id").cumcount() + 1 == out["loan_seq"]).all() and (out["loan_seq"] <= n).all()
    key = list(zip(out["origination_date"].isna(), out["origination_date"].fillna(pd.Timestamp.min.date()),
                   out["loan_id"]))
    same = out["customer_id"].eq(out["customer_id"].shift(1))
    assert all(not s or key[i - 1] <= key[i] for i, s in enumerate(same))
    prev = out.groupby("customer_id")["origination_date"].shift(1)
    assert (prev.fillna(pd.NaT).astype("object").where(prev.notna(), None).tolist()
            == out["previous_origination_date"].astype("object").where(out["previous_origination_date"].notna(),
                                                                        None).tolist())
    got_rows = sorted(zip(out["customer_id"], out["loan_id"]))
    assert got_rows == sorted(zip(loans["customer_id"], loans["loan_id"]))


@pytest.mark.parametrize("scale", SCALES)
def test_recovery_status_transitions(spark, scale):
    ev = _table(spark, scale, "default_events").toPandas().drop_duplicates()
    out = jobs.recovery_status_transitions(spark, data_dir(scale)).toPandas()
    per_loan = ev.groupby("loan_id").size()
    assert out["transitions"].sum() == (per_loan - 1).sum()
    tied = ev.duplicated(["loan_id", "recorded_at"], keep=False).any()
    if not tied:
        ev = ev.sort_values(["loan_id", "recorded_at"])
        ev["from_status"] = ev.groupby("loan_id")["recovery_status"].shift(1)
        moved = ev[ev["loan_id"].eq(ev["loan_id"].shift(1))].fillna({"from_status": "<null>",
                                                                       "recovery_status": "<null>"})
        exp = moved.groupby(["from_status", "recovery_status"]).agg(
            transitions=("loan_id", "size"), loans=("loan_id", "nunique")).reset_index()
        got = out.fillna({"from_status": "<null>", "to_status": "<null>"})
        e = {(r.from_status, r.recovery_status): (r.transitions, r.loans) for r in exp.itertuples()}
        g = {(r.from_status, r.to_status): (r.transitions, r.loans) for r in got.itertuples()}
        assert g == e


def test_shuffled_surrogate_keys(spark):
    root = data_dir("odd")
    a = jobs.shuffled_surrogate_keys(spark, root).toPandas()
    n = len(a)
    assert n == _table(spark, "odd", "loan_applications").count()
    assert sorted(a["surrogate_id"]) == list(range(1, n + 1))
    b = jobs.shuffled_surrogate_keys(spark, root).toPandas()
    assert sorted(zip(a["application_id"], a["surrogate_id"])) == sorted(zip(b["application_id"], b["surrogate_id"]))
    rho = a["application_id"].rank().corr(a["surrogate_id"].rank())
    assert abs(rho) <= 4 / math.sqrt(n)


@pytest.mark.parametrize("scale", SCALES)
def test_loan_amount_quantiles(spark, scale):
    amounts = np.sort(_num(_table(spark, scale, "loans").select("loan_amnt").toPandas()["loan_amnt"]).dropna()
                      .astype(float).values)
    m = len(amounts)
    out = jobs.loan_amount_quantiles(spark, data_dir(scale)).toPandas().sort_values("probability")
    assert len(out) == 9
    values = out["loan_amnt"].astype(float).tolist()
    assert values == sorted(values)
    for p, v in zip(out["probability"], values):
        lo = np.searchsorted(amounts, v, "left") + 1
        hi = np.searchsorted(amounts, v, "right")
        assert lo <= hi, "value not present in the data"
        target = p * m
        nearest = min(max(target, lo), hi)
        assert abs(nearest - target) <= 0.001 * m + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_loan_amount_percent_rank(spark, scale):
    root = data_dir(scale)
    exact = jobs.loan_amount_percent_rank(spark, root).toPandas()
    approx = jobs.approx_loan_amount_percent_rank(spark, root).toPandas()
    assert len(approx) == len(exact)
    amt_exact = exact.groupby(_num(exact["loan_amnt"]).fillna(np.inf))["pct"].first()
    amt_approx = approx.groupby(_num(approx["loan_amnt"]).fillna(np.inf))["approx_pct"].agg(["min", "max"])
    assert (amt_approx["min"] == amt_approx["max"]).all()
    joined = amt_approx.join(amt_exact)
    assert (abs(joined["min"] - joined["pct"]) <= 0.01).all()
    assert approx["approx_pct"].between(0, 1).all()
    assert joined["min"].is_monotonic_increasing


@pytest.mark.parametrize("scale", SCALES)
def test_builders_are_repeatable_and_follow_their_rules(spark, scale):
    root = data_dir(scale)
    staged = _table(spark, scale, "loan_applications").count()
    for build in (jobs.build_customers, jobs.build_loans):
        first, second = build(spark, root), build(spark, root)
        assert first.count() == staged
        assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    customers = jobs.build_customers(spark, root)
    loans = jobs.build_loans(spark, root)
    assert sorted(r[0] for r in customers.select("customer_id").collect()) == list(range(1, staged + 1))
    assert sorted(r[0] for r in loans.select("loan_id").collect()) == list(range(1, staged + 1))
    assert loans.where(F.col("loan_id") != F.col("customer_id")).count() == 0
    defaults = jobs.build_defaults(spark, root)
    stored = _table(spark, scale, "loans")
    assert defaults.count() == stored.where("loan_status = 1").count()
    assert defaults.where("outstanding_balance < 0 OR recovered_amount < 0").count() == 0
    assert (defaults.where("recovery_status NOT IN ('IN_COLLECTION', 'PARTIALLY_RECOVERED', 'CHARGED_OFF')")
            .count() == 0)


def test_publish_and_layout_read_back_unchanged(spark):
    root = data_dir("odd")
    comments = jobs.publish_credit_tables(spark, root)
    assert comments.where("table_name = 'loans' AND column_name = 'loan_status'").count() == 1
    for table, source in (("customers", "borrowers"), ("loans", "loans"), ("defaults", "default_events")):
        published = spark.table(f"{jobs.PUBLISH_DATABASE}.{table}")
        given = _table(spark, "odd", source)
        assert published.exceptAll(given).count() == 0 and given.exceptAll(published).count() == 0
    laid_out = jobs.clustered_layout_write(spark, root)
    given = _table(spark, "odd", "loans")
    assert laid_out.columns == given.columns
    assert laid_out.exceptAll(given).count() == 0 and given.exceptAll(laid_out).count() == 0
