"""Expected loss per grade against a brute-force restatement in Python decimals."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from creditlake.plans import jobs
from tests.conftest import data_dir

CENT = Decimal("0.01")


def _pct(num: Decimal, den: Decimal) -> Decimal | None:
    if den is None or den == 0 or num is None:
        return None
    return (Decimal(100) * num / den).quantize(CENT, ROUND_HALF_UP)


def brute_force(loans: list[dict], events: list[dict]) -> dict:
    grades: dict = defaultdict(lambda: {"n": 0, "amt": None, "st": 0, "ob": None, "net": None})
    for ln in loans:
        g = grades[ln["loan_grade"]]
        g["n"] += 1
        if ln["loan_amnt"] is not None:
            g["amt"] = (g["amt"] or Decimal(0)) + ln["loan_amnt"]
        g["st"] += ln["loan_status"] == 1
    by_loan = defaultdict(list)
    for ln in loans:
        by_loan[ln["loan_id"]].append(ln["loan_grade"])
    latest = {}
    for ev in events:
        key = [ev["recorded_at"], *((ev[c] is not None, ev[c] or 0) for c in ("outstanding_balance", "recovered_amount"))]
        if ev["loan_id"] not in latest or key > latest[ev["loan_id"]][0]:
            latest[ev["loan_id"]] = key, ev
    for _, ev in latest.values():  # a loan's latest record pairs with every loan row of its id
        if ev["outstanding_balance"] is None or ev["recovered_amount"] is None:
            continue
        for grade in by_loan.get(ev["loan_id"], []):
            g = grades[grade]
            g["ob"] = (g["ob"] or Decimal(0)) + ev["outstanding_balance"]
            g["net"] = (g["net"] or Decimal(0)) + ev["outstanding_balance"] - ev["recovered_amount"]
    out = {}
    for grade, g in grades.items():
        if g["n"] == 0:
            continue
        pd_pct = _pct(Decimal(g["st"]), Decimal(g["n"]))
        lgd_pct = _pct(g["net"], g["ob"])
        el = None
        if None not in (g["amt"], pd_pct, lgd_pct):
            el = (g["amt"] * g["st"] * g["net"] / g["n"] / g["ob"]).quantize(CENT, ROUND_HALF_UP)
        out[grade] = (g["n"], g["amt"], pd_pct, lgd_pct, el)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_loss_matches_brute_force(spark, scale):
    root = data_dir(scale)
    loans = [r.asDict() for r in spark.read.parquet(os.path.join(root, "loans.parquet"))
             .select("loan_id", "loan_grade", "loan_amnt", "loan_status").collect()]
    events = [r.asDict() for r in spark.read.parquet(os.path.join(root, "default_events.parquet"))
              .select("loan_id", "recorded_at", "outstanding_balance", "recovered_amount").collect()]
    got = {r["loan_grade"]: (r["loan_count"], r["exposure"], r["default_rate_pct"], r["loss_given_default_pct"],
                             r["expected_loss"])
           for r in jobs.expected_loss_by_grade(spark, root).collect()}
    assert got == brute_force(loans, events)
