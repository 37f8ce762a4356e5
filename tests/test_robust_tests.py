"""Rank sums, resampled intervals and p-values for repeated looks on hand-worked rows and against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.plans.robust_tests import RANK_SUM_TEST_SQL, always_valid_test, bootstrap_intervals, rank_sum_test

from tests.conftest import assert_same_rows, duck

REGISTRY = "experiment string, metric_type string, alpha double"
OBSERVED = "unit_id long, experiment string, variant string, value double, observed_at timestamp_ntz"
LOOKS = "experiment string, observation int, control_successes long, n_control long, treatment_successes long, n_treatment long"


def observed(spark, arms):
    """Rows from ``{(experiment, variant): [(unit, value), ...]}``."""
    return spark.createDataFrame([(u, e, a, v, dt.datetime(2024, 6, 1)) for (e, a), rows in arms.items() for u, v in rows], OBSERVED)


def numbered(*values):
    return list(enumerate(values))


def test_rank_sums_of_known_samples(spark):
    registry = spark.createDataFrame([("e", "continuous", None), ("same", "continuous", 0.05), ("none", "continuous", 0.05), ("p", "proportion", 0.05)], REGISTRY)
    rows = observed(spark, {("e", "control"): numbered(1.0, 2.0, 3.0, None, float("nan")), ("e", "treatment"): numbered(4.0, 5.0, 6.0),
                            ("same", "control"): numbered(7.0, 7.0), ("same", "treatment"): numbered(7.0), ("none", "control"): numbered(1.0)})
    found = {r.experiment: tuple(r)[1:] for r in rank_sum_test(registry, rows).collect()}
    assert found["e"][:4] == (3, 3, 1.0, 1.964) and found["e"][4] == pytest.approx(0.0495, abs=1e-4) and found["e"][5] == "DEPLOY"
    assert found["same"] == (2, 1, 0.5, None, None, "HOLD") and found["none"] == (1, 0, None, None, None, "HOLD") and len(found) == 3


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rank_sums_match_reference_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    out = jobs.rank_sum_test(spark, tables)
    rel = duck(tables).sql(RANK_SUM_TEST_SQL)
    assert out.columns[:5] == rel.columns
    assert_same_rows(out.select(*rel.columns).collect(), rel.fetchall())


def test_intervals_match_resampling_unit_by_unit(spark):
    draws = np.random.default_rng(4)
    arms = {"control": draws.lognormal(3, 1, 900), "treatment": draws.lognormal(3.1, 1, 700)}
    # Every third unit has a second row.
    rows = {("e", a): [(i, float(v)) for i, v in enumerate(x)] + [(i, float(v) / 2) for i, v in enumerate(x) if i % 3 == 0] for a, x in arms.items()}
    registry = spark.createDataFrame([("e", "continuous", 0.05), ("none", "proportion", 0.05)], REGISTRY)
    frame = observed(spark, rows)
    found = {r.experiment: r for r in bootstrap_intervals(registry, frame.repartition(3)).collect()}
    again = {r.experiment: r for r in bootstrap_intervals(registry, frame.orderBy("value").coalesce(1)).collect()}
    totals = {a: np.stack([np.where(np.arange(len(x)) % 3 == 0, 1.5 * x, x), np.where(np.arange(len(x)) % 3 == 0, 2.0, 1.0)]) for a, x in arms.items()}

    def metric(arm, taken):
        return totals[arm][0][taken].sum() / totals[arm][1][taken].sum()
    lifts = [100 * (metric("treatment", draws.integers(700, size=700)) / metric("control", draws.integers(900, size=900)) - 1) for _ in range(4000)]
    low, high = np.percentile(lifts, [2.5, 97.5])
    e = found["e"]
    assert e.relative_lift_pct == pytest.approx(100 * (metric("treatment", slice(None)) / metric("control", slice(None)) - 1))
    assert abs(e.ci_low - low) < 0.15 * (high - low) and abs(e.ci_high - high) < 0.15 * (high - low)
    assert (again["e"].ci_low, again["e"].ci_high) == (e.ci_low, e.ci_high)
    assert tuple(found["none"]) == ("none", None, None, None)


def test_intervals_of_rates(spark):
    rows = {("e", "control"): [(i, float(i % 10 == 0)) for i in range(3000)], ("e", "treatment"): [(i, float(i % 8 == 0)) for i in range(3000)]}
    found = bootstrap_intervals(spark.createDataFrame([("e", "proportion", None)], REGISTRY), observed(spark, rows)).first()
    assert found.relative_lift_pct == pytest.approx(25) and 3 < found.ci_low < 12 and 38 < found.ci_high < 52


def test_a_decision_once_made_stays(spark):
    rows = [("e", 1, 300, 10_000, 310, 10_000), ("e", 2, 300, 10_000, 400, 10_000), ("e", 3, 900, 30_000, 880, 30_000), ("f", 1, 1, 10, None, 10), ("f", 2, 0, 0, 3, 9)]
    found = {(r.experiment, r.observation): (r.absolute_lift, r.always_valid_p, r.recommendation) for r in always_valid_test(spark.createDataFrame(rows + rows[:2], LOOKS)).collect()}
    assert found["e", 1][2] == "HOLD" and found["e", 2] == (0.01, 0.003874, "DEPLOY") and found["e", 3] == (-0.00067, 0.003874, "DEPLOY")
    assert found["f", 1] == (None, 1.0, "HOLD") and found["f", 2] == (None, 1.0, "HOLD") and len(found) == 5
