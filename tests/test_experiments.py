"""Known values of the tests, intervals, sample sizes and sequential looks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.stats import normal_quantile, normal_two_sided_p, t_quantile, t_two_sided_p
from ledgerlens.plans import experiments as exp
from ledgerlens import schemas


def registry(spark, rows):
    return spark.createDataFrame(
        [(name, mtype, alpha, "team", dt.datetime(2024, 5, 30), "made-up hypothesis for the test")
         for name, mtype, alpha in rows], schemas.EXPERIMENTS)


def observations(spark, arms):
    """arms: {experiment: {variant: list of values}}"""
    rows, uid = [], 0
    for e, variants in arms.items():
        for v, values in variants.items():
            for x in values:
                uid += 1
                rows.append((uid, e, v, x, dt.datetime(2024, 6, 1) + dt.timedelta(minutes=uid)))
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def bernoulli(successes, n):
    return [1.0] * successes + [0.0] * (n - successes)


CASES = [
    ("lift", (180, 6000), (240, 6000), 2.9803, 0.002879, 0.00343, 0.01657, "DEPLOY"),
    ("drop", (240, 6000), (180, 6000), -2.9803, 0.002879, -0.01657, -0.00343, "REJECT"),
    ("tiny", (15, 500), (16, 500), 0.1825, 0.855225, -0.01948, 0.02348, "HOLD"),
    ("flat", (0, 100), (0, 100), 0.0, 1.0, 0.0, 0.0, "HOLD"),
]


def test_proportion_known_values(spark):
    reg = registry(spark, [(c[0], "proportion", 0.05) for c in CASES])
    obs = observations(spark, {c[0]: {"control": bernoulli(*c[1]), "treatment": bernoulli(*c[2])} for c in CASES})
    got = {r.experiment: r for r in exp.proportion_test(reg, obs).collect()}
    for name, _c, _t, z, p, lo, hi, rec in CASES:
        r = got[name]
        assert (r.statistic, r.p_value, r.ci_low, r.ci_high, r.recommendation) == (z, p, lo, hi, rec), name


def test_welch_known_values(spark):
    reg = registry(spark, [("cont", "continuous", None)])
    obs = observations(spark, {"cont": {"control": [1.0, 2.0, 3.0, 4.0, 5.0],
                                         "treatment": [2.0, 4.0, 6.0, 8.0, 10.0, float("nan"), None]}})
    r = exp.welch_test(reg, obs).first()
    assert (r.n_control, r.n_treatment, r.alpha) == (5, 5, 0.05)
    assert (r.statistic, r.p_value, r.ci_low, r.ci_high, r.recommendation) == (1.8974, 0.107531, -0.6461, 6.6461, "HOLD")


def test_empty_arm_and_unknown_types_do_not_fail(spark):
    reg = registry(spark, [("solo", "proportion", 0.05), ("cont1", "continuous", 0.05), ("typo", "Proportion", 0.05),
                           ("none", None, 0.05)])
    obs = observations(spark, {"solo": {"control": bernoulli(3, 10)}, "cont1": {"control": [1.0], "treatment": [2.0]},
                               "typo": {"control": [1.0], "treatment": [0.0]}})
    got = {r.experiment: r for r in exp.ab_test(reg, obs).collect()}
    assert set(got) == {"solo", "cont1"}
    for name in got:
        assert got[name].statistic is None and got[name].recommendation == "HOLD" and not got[name].significant


def test_swapping_arms_negates_the_statistic(spark):
    reg = registry(spark, [("a", "continuous", 0.05), ("b", "continuous", 0.05)])
    x, y = [3.0, 5.0, 4.0, 9.0, 1.0, 7.0], [8.0, 6.0, 7.5, 9.5, 10.0]
    obs = observations(spark, {"a": {"control": x, "treatment": y}, "b": {"control": y, "treatment": x}})
    got = {r.experiment: r for r in exp.welch_test(reg, obs).collect()}
    assert got["a"].statistic == -got["b"].statistic and got["a"].p_value == got["b"].p_value


def test_power_analysis_sizes(spark):
    reg = registry(spark, [("base", "proportion", 0.05)])
    obs = observations(spark, {"base": {"control": bernoulli(3, 100)}})
    grid = spark.createDataFrame([(0.01, 0.8, 0.05, True), (0.01, 0.8, 0.05, False), (0.0, 0.8, 0.05, True)],
                                 schemas.DESIGN_GRID)
    got = {(r.mde_absolute, r.two_tailed): r for r in exp.power_analysis(reg, obs, grid).collect()}
    assert got[(0.01, True)].n_per_variant == 5301 and got[(0.01, True)].n_total == 10602
    assert got[(0.01, False)].n_per_variant == 4176
    assert got[(0.0, True)].n_per_variant is None
    assert got[(0.01, True)].expected_treatment_rate == 0.04


def test_sequential_looks_divide_alpha(spark):
    rows = [("seq", 1, 30, 1000, 40, 1000), ("seq", 2, 90, 3000, 120, 3000), ("seq", 3, 180, 6000, 240, 6000),
            ("seq", 3, 180, 6000, 240, 6000)]
    looks = spark.createDataFrame(rows, schemas.LOOKS)
    got = {r.observation: r for r in exp.sequential_test(looks).collect()}
    assert [got[i].p_value for i in (1, 2, 3)] == [0.223714, 0.035083, 0.002879]
    assert [got[i].recommendation for i in (1, 2, 3)] == ["HOLD", "HOLD", "DEPLOY"]
    assert got[1].alpha_corrected == 0.016667
    final = exp.experiment_decision(looks).first()
    assert (final.observation, final.p_value, final.recommendation) == (3, 0.002879, "DEPLOY")


def test_distribution_functions_against_closed_forms(spark):
    df = spark.createDataFrame([(1.96, 10.0)], "z double, v double")
    r = df.select(normal_two_sided_p(F.col("z")).alias("p"), normal_quantile(F.lit(0.975)).alias("q"),
                  t_two_sided_p(F.lit(2.228138851986), F.col("v")).alias("tp"),
                  t_quantile(F.lit(0.975), F.col("v")).alias("tq")).first()
    assert r.p == pytest.approx(math.erfc(1.96 / math.sqrt(2)), abs=1e-15)
    assert r.q == pytest.approx(1.959963984540054, abs=1e-12)
    assert r.tp == pytest.approx(0.05, abs=1e-9)
    assert r.tq == pytest.approx(2.228138851986, abs=1e-9)


def test_weekly_looks_are_cumulative(spark):
    reg = registry(spark, [("w", "proportion", 0.05)])
    start = dt.datetime(2024, 6, 1)
    rows = [(i, "w", "control" if i % 2 else "treatment", float(i % 3 == 0), start + dt.timedelta(days=i))
            for i in range(30)]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    looks = sorted(exp.weekly_looks(reg, obs, start, 5).collect(), key=lambda r: r.observation)
    assert [r.n_control + r.n_treatment for r in looks] == [7, 14, 21, 28, 30]
    assert all(a.control_successes <= b.control_successes for a, b in zip(looks, looks[1:]))
