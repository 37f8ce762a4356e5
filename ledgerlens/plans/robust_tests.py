"""Experiment read-outs that hold where the standard tests don't: skewed metrics, unknown distributions, repeated looks.

Each ``*_SQL`` constant states the same answer in DuckDB's dialect over the
experiment tables, for testing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import ratio_or_null, round_half_even
from ledgerlens.functions.stats import normal_two_sided_p
from ledgerlens.operators.ordering import ranked_values
from ledgerlens.plans.experiments import CONTINUOUS, CONTROL, DEFAULT_ALPHA, PROPORTION, TREATMENT

#: Smallest rate difference that a sequential test is planned to find.
PLANNED_EFFECT = 0.01


def rank_sum_test(experiments: DataFrame, observations: DataFrame) -> DataFrame:
    """Two-sided rank-sum test per continuous experiment, corrected for ties, with its decision.

    ``superiority`` is the chance that a treatment value exceeds a control
    value, ties counting half. Values are counted first and ranked once each,
    so neither a large experiment nor a frequent value is sorted in one task.
    """
    registry = experiments.where(F.col("metric_type") == CONTINUOUS).select("experiment", F.coalesce("alpha", F.lit(DEFAULT_ALPHA)).alias("alpha"))
    rows = (observations.where(F.col("variant").isin(CONTROL, TREATMENT) & F.col("value").isNotNull() & ~F.isnan("value"))
            .join(registry.select("experiment"), "experiment", "left_semi"))
    values = ranked_values(rows, "value", ["experiment"], F.count_if(F.col("variant") == TREATMENT).alias("treated"))
    times, treated = F.col("_times").cast("double"), F.col("treated").cast("double")
    # Mean rank of a value's rows; sums of ranks give the number of larger pairs.
    rank = F.col("_before") + (times + 1) / 2
    sums = values.groupBy("experiment").agg(
        F.sum("_times").alias("n"), F.sum("treated").alias("nt"), F.sum(rank * treated).alias("ranks"), F.sum(times * times * times - times).alias("ties"))
    n, nt = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("n", "nt"))
    nc, pairs = n - nt, (n - nt) * nt
    larger = F.col("ranks") - nt * (nt + 1) / 2
    spread = F.sqrt(pairs / 12 * (n + 1 - F.col("ties") / F.when(n > 1, n * (n - 1))))
    statistic = ratio_or_null(larger - pairs / 2, spread)
    p_value = round_half_even(normal_two_sided_p(statistic), 6)
    significant = F.coalesce(p_value < F.col("alpha"), F.lit(False))
    return registry.join(sums, "experiment", "left").select(
        "experiment", nc.cast("long").alias("n_control"), nt.cast("long").alias("n_treatment"),
        round_half_even(ratio_or_null(larger, pairs), 5).alias("superiority"), round_half_even(statistic, 4).alias("statistic"), p_value.alias("p_value"),
        F.when(significant & (statistic > 0), "DEPLOY").when(significant, "REJECT").otherwise("HOLD").alias("recommendation"))


def always_valid_test(looks: DataFrame, planned_effect: float = PLANNED_EFFECT, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """p-values that stay valid however often a sequential test is read, and the decision at the first significant look.

    The likelihood ratio of the observed difference is averaged over normally
    distributed effects with standard deviation ``planned_effect``; its
    smallest inverse so far is the p-value. Looks with a null count, an empty
    arm or equal outcomes everywhere tell nothing.
    """
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    sc, st = F.col("control_successes"), F.col("treatment_successes")
    lift = F.when((nc > 0) & (nt > 0), st / nt - sc / nc)
    pooled = F.when(lift.isNotNull(), (sc + st) / (nc + nt))
    variance, effect = pooled * (1 - pooled) * (1 / F.nullif(nc, F.lit(0.0)) + 1 / F.nullif(nt, F.lit(0.0))), planned_effect ** 2
    inverse = F.when(variance > 0, F.sqrt((variance + effect) / F.nullif(variance, F.lit(0.0)))
                     * F.exp(-effect * lift * lift / F.nullif(2 * variance * (variance + effect), F.lit(0.0))))
    # A test has a handful of looks.
    so_far = Window.partitionBy("experiment").orderBy("observation").rowsBetween(Window.unboundedPreceding, 0)
    rows = looks.distinct().withColumns({"lift": lift, "inverse": inverse})
    rows = rows.withColumn("always_valid_p", round_half_even(F.least(F.lit(1.0), F.min("inverse").over(so_far)), 6))
    decided = F.first(F.when(F.col("always_valid_p") < alpha, F.col("lift")), ignorenulls=True).over(so_far)
    return rows.select("experiment", "observation", round_half_even(F.col("lift"), 5).alias("absolute_lift"), "always_valid_p",
                       F.when(decided > 0, "DEPLOY").when(decided.isNotNull(), "REJECT").otherwise("HOLD").alias("recommendation"))


def _drawn(draws: int) -> Callable:
    def resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and sizes of each arm over this task's units, once for every draw.

        How often a draw takes a unit follows a Poisson distribution and
        depends only on the unit's hash and the number of the draw.
        """
        steps = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
        turns = np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        sums: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            arms = list(zip(batch["experiment"].to_pylist(), batch["variant"].to_pylist()))
            figures = np.stack([np.asarray(batch[c], np.float64) for c in ("total", "size")])
            seeds = np.asarray(batch["seed"]).view(np.uint64)
            for arm in dict.fromkeys(arms):
                own = np.flatnonzero([a == arm for a in arms])
                for part in np.array_split(own, len(own) // 1000 + 1):
                    x = seeds[part][:, None] + turns
                    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                    times = np.searchsorted(steps, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, side="right")
                    sums[arm] = sums.get(arm, 0) + figures[:, part] @ times
        for (experiment, variant), (total, size) in sums.items():
            yield pa.RecordBatch.from_pydict({"experiment": [experiment] * draws, "variant": [variant] * draws, "draw": np.arange(draws, dtype=np.int32), "total": total, "size": size})
    return resampled


def bootstrap_intervals(experiments: DataFrame, observations: DataFrame, draws: int = 1000) -> DataFrame:
    """Relative lift per registered experiment, with the middle 95% of the lifts in ``draws`` resamplings of each arm's units.

    All rows of a unit in an arm stay together. One pass over the units serves
    all draws, and which units a draw takes depends on the units alone, so the
    bounds don't change with the order or partitioning of the rows.
    """
    registry = experiments.where(F.col("metric_type").isin(PROPORTION, CONTINUOUS)).select("experiment", "metric_type")
    rows = observations.where(F.col("variant").isin(CONTROL, TREATMENT)).join(registry, "experiment")
    sound = F.col("value").isNotNull() & ~F.isnan("value")
    proportion = F.col("metric_type") == PROPORTION
    units = rows.groupBy("experiment", "variant", "unit_id").agg(
        F.sum(F.when(proportion, (F.coalesce("value", F.lit(0.0)) == 1.0).cast("double")).when(sound, F.col("value")).otherwise(0.0)).alias("total"),
        F.sum(F.when(proportion | sound, 1.0).otherwise(0.0)).alias("size"))
    units = units.withColumn("seed", F.xxhash64("experiment", "variant", "unit_id"))

    def lifts(sums: DataFrame, *key: str) -> DataFrame:
        def metric(arm: str) -> Column:
            own = F.col("variant") == arm
            return ratio_or_null(F.sum(F.when(own, F.col("total"))), F.sum(F.when(own, F.col("size"))))
        return sums.groupBy("experiment", *key).agg((100 * (ratio_or_null(metric(TREATMENT), metric(CONTROL)) - 1)).alias("lift"))
    drawn = units.mapInArrow(_drawn(draws), "experiment string, variant string, draw int, total double, size double")
    # One row per experiment and draw.
    bounds = lifts(drawn, "draw").groupBy("experiment").agg(F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    measured = lifts(units).withColumnRenamed("lift", "relative_lift_pct")
    end = lambda n: F.when(F.col("relative_lift_pct").isNotNull(), F.round(F.get("ends", F.lit(n)), 6))
    return registry.select("experiment").join(measured, "experiment", "left").join(bounds, "experiment", "left").select(
        "experiment", "relative_lift_pct", end(0).alias("ci_low"), end(1).alias("ci_high"))


RANK_SUM_TEST_SQL = """
WITH e AS (SELECT experiment, coalesce(alpha, 0.05) AS alpha FROM experiments WHERE metric_type = 'continuous'),
o AS (SELECT experiment, variant, value AS v FROM exp_observations
      WHERE variant IN ('control', 'treatment') AND value IS NOT NULL AND NOT isnan(value) AND experiment IN (SELECT experiment FROM e)),
r AS (SELECT *, rank() OVER (PARTITION BY experiment ORDER BY v) AS p, count(*) OVER (PARTITION BY experiment, v) AS t FROM o),
s AS (SELECT experiment, count(*)::DOUBLE AS n, count(*) FILTER (variant = 'treatment')::DOUBLE AS nt,
             sum(p + (t - 1) / 2) FILTER (variant = 'treatment') AS ranks, sum(t::DOUBLE * t - 1) AS ties FROM r GROUP BY experiment),
u AS (SELECT e.experiment, alpha, coalesce(n - nt, 0) AS nc, coalesce(nt, 0) AS nt, (n - nt) * nt AS pairs, ranks - nt * (nt + 1) / 2 AS u,
             sqrt((n - nt) * nt / 12 * (n + 1 - ties / (n * (n - 1)))) AS s FROM e LEFT JOIN s USING (experiment))
SELECT experiment, nc::BIGINT AS n_control, nt::BIGINT AS n_treatment,
       CASE WHEN pairs > 0 THEN round_even(u / pairs, 5) END AS superiority,
       CASE WHEN s > 0 THEN round_even((u - pairs / 2) / s, 4) END AS statistic
FROM u
"""

ALWAYS_VALID_TEST_SQL = """
WITH l AS (
  SELECT DISTINCT experiment, observation, control_successes sc, n_control nc, treatment_successes st, n_treatment nt FROM exp_looks),
d AS (SELECT *, CASE WHEN nc > 0 AND nt > 0 THEN st / nt - sc / nc END AS d, CASE WHEN nc > 0 AND nt > 0 THEN (sc + st) / (nc + nt) END AS p FROM l),
v AS (SELECT *, CASE WHEN p * (1 - p) > 0 THEN p * (1 - p) * (1 / nc + 1 / nt) END AS v FROM d),
i AS (SELECT *, sqrt((v + 0.0001) / v) * exp(-0.0001 * d * d / (2 * v * (v + 0.0001))) AS i FROM v),
a AS (SELECT *, round_even(least(1.0, min(i) OVER (PARTITION BY experiment ORDER BY observation)), 6) AS a FROM i),
f AS (SELECT *, arg_min(d, observation) FILTER (a < 0.05) OVER (PARTITION BY experiment ORDER BY observation) AS first FROM a)
SELECT experiment, observation, round_even(d, 5) AS absolute_lift, a AS always_valid_p,
       CASE WHEN first > 0 THEN 'DEPLOY' WHEN first IS NOT NULL THEN 'REJECT' ELSE 'HOLD' END AS recommendation FROM f
"""
