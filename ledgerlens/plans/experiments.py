"""Experiment read-outs for any number of experiments in one job.

Observations are reduced once, by one aggregation, to a row per experiment
and arm; every test, interval and decision is column arithmetic on that
small table, with the normal and t distributions evaluated in the JVM.
An experiment whose arm is empty, or whose test is undefined, gets null
statistics and ``HOLD`` instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_half_even
from ledgerlens.functions.stats import normal_quantile, normal_two_sided_p, t_quantile, t_two_sided_p
from ledgerlens.plans.kpis import _clock

CONTROL, TREATMENT = "control", "treatment"
PROPORTION, CONTINUOUS = "proportion", "continuous"
DEFAULT_ALPHA = 0.05
# Intervals are always 95%, whatever the significance level.
CI_Z = 1.96
CI_LEVEL = 0.975

RESULT_COLUMNS = ["experiment", "n_control", "n_treatment", "control_metric", "treatment_metric",
                  "absolute_lift", "relative_lift_pct", "statistic", "p_value", "alpha", "significant",
                  "ci_low", "ci_high", "recommendation"]


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def arm_statistics(observations: DataFrame) -> DataFrame:
    """Size, sum, mean and sample variance of each arm (variant exactly control or treatment).

    ``n_rows`` counts rows; the value statistics use non-null, non-NaN values.
    """
    v = F.col("value")
    ok = F.when(_valid(v), v)
    return (observations.where(F.col("variant").isin(CONTROL, TREATMENT))
            .groupBy("experiment", "variant")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(ok).alias("n_values"),
                 F.sum(ok).alias("value_sum"),
                 F.avg(ok).alias("value_mean"),
                 F.var_samp(ok).alias("value_variance")))


def arm_summary(observations: DataFrame) -> DataFrame:
    """One row per experiment with both arms' counts, successes and moments side by side."""
    v = F.col("value")
    ok = F.when(_valid(v), v)
    arm = F.col("variant")
    aggs = []
    for name, label in ((CONTROL, "c"), (TREATMENT, "t")):
        inside = arm == F.lit(name)
        aggs += [
            F.count_if(inside).alias(f"n_{label}"),
            F.count_if(inside & (v == F.lit(1.0))).alias(f"s_{label}"),
            F.count(F.when(inside, ok)).alias(f"nv_{label}"),
            F.avg(F.when(inside, ok)).alias(f"mean_{label}"),
            F.var_samp(F.when(inside, ok)).alias(f"var_{label}"),
        ]
    return (observations.where(F.col("variant").isin(CONTROL, TREATMENT))
            .groupBy("experiment").agg(*aggs))


def decide(p_value: Column, lift: Column, alpha: Column) -> tuple[Column, Column]:
    """Significant when the rounded p-value is below alpha; DEPLOY on positive rounded lift, else REJECT."""
    significant = F.coalesce(p_value < alpha, F.lit(False))
    rec = (F.when(significant & (lift > 0), F.lit("DEPLOY"))
            .when(significant, F.lit("REJECT"))
            .otherwise(F.lit("HOLD")))
    return significant, rec


def z_test(sc: Column, nc: Column, st: Column, nt: Column, alpha: Column) -> list[tuple[str, Column]]:
    """Pooled two-proportion z-test with a Wald interval: ``(name, column)`` pairs after the counts."""
    usable = (nc > 0) & (nt > 0) & sc.isNotNull() & st.isNotNull()
    ncd, ntd = nc.cast("double"), nt.cast("double")
    pc = F.when(usable, sc / ncd)
    pt = F.when(usable, st / ntd)
    d = pt - pc
    pooled = (sc + st) / (ncd + ntd)
    root = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / ncd + F.lit(1.0) / ntd))
    z = F.when(usable, F.when(root == 0, F.lit(0.0)).otherwise(d / root))
    p = normal_two_sided_p(z)
    half = F.lit(CI_Z) * F.sqrt(pc * (F.lit(1.0) - pc) / ncd + pt * (F.lit(1.0) - pt) / ntd)
    lift = round_half_even(d, 5)
    p_r = round_half_even(p, 6)
    rel = F.when(usable, F.when(pc == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * d / pc, 2)))
    significant, rec = decide(p_r, lift, alpha)
    return [("control_metric", round_half_even(pc, 5)), ("treatment_metric", round_half_even(pt, 5)),
            ("absolute_lift", lift), ("relative_lift_pct", rel),
            ("statistic", round_half_even(z, 4)), ("p_value", p_r),
            ("alpha", alpha), ("significant", significant),
            ("ci_low", round_half_even(d - half, 5)), ("ci_high", round_half_even(d + half, 5)),
            ("recommendation", rec)]


def welch(nc: Column, mc: Column, vc_: Column, nt: Column, mt: Column, vt_: Column,
          alpha: Column) -> list[tuple[str, Column]]:
    """Welch's t-test: Welch-Satterthwaite degrees of freedom for the p-value, pooled ones for the interval."""
    ncd, ntd = nc.cast("double"), nt.cast("double")
    d = mt - mc
    vc = vc_ / ncd
    vt = vt_ / ntd
    se = F.sqrt(vc + vt)
    usable = (nc >= 2) & (nt >= 2) & (se > 0)
    t = F.when(usable, d / se)
    dof = (vc + vt) * (vc + vt) / (vc * vc / (ncd - F.lit(1.0)) + vt * vt / (ntd - F.lit(1.0)))
    p = F.when(usable, t_two_sided_p(t, dof))
    q = t_quantile(F.lit(CI_LEVEL), ncd + ntd - F.lit(2.0))
    lift = round_half_even(d, 4)
    p_r = round_half_even(p, 6)
    rel = F.when(mc == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * d / mc, 2))
    significant, rec = decide(p_r, lift, alpha)
    return [("control_metric", round_half_even(mc, 4)), ("treatment_metric", round_half_even(mt, 4)),
            ("absolute_lift", lift), ("relative_lift_pct", rel),
            ("statistic", round_half_even(t, 4)), ("p_value", p_r),
            ("alpha", alpha), ("significant", significant),
            ("ci_low", F.when(usable, round_half_even(d - q * se, 4))),
            ("ci_high", F.when(usable, round_half_even(d + q * se, 4))),
            ("recommendation", rec)]


def _named(pairs: list[tuple[str, Column]]) -> list[Column]:
    return [c.alias(n) for n, c in pairs]


def _registered(experiments: DataFrame, metric_type: str) -> DataFrame:
    return (experiments.where(F.col("metric_type") == F.lit(metric_type))
            .select("experiment", "metric_type",
                    F.coalesce(F.col("alpha"), F.lit(DEFAULT_ALPHA)).alias("alpha")))


def _with_arms(registry: DataFrame, observations: DataFrame) -> DataFrame:
    arms = arm_summary(observations.join(registry.select("experiment"), "experiment", "left_semi"))
    zero = {c: 0 for c in ("n_c", "s_c", "nv_c", "n_t", "s_t", "nv_t")}
    return registry.join(arms, "experiment", "left").fillna(zero)


def proportion_test(experiments: DataFrame, observations: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test per registered proportion experiment.

    Arm sizes count rows, null values included (they count as failures).
    """
    j = _with_arms(_registered(experiments, PROPORTION), observations)
    return j.select("experiment", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
                    *_named(z_test(F.col("s_c"), F.col("n_c"), F.col("s_t"), F.col("n_t"), F.col("alpha"))))


def welch_test(experiments: DataFrame, observations: DataFrame) -> DataFrame:
    """Welch t-test per registered continuous experiment; null and NaN values are dropped."""
    j = _with_arms(_registered(experiments, CONTINUOUS), observations)
    return j.select("experiment", F.col("nv_c").alias("n_control"), F.col("nv_t").alias("n_treatment"),
                    *_named(welch(F.col("nv_c"), F.col("mean_c"), F.col("var_c"),
                                  F.col("nv_t"), F.col("mean_t"), F.col("var_t"), F.col("alpha"))))


def ab_test(experiments: DataFrame, observations: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Every registered experiment read out in one job, by its metric type.

    Only ``proportion`` and ``continuous`` are accepted; other types give no row.
    Observations are reduced once and both tests read the reduced table.
    """
    registry = (experiments.where(F.col("metric_type").isin(PROPORTION, CONTINUOUS))
                .select("experiment", "metric_type", F.coalesce(F.col("alpha"), F.lit(DEFAULT_ALPHA)).alias("alpha")))
    j = _with_arms(registry, observations)
    z = z_test(F.col("s_c"), F.col("n_c"), F.col("s_t"), F.col("n_t"), F.col("alpha"))
    w = welch(F.col("nv_c"), F.col("mean_c"), F.col("var_c"), F.col("nv_t"), F.col("mean_t"), F.col("var_t"),
              F.col("alpha"))
    is_prop = F.col("metric_type") == F.lit(PROPORTION)
    picked = [F.when(is_prop, zc).otherwise(wc).alias(name) for (name, zc), (_n, wc) in zip(z, w)]
    return j.select(
        "experiment", "metric_type",
        F.when(is_prop, F.col("n_c")).otherwise(F.col("nv_c")).alias("n_control"),
        F.when(is_prop, F.col("n_t")).otherwise(F.col("nv_t")).alias("n_treatment"),
        *picked, _clock(as_of).alias("timestamp"))


def power_analysis(experiments: DataFrame, observations: DataFrame, designs: DataFrame) -> DataFrame:
    """Sample size per arm for a two-proportion test, per proportion experiment and design.

    The baseline is the measured control rate. Every experiment, aggregated to
    one row, meets every row of the design table, whatever its size.
    """
    registry = experiments.where(F.col("metric_type") == F.lit(PROPORTION)).select("experiment")
    ctrl = (observations.where(F.col("variant") == F.lit(CONTROL))
            .join(registry, "experiment", "left_semi")
            .groupBy("experiment")
            .agg((F.count_if(F.col("value") == F.lit(1.0)) / F.count(F.lit(1))).alias("baseline_rate")))
    base = registry.join(ctrl, "experiment", "left")
    rows = base.select("experiment", "baseline_rate").crossJoin(designs.select("mde_absolute", "power", "alpha", "two_tailed"))
    p1, mde = F.col("baseline_rate"), F.col("mde_absolute")
    p2 = p1 + mde
    m = (p1 + p2) / F.lit(2.0)
    za = normal_quantile(F.when(F.col("two_tailed"), F.lit(1.0) - F.col("alpha") / F.lit(2.0))
                         .otherwise(F.lit(1.0) - F.col("alpha")))
    zb = normal_quantile(F.col("power"))
    core = za * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m)) + zb * F.sqrt(p1 * (F.lit(1.0) - p1) + p2 * (F.lit(1.0) - p2))
    defined = (mde != 0) & p1.isNotNull() & (p2 >= 0) & (p2 <= 1)
    n = F.when(defined, F.ceil(core * core / (mde * mde))).cast("long")
    return rows.select("experiment", "baseline_rate", "mde_absolute", "power", "alpha", "two_tailed",
                       round_half_even(p2, 6).alias("expected_treatment_rate"),
                       n.alias("n_per_variant"), (n * F.lit(2)).alias("n_total"))


def sequential_test(looks: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """The z-test at every interim look, at ``alpha`` divided by the number of looks; never stops early.

    Exact repeat rows count once; counts are cumulative and taken as given.
    """
    distinct = looks.dropDuplicates()
    per_exp = Window.partitionBy("experiment")
    k = F.size(F.collect_set("observation").over(per_exp))
    j = distinct.withColumn("_k", k)
    corrected = F.lit(alpha) / F.col("_k")
    z = z_test(F.col("control_successes"), F.col("n_control"), F.col("treatment_successes"),
               F.col("n_treatment"), corrected)
    out = j.select("experiment", "observation", "n_control", "n_treatment", *_named(z))
    return out.select("experiment", "observation", "n_control", "n_treatment", "control_metric",
                      "treatment_metric", "absolute_lift", "relative_lift_pct", "statistic", "p_value",
                      round_half_even(F.col("alpha"), 6).alias("alpha_corrected"),
                      "significant", "ci_low", "ci_high", "recommendation")


def experiment_decision(looks: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Fixed-horizon decision at each sequential test's final look, at ``alpha``."""
    last = (looks.dropDuplicates()
            .groupBy("experiment")
            .agg(F.max_by(F.struct("observation", "control_successes", "n_control", "treatment_successes",
                                   "n_treatment"), F.col("observation")).alias("_l"))
            .select("experiment", "_l.*"))
    z = z_test(F.col("control_successes"), F.col("n_control"), F.col("treatment_successes"),
               F.col("n_treatment"), F.lit(alpha))
    return last.select("experiment", "observation", *_named(z)).select(
        "experiment", "observation", "absolute_lift", "p_value", "significant", "recommendation")


def weekly_looks(experiments: DataFrame, observations: DataFrame, start: dt.datetime, looks: int = 5,
                 period_days: int = 7) -> DataFrame:
    """Cumulative counts per proportion experiment at the end of each ``period_days`` period from ``start``.

    Look ``i`` counts every arm row observed before ``start + i * period_days``;
    looks with nothing new repeat the previous counts.
    """
    registry = experiments.where(F.col("metric_type") == F.lit(PROPORTION)).select("experiment")
    obs = (observations.join(registry, "experiment", "left_semi")
           .where(F.col("variant").isin(CONTROL, TREATMENT)))
    present = observations.join(registry, "experiment", "left_semi").select("experiment").distinct()
    start_lit = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start_lit, F.col("observed_at"))
    period = F.lit(period_days * 86_400 * 1_000_000)
    first_look = F.greatest(F.floor(micros / period).cast("int") + F.lit(1), F.lit(1))
    is_c, is_t = F.col("variant") == F.lit(CONTROL), F.col("variant") == F.lit(TREATMENT)
    win = F.col("value") == F.lit(1.0)
    inc = (obs.withColumn("observation", first_look)
           .where(F.col("observation") <= looks)
           .groupBy("experiment", "observation")
           .agg(F.count_if(is_c & win).alias("sc"), F.count_if(is_c).alias("nc"),
                F.count_if(is_t & win).alias("st"), F.count_if(is_t).alias("nt")))
    spine = present.select("experiment", F.explode(F.sequence(F.lit(1), F.lit(looks))).alias("observation"))
    j = spine.join(inc, ["experiment", "observation"], "left").fillna(0, ["sc", "nc", "st", "nt"])
    cum = Window.partitionBy("experiment").orderBy("observation").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("experiment", "observation",
                    F.sum("sc").over(cum).cast("long").alias("control_successes"),
                    F.sum("nc").over(cum).cast("long").alias("n_control"),
                    F.sum("st").over(cum).cast("long").alias("treatment_successes"),
                    F.sum("nt").over(cum).cast("long").alias("n_treatment"))


def sequential_test_from_observations(experiments: DataFrame, observations: DataFrame, start: dt.datetime,
                                      looks: int = 5, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Weekly cumulative looks built from raw observations, each tested at ``alpha / looks``."""
    return sequential_test(weekly_looks(experiments, observations, start, looks), alpha)


# Reference SQL (DuckDB, over the experiment tables) for the reductions above.
ARM_STATISTICS_SQL = """
WITH o AS (
  SELECT experiment, variant, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM exp_observations WHERE variant IN ('control', 'treatment'))
SELECT experiment, variant, COUNT(*) AS n_rows, COUNT(v) AS n_values, SUM(v) AS value_sum, AVG(v) AS value_mean,
       var_samp(v) AS value_variance
FROM o GROUP BY experiment, variant
"""

WEEKLY_LOOKS_SQL = """
WITH reg AS (SELECT experiment FROM experiments WHERE metric_type = 'proportion')
, o AS (SELECT * FROM exp_observations WHERE experiment IN (SELECT experiment FROM reg))
, b AS (SELECT CAST(CAST(MIN(observed_at) AS DATE) AS TIMESTAMP) AS s, MAX(observed_at) AS e FROM exp_observations)
, n AS (SELECT s, CAST(floor(date_diff('microsecond', s, e) / (7 * 86400 * 1000000.0)) AS BIGINT) + 1 AS looks FROM b)
, lk AS (SELECT p.experiment, CAST(r.i AS INTEGER) AS observation, n.s
         FROM (SELECT DISTINCT experiment FROM o) p, n, range(1, n.looks + 1) AS r(i))
SELECT lk.experiment, lk.observation,
       COUNT(o.variant) FILTER (WHERE o.variant = 'control' AND o.value = 1) AS control_successes,
       COUNT(o.variant) FILTER (WHERE o.variant = 'control') AS n_control,
       COUNT(o.variant) FILTER (WHERE o.variant = 'treatment' AND o.value = 1) AS treatment_successes,
       COUNT(o.variant) FILTER (WHERE o.variant = 'treatment') AS n_treatment
FROM lk LEFT JOIN o ON o.experiment = lk.experiment AND o.variant IN ('control', 'treatment')
                   AND o.observed_at < lk.s + to_days(CAST(7 * lk.observation AS INTEGER))
GROUP BY lk.experiment, lk.observation
"""


def _erfc_sql(x: str) -> str:
    """erfc(x) for x >= 0 in DuckDB: the series 2/sqrt(pi) exp(-x^2) sum x^(2n+1) 2^n / (2n+1)!!, 200 terms."""
    term = (f"exp(ln({x}) + n * ln(2 * {x} * {x}) - (lgamma(2 * n + 2) - n * ln(2) - lgamma(n + 1)))")
    erf = f"(2 / sqrt(pi()) * exp(-({x}) * ({x})) * list_sum(list_transform(range(200), lambda n: {term})))"
    return f"(CASE WHEN {x} = 0 THEN 1.0 WHEN {x} > 9 THEN 0.0 ELSE 1 - {erf} END)"


def _z_test_sql(sc: str, nc: str, st: str, nt: str, alpha: str) -> str:
    """DuckDB select list of the pooled z-test, in the same double arithmetic as ``z_test``."""
    r = lambda e, d: f"(round_even(({e}) * {10 ** d}, 0) / {10 ** d})"
    ok = f"({nc} > 0 AND {nt} > 0 AND {sc} IS NOT NULL AND {st} IS NOT NULL)"
    pc, pt = f"({sc} / {nc})", f"({st} / {nt})"
    d = f"({pt} - {pc})"
    pooled = f"(({sc} + {st}) / ({nc} + {nt}))"
    root = f"sqrt({pooled} * (1.0 - {pooled}) * (1.0 / {nc} + 1.0 / {nt}))"
    z = f"(CASE WHEN {root} = 0 THEN 0.0 ELSE {d} / {root} END)"
    p = r(_erfc_sql(f"(abs({z}) / sqrt(2))"), 6)
    half = f"(1.96 * sqrt({pc} * (1.0 - {pc}) / {nc} + {pt} * (1.0 - {pt}) / {nt}))"
    sig = f"COALESCE(CASE WHEN {ok} THEN {p} END < {alpha}, false)"
    lift = r(d, 5)
    return f"""
       CASE WHEN {ok} THEN {r(pc, 5)} END AS control_metric,
       CASE WHEN {ok} THEN {r(pt, 5)} END AS treatment_metric,
       CASE WHEN {ok} THEN {lift} END AS absolute_lift,
       CASE WHEN {ok} THEN CASE WHEN {pc} = 0 THEN 0.0 ELSE {r(f"100.0 * {d} / {pc}", 2)} END END AS relative_lift_pct,
       CASE WHEN {ok} THEN {r(z, 4)} END AS statistic,
       CASE WHEN {ok} THEN {p} END AS p_value,
       __ALPHA__,
       {sig} AS significant,
       CASE WHEN {ok} THEN {r(f"{d} - {half}", 5)} END AS ci_low,
       CASE WHEN {ok} THEN {r(f"{d} + {half}", 5)} END AS ci_high,
       CASE WHEN {sig} AND CASE WHEN {ok} THEN {lift} END > 0 THEN 'DEPLOY'
            WHEN {sig} THEN 'REJECT' ELSE 'HOLD' END AS recommendation"""


PROPORTION_TEST_SQL = """
WITH reg AS (SELECT experiment, COALESCE(alpha, 0.05) AS alpha FROM experiments WHERE metric_type = 'proportion')
, a AS (
  SELECT reg.experiment, reg.alpha,
         COUNT(o.variant) FILTER (WHERE o.variant = 'control') AS nc,
         COUNT(o.variant) FILTER (WHERE o.variant = 'control' AND o.value = 1) AS sc,
         COUNT(o.variant) FILTER (WHERE o.variant = 'treatment') AS nt,
         COUNT(o.variant) FILTER (WHERE o.variant = 'treatment' AND o.value = 1) AS st
  FROM reg LEFT JOIN exp_observations o ON o.experiment = reg.experiment AND o.variant IN ('control', 'treatment')
  GROUP BY reg.experiment, reg.alpha)
SELECT experiment, nc AS n_control, nt AS n_treatment,""" + _z_test_sql("sc", "nc", "st", "nt", "alpha").replace(
    "__ALPHA__", "alpha") + """
FROM a
"""

_LOOKS = "WITH l AS (SELECT DISTINCT * FROM exp_looks)"

SEQUENTIAL_TEST_SQL = _LOOKS + """
, k AS (SELECT *, COUNT(DISTINCT observation) OVER (PARTITION BY experiment) AS looks FROM l)
SELECT experiment, observation, n_control, n_treatment,""" + _z_test_sql(
    "control_successes", "n_control", "treatment_successes", "n_treatment", "(0.05 / looks)").replace(
    "__ALPHA__", "round_even((0.05 / looks) * 1000000, 0) / 1000000 AS alpha_corrected") + """
FROM k
"""

EXPERIMENT_DECISION_SQL = _LOOKS + """
, f AS (SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY experiment ORDER BY observation DESC) = 1)
, z AS (
  SELECT experiment, observation,""" + _z_test_sql(
    "control_successes", "n_control", "treatment_successes", "n_treatment", "0.05").replace(
    "__ALPHA__", "0.05 AS alpha") + """
  FROM f)
SELECT experiment, observation, absolute_lift, p_value, significant, recommendation FROM z
"""

SEQUENTIAL_TEST_FROM_OBSERVATIONS_SQL = "WITH w AS (" + WEEKLY_LOOKS_SQL + """)
, k AS (SELECT *, COUNT(DISTINCT observation) OVER (PARTITION BY experiment) AS looks FROM w)
SELECT experiment, observation, n_control, n_treatment,""" + _z_test_sql(
    "control_successes", "n_control", "treatment_successes", "n_treatment", "(0.05 / looks)").replace(
    "__ALPHA__", "round_even((0.05 / looks) * 1000000, 0) / 1000000 AS alpha_corrected") + """
FROM k
"""


def _phi_sql(x: str) -> str:
    """Standard normal distribution function in DuckDB, from the series erfc."""
    y = f"(abs({x}) / sqrt(2))"
    upper = f"(0.5 * {_erfc_sql(y)})"
    return f"(CASE WHEN {x} >= 0 THEN 1 - {upper} ELSE {upper} END)"


def _normal_quantile_ctes(source: str, steps: int = 3) -> str:
    """DuckDB CTEs ``nq0 .. nq<steps>`` giving column ``x``, the standard normal quantile of ``p`` in ``source``.

    Starts from the rational approximation of Abramowitz and Stegun 26.2.23
    (coefficients 2.515517, 0.802853, 0.010328; 1.432788, 0.189269, 0.001308)
    and refines it with Newton steps on the series distribution function.
    """
    q = "(CASE WHEN p > 0.5 THEN 1 - p ELSE p END)"
    t = f"sqrt(-2 * ln({q}))"
    tail = (f"({t} - (2.515517 + 0.802853 * {t} + 0.010328 * {t} * {t})"
            f" / (1 + 1.432788 * {t} + 0.189269 * {t} * {t} + 0.001308 * {t} * {t} * {t}))")
    ctes = [f"nq0 AS (SELECT p, CASE WHEN p > 0.5 THEN {tail} ELSE -{tail} END AS x FROM {source})"]
    for k in range(1, steps + 1):
        density = "(exp(-x * x / 2) / sqrt(2 * pi()))"
        ctes.append(f"nq{k} AS (SELECT p, x - ({_phi_sql('x')} - p) / {density} AS x FROM nq{k - 1})")
    return ",\n".join(ctes)


_DESIGN_P = "(CASE WHEN g.two_tailed THEN 1 - g.alpha / 2 ELSE 1 - g.alpha END)"

POWER_ANALYSIS_SQL = """
WITH reg AS (SELECT experiment FROM experiments WHERE metric_type = 'proportion')
, b AS (
  SELECT reg.experiment,
         COUNT(o.variant) FILTER (WHERE o.value = 1) / NULLIF(COUNT(o.variant), 0) AS baseline_rate
  FROM reg LEFT JOIN exp_observations o ON o.experiment = reg.experiment AND o.variant = 'control'
  GROUP BY reg.experiment)
, probs AS (SELECT DISTINCT """ + _DESIGN_P + """ AS p FROM design_grid g
            UNION SELECT DISTINCT power AS p FROM design_grid)
, """ + _normal_quantile_ctes("probs") + """
, z AS (
  SELECT b.experiment, b.baseline_rate, g.mde_absolute, g.power, g.alpha, g.two_tailed,
         b.baseline_rate + g.mde_absolute AS p2,
         (b.baseline_rate + (b.baseline_rate + g.mde_absolute)) / 2 AS m,
         qa.x AS za, qb.x AS zb
  FROM b, design_grid g
  JOIN nq3 qa ON qa.p = """ + _DESIGN_P + """
  JOIN nq3 qb ON qb.p = g.power)
, n AS (
  SELECT *, CASE WHEN mde_absolute <> 0 AND baseline_rate IS NOT NULL AND p2 >= 0 AND p2 <= 1 THEN
         CAST(ceil(power(za * sqrt(2 * m * (1 - m)) + zb * sqrt(baseline_rate * (1 - baseline_rate) + p2 * (1 - p2)), 2)
                   / (mde_absolute * mde_absolute)) AS BIGINT) END AS n_per_variant
  FROM z)
SELECT experiment, baseline_rate, mde_absolute, power, alpha, two_tailed,
       round_even(p2 * 1000000, 0) / 1000000 AS expected_treatment_rate, n_per_variant, n_per_variant * 2 AS n_total
FROM n
"""


def _t_tail_sql(t: str, v: str, intervals: int = 4000) -> str:
    """DuckDB: two-sided Student t tail P(|T| >= |t|) by Simpson's rule on the density over [0, |t|]."""
    h = f"(abs({t}) / {intervals})"
    log_c = f"(lgamma(({v} + 1) / 2) - lgamma({v} / 2) - 0.5 * ln({v} * pi()))"
    density = f"exp({log_c} - ({v} + 1) / 2 * ln(1 + (i * {h}) * (i * {h}) / {v}))"
    weight = f"(CASE WHEN i = 0 OR i = {intervals} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)"
    integral = f"({h} / 3 * list_sum(list_transform(range(0, {intervals} + 1), lambda i: {weight} * {density})))"
    return f"(1 - 2 * {integral})"


def _t_quantile_ctes(source: str, steps: int = 8, intervals: int = 4000) -> str:
    """DuckDB CTEs ``tq0 .. tq<steps>`` with column ``q``: the 0.975 quantile of t with ``v`` degrees of freedom."""
    log_c = "(lgamma((v + 1) / 2) - lgamma(v / 2) - 0.5 * ln(v * pi()))"
    ctes = [f"tq0 AS (SELECT experiment, v, 1.96 AS q FROM {source})"]
    for k in range(1, steps + 1):
        upper = f"(0.5 * {_t_tail_sql('q', 'v', intervals)})"
        density = f"exp({log_c} - (v + 1) / 2 * ln(1 + q * q / v))"
        ctes.append(f"tq{k} AS (SELECT experiment, v, q - (0.025 - {upper}) / {density} AS q FROM tq{k - 1})")
    return ",\n".join(ctes)


WELCH_TEST_SQL = """
WITH reg AS (SELECT experiment, COALESCE(alpha, 0.05) AS alpha FROM experiments WHERE metric_type = 'continuous')
, o AS (SELECT experiment, variant, value FROM exp_observations
        WHERE variant IN ('control', 'treatment') AND value IS NOT NULL AND NOT isnan(value))
, a AS (
  SELECT reg.experiment, reg.alpha,
         COUNT(o.value) FILTER (WHERE o.variant = 'control') AS nc,
         AVG(o.value) FILTER (WHERE o.variant = 'control') AS mc,
         var_samp(o.value) FILTER (WHERE o.variant = 'control') AS sc,
         COUNT(o.value) FILTER (WHERE o.variant = 'treatment') AS nt,
         AVG(o.value) FILTER (WHERE o.variant = 'treatment') AS mt,
         var_samp(o.value) FILTER (WHERE o.variant = 'treatment') AS st
  FROM reg LEFT JOIN o ON o.experiment = reg.experiment GROUP BY reg.experiment, reg.alpha)
, s AS (
  SELECT *, mt - mc AS d, sc / nc AS vc, st / nt AS vt, sqrt(sc / nc + st / nt) AS se,
         (nc >= 2 AND nt >= 2 AND sqrt(sc / nc + st / nt) > 0) AS ok
  FROM a)
, w AS (
  SELECT *, CASE WHEN ok THEN d / se END AS t,
         CASE WHEN ok THEN (vc + vt) * (vc + vt) / (vc * vc / (nc - 1.0) + vt * vt / (nt - 1.0)) END AS dof,
         CAST(nc + nt - 2 AS DOUBLE) AS v
  FROM s)
, qs AS (SELECT experiment, v FROM w WHERE ok)
, """ + _t_quantile_ctes("qs") + """
, r AS (
  SELECT w.*, CASE WHEN ok THEN round_even(""" + _t_tail_sql("w.t", "w.dof") + """ * 1000000, 0) / 1000000 END AS p_r,
         round_even(d * 10000, 0) / 10000 AS lift, tq8.q
  FROM w LEFT JOIN tq8 ON tq8.experiment = w.experiment)
SELECT experiment, nc AS n_control, nt AS n_treatment,
       round_even(mc * 10000, 0) / 10000 AS control_metric, round_even(mt * 10000, 0) / 10000 AS treatment_metric,
       lift AS absolute_lift,
       CASE WHEN mc = 0 THEN 0.0 ELSE round_even(100.0 * d / mc * 100, 0) / 100 END AS relative_lift_pct,
       CASE WHEN ok THEN round_even(t * 10000, 0) / 10000 END AS statistic,
       p_r AS p_value, alpha, COALESCE(p_r < alpha, false) AS significant,
       CASE WHEN ok THEN round_even((d - q * se) * 10000, 0) / 10000 END AS ci_low,
       CASE WHEN ok THEN round_even((d + q * se) * 10000, 0) / 10000 END AS ci_high,
       CASE WHEN COALESCE(p_r < alpha, false) AND lift > 0 THEN 'DEPLOY'
            WHEN COALESCE(p_r < alpha, false) THEN 'REJECT' ELSE 'HOLD' END AS recommendation
FROM r
"""
