"""Exact and approximate percentiles per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task. Here the exact form counts how often each value occurs, finds where each
distinct value stands among all rows, and reads only the two order statistics
around ``(n - 1) q`` for each quantile. A chain or wallet holding a third of
the ledger is handled like any other, and so is a value that most rows share.
The approximate form uses ``percentile_approx`` (a mergeable quantile summary),
with rank error ``1 / accuracy``.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import ranked_values

STANDARD_QUANTILES = {"median": 0.5, "p95": 0.95, "p99": 0.99}


def _valid(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))


def exact_percentiles(df: DataFrame, value: str, by: Sequence[str] = (),
                      quantiles: Mapping[str, float] = STANDARD_QUANTILES, count_col: str = "n") -> DataFrame:
    """One row per group with values: ``count_col`` and one column per quantile.

    For values sorted ``x0 .. x(n-1)`` and ``h = (n - 1) q`` the result is
    ``x(floor h) + (h - floor h) (x(floor h + 1) - x(floor h))``. Null and NaN
    values are left out; groups without values give no row.
    """
    by = list(by)
    ranked = ranked_values(df.where(_valid(value)), value, by)
    n = F.col("_n")

    def covers(position: Column) -> Column:
        return (position > F.col("_before")) & (position <= F.col("_before") + F.col("_times"))

    keep = F.lit(False)
    picks = []
    for name, q in quantiles.items():
        h = (n - F.lit(1)).cast("double") * F.lit(float(q))
        lo = F.floor(h).cast("long") + F.lit(1)
        hi = F.least(lo + F.lit(1), n)
        keep = keep | covers(lo) | covers(hi)
        picks.append((name, h, lo, hi))
    aggs = [F.max(n).alias(count_col)]
    for name, _h, lo, hi in picks:
        aggs.append(F.max(F.when(covers(lo), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(covers(hi), F.col(value))).alias(f"_{name}_hi"))
    grouped = ranked.where(keep).groupBy(*by).agg(*aggs)
    out = grouped
    for name, q in quantiles.items():
        h = (F.col(count_col) - F.lit(1)).cast("double") * F.lit(float(q))
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out = out.withColumn(name, lo_v + frac * (hi_v - lo_v))
    return out.select(*by, count_col, *quantiles.keys())


def approx_percentiles(df: DataFrame, value: str, by: Sequence[str] = (),
                       quantiles: Mapping[str, float] = STANDARD_QUANTILES, count_col: str = "n",
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles, each an actual value of the group, rank error about ``1 / accuracy``."""
    by = list(by)
    names = list(quantiles.keys())
    qs = F.array(*[F.lit(float(quantiles[k])) for k in names])
    agg = (df.where(_valid(value)).groupBy(*by)
             .agg(F.count(F.lit(1)).alias(count_col),
                  F.percentile_approx(F.col(value), qs, accuracy).alias("_qs")))
    return agg.select(*by, count_col, *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])


def percentiles_sql(source: str, keys: list[str], value: str, quantiles: Mapping[str, float]) -> str:
    """DuckDB SQL for exact percentiles of ``value`` per ``keys`` over the relation ``source``.

    Spelled out as order statistics and ``lo + (h - floor h) (hi - lo)`` in
    double arithmetic, the formula the Spark operator evaluates.
    """
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    ksel = "".join(f"{k}, " for k in keys)
    on = "".join(f" AND r.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    cols = []
    for name, q in quantiles.items():
        h = f"(CAST(g.n - 1 AS DOUBLE) * CAST({float(q)!r} AS DOUBLE))"
        lo = f"(CAST(floor({h}) AS BIGINT) + 1)"
        hi = f"LEAST({lo} + 1, g.n)"
        xl = f"MAX(r.v) FILTER (WHERE r.p = {lo})"
        xh = f"MAX(r.v) FILTER (WHERE r.p = {hi})"
        cols.append(f"{xl} + ({h} - floor({h})) * ({xh} - {xl}) AS {name}")
    gsel = "".join(f"g.{k}, " for k in keys)
    return f"""
SELECT {gsel}g.n, {', '.join(cols)}
FROM (SELECT {ksel}COUNT(*) AS n FROM {source} GROUP BY ALL) g
JOIN (SELECT {ksel}{value} AS v, ROW_NUMBER() OVER ({part}ORDER BY {value}) AS p FROM {source}) r ON TRUE{on}
GROUP BY {gsel}g.n
"""


# Reference SQL (DuckDB, over the delivered ``txns`` table): exact percentiles of confirmed amounts per chain.
AMOUNT_PERCENTILES_SQL = """
WITH vals AS (
  SELECT chain, amount_usd FROM txns
  WHERE status = 'confirmed' AND amount_usd IS NOT NULL AND NOT isnan(amount_usd))
, pc AS (""" + percentiles_sql("vals", ["chain"], "amount_usd", {"median_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}) + """)
SELECT * FROM pc
"""
