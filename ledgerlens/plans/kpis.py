"""KPI families, their bundle, period-over-period changes and a weekly series.

Every family is computed per ``by`` group in one job (``by=[]`` gives the
whole-table record, ``["chain"]`` one record per chain, ``["from_address"]``
per-account statements). Figures round halves to even, as the KPI records
always have. Column roles are keyword arguments; a missing status column
means every row is confirmed and none failed, a missing fee column means
fees of zero.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import cents, floored_ratio, growth_pct, mean_cents_half_even, round_half_even
from ledgerlens.operators.columns import (
    AMOUNT, CONFIRMED, FAILED, FEE, HIGH_VALUE_USD, REVIEW_MULTIPLE, STATUS, TIME, USER,
)
from ledgerlens.operators.filters import status_is
from ledgerlens.operators.ordering import null_safe_join
from ledgerlens.operators.percentiles import (
    STANDARD_QUANTILES, approx_percentiles, exact_percentiles, percentiles_sql,
)
from ledgerlens.operators.ranking import top_share
from ledgerlens.session import materialize

R2 = 2


def _clock(as_of: dt.datetime | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def _confirmed_flag(df: DataFrame, status_col: str) -> Column:
    return status_is(CONFIRMED, status_col) if status_col in df.columns else F.lit(True)


def _failed_flag(df: DataFrame, status_col: str) -> Column:
    return status_is(FAILED, status_col) if status_col in df.columns else F.lit(False)


def _roles(df: DataFrame, by: Sequence[str], amount_col: str, status_col: str, fee_col: str, user_col: str,
           timestamp_col: str) -> DataFrame:
    """The columns the families read, under fixed names; missing status and fee follow the stated rules."""
    fee = F.col(fee_col) if fee_col in df.columns else F.lit(0.0)
    user = F.col(user_col) if user_col in df.columns else F.lit(None).cast("string")
    return df.select(*by, F.col(amount_col).alias("_amt"), _confirmed_flag(df, status_col).alias("_ok"),
                     _failed_flag(df, status_col).alias("_bad"), fee.alias("_fee"), user.alias("_user"),
                     F.to_date(F.col(timestamp_col)).alias("_day"))


def group_totals(df: DataFrame, by: Sequence[str] = (), amount_col: str = AMOUNT, status_col: str = STATUS,
                 fee_col: str = FEE, user_col: str = USER, timestamp_col: str = TIME,
                 high_value_threshold: float = HIGH_VALUE_USD) -> DataFrame:
    """Every group-level count and sum of the KPI families, in one aggregation.

    The families read this same frame, so when they are combined Spark
    computes it once and reuses the exchange.
    """
    by = list(by)
    r = _roles(df, by, amount_col, status_col, fee_col, user_col, timestamp_col)
    amt, ok = F.col("_amt"), F.col("_ok")
    hv = F.coalesce(amt >= F.lit(high_value_threshold), F.lit(False))
    flagged = F.coalesce(amt >= F.lit(high_value_threshold * REVIEW_MULTIPLE), F.lit(False))
    return r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(ok).alias("_conf"),
        F.coalesce(F.sum(F.when(ok, amt)), F.lit(0.0)).alias("_conf_vol"),
        F.sum(F.when(ok, cents(amt))).alias("_conf_cents"),
        F.count(F.when(ok, amt)).alias("_conf_n"),
        F.coalesce(F.sum("_fee"), F.lit(0.0)).alias("_fees"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("_vol"),
        F.count_if(hv).alias("_hv"),
        F.coalesce(F.sum(F.when(hv, amt)), F.lit(0.0)).alias("_hv_vol"),
        F.count_if(F.col("_bad")).alias("_failed"),
        F.count_if(flagged).alias("_flagged"))


def sender_days(df: DataFrame, by: Sequence[str] = (), amount_col: str = AMOUNT, status_col: str = STATUS,
                fee_col: str = FEE, user_col: str = USER, timestamp_col: str = TIME) -> DataFrame:
    """Rows collapsed to one per group, day and sender (nulls included): count and sum of amounts.

    Daily volume, daily active senders and per-sender totals all derive from
    this grain, which a hot wallet reaches after map-side partial aggregation.
    """
    by = list(by)
    r = _roles(df, by, amount_col, status_col, fee_col, user_col, timestamp_col)
    return r.groupBy(*by, "_day", "_user").agg(F.count("_amt").alias("_c"), F.sum("_amt").alias("_s"))


TXN_NAMES = {"median": "median_transaction_usd", "p95": "p95_transaction_usd", "p99": "p99_transaction_usd"}


def _transaction_columns(qs: Mapping[str, float]) -> list[Column]:
    cols = [F.col("_n").alias("total_transactions"), F.col("_conf").alias("confirmed_transactions"),
            round_half_even(F.lit(100.0) * F.col("_conf") / F.greatest(F.col("_n"), F.lit(1)), R2)
            .alias("success_rate_pct"),
            round_half_even("_conf_vol", R2).alias("total_volume_usd"),
            mean_cents_half_even(F.col("_conf_cents"), F.col("_conf_n")).alias("avg_transaction_usd")]
    return cols + [round_half_even(q, R2).alias(TXN_NAMES.get(q, f"{q}_transaction_usd")) for q in qs]


def _revenue_columns() -> list[Column]:
    wow = F.when(F.col("_base") != 0, (F.col("_lastvol") / F.col("_base") - F.lit(1.0)) * F.lit(100.0))
    return [round_half_even("_fees", R2).alias("total_fee_revenue_usd"),
            round_half_even("_vol", R2).alias("total_volume_usd"),
            round_half_even(floored_ratio("_fees", "_vol") * F.lit(100.0), 4).alias("fee_revenue_pct"),
            mean_cents_half_even(F.col("_dated_cents"), F.col("_days")).alias("avg_daily_volume_usd"),
            round_half_even("_peak", R2).alias("peak_daily_volume_usd"),
            round_half_even(wow, R2).alias("wow_volume_growth_pct"),
            F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("days_analyzed")]


def _compliance_columns() -> list[Column]:
    n = F.greatest(F.col("_n"), F.lit(1))
    return [F.col("_hv").alias("high_value_transaction_count"),
            round_half_even("_hv_vol", R2).alias("high_value_volume_usd"),
            round_half_even(F.lit(100.0) * F.col("_hv") / n, 3).alias("high_value_pct_of_total"),
            F.col("_failed").alias("failed_transaction_count"),
            round_half_even(F.lit(100.0) * F.col("_failed") / n, 3).alias("failed_transaction_rate_pct"),
            F.col("_flagged").alias("flagged_for_review")]


def _user_columns() -> list[Column]:
    return [F.coalesce(F.col("_users"), F.lit(0)).cast("long").alias("total_unique_users"),
            round_half_even("_avg_txn", R2).alias("avg_txn_per_user"),
            round_half_even("_median", R2).alias("median_txn_per_user"),
            mean_cents_half_even(F.col("_vol_cents"), F.col("_users")).alias("avg_volume_per_user_usd"),
            round_half_even("_avg_dau", 0).alias("avg_dau"),
            F.col("_peak_dau").cast("long").alias("peak_dau"),
            round_half_even(F.lit(100.0) * F.col("top_sum") / F.greatest(F.col("all_sum"), F.lit(1.0)), R2)
            .alias("power_users_top_10pct_volume_pct")]


def _distribution(df: DataFrame, by: list[str], amount_col: str, status_col: str, qs: Mapping[str, float],
                  approximate: bool) -> DataFrame:
    amounts = df.where(_confirmed_flag(df, status_col)).select(*by, F.col(amount_col).alias("_amt"))
    if approximate:
        return approx_percentiles(amounts, "_amt", by, qs).drop("n")
    return exact_percentiles(amounts, "_amt", by, qs).drop("n")


def _daily_volume(df: DataFrame, by: list[str], amount_col: str, timestamp_col: str) -> DataFrame:
    """Per group and dated day: volume of all rows, summed before any shuffle; senders play no part."""
    return (df.withColumn("day", F.to_date(F.col(timestamp_col))).where(F.col("day").isNotNull())
            .groupBy(*by, "day").agg(F.coalesce(F.sum(amount_col), F.lit(0.0)).alias("volume_usd"))
            .withColumn("active_users", F.lit(None).cast("long")))


def _daily(grain: DataFrame, by: list[str]) -> DataFrame:
    """Per group and dated day: volume of all rows and distinct non-null senders."""
    return (grain.where(F.col("_day").isNotNull())
            .groupBy(*by, F.col("_day").alias("day"))
            .agg(F.coalesce(F.sum("_s"), F.lit(0.0)).alias("volume_usd"), F.count("_user").alias("active_users")))


def _daily_stats(daily: DataFrame, by: list[str]) -> DataFrame:
    """Span, mean, peak and week-over-week inputs of each group's gap-filled daily volume, and DAU."""
    d = daily.withColumn("_last", F.max("day").over(Window.partitionBy(*by)))
    stats = d.groupBy(*by).agg(
        F.min("day").alias("_first"), F.max("day").alias("_lastday"),
        F.count(F.lit(1)).alias("_active"),
        F.sum(cents("volume_usd")).alias("_dated_cents"),
        F.max("volume_usd").alias("_max"),
        F.sum(F.when(F.col("day") == F.col("_last"), F.col("volume_usd"))).alias("_lastvol"),
        F.sum(F.when(F.col("day") == F.date_sub(F.col("_last"), 7), F.col("volume_usd"))).alias("_basevol"),
        F.avg("active_users").alias("_avg_dau"), F.max("active_users").alias("_peak_dau"))
    n_days = (F.datediff("_lastday", "_first") + F.lit(1)).cast("long")
    return (stats.withColumn("_days", n_days)
                 .withColumn("_peak", F.when(F.col("_days") > F.col("_active"), F.greatest("_max", F.lit(0.0)))
                                       .otherwise(F.col("_max")))
                 .withColumn("_base", F.when(F.col("_days") >= 8, F.coalesce("_basevol", F.lit(0.0)))))


def _user_stats(grain: DataFrame, by: list[str]) -> DataFrame:
    """Per group: sender count, mean and median activity, cent total and the top-tenth share."""
    per_user = (grain.where(F.col("_user").isNotNull())
                .groupBy(*by, "_user")
                .agg(F.sum("_c").alias("txn_count"), F.coalesce(F.sum("_s"), F.lit(0.0)).alias("total_volume_usd")))
    activity = per_user.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_users"),
        F.avg("txn_count").alias("_avg_txn"),
        F.sum(cents("total_volume_usd")).alias("_vol_cents"))
    median = exact_percentiles(per_user.withColumn("_cnt", F.col("txn_count").cast("double")), "_cnt", by,
                               {"_median": 0.5}).drop("n")
    share = top_share(per_user, "total_volume_usd", by)
    out = activity
    for part in (median, share):
        out = null_safe_join(out, part, by)
    return out


def _join_all(base: DataFrame, parts: list[DataFrame], by: list[str]) -> DataFrame:
    for part in parts:
        base = null_safe_join(base, part, by)
    return base


def transaction_kpis(df: DataFrame, by: Sequence[str] = (), amount_col: str = AMOUNT,
                     status_col: str = STATUS, quantiles: Mapping[str, float] | None = None,
                     approximate: bool = False, as_of: dt.datetime | None = None,
                     with_clock: bool = True) -> DataFrame:
    """Counts, success rate and the distribution of confirmed amounts per group.

    Percentiles are exact (linear interpolation at ``(n - 1) q``) unless
    ``approximate``, which uses mergeable quantile summaries instead.
    """
    by = list(by)
    qs = dict(STANDARD_QUANTILES if quantiles is None else quantiles)
    totals = group_totals(df, by, amount_col=amount_col, status_col=status_col)
    dist = _distribution(df, by, amount_col, status_col, qs, approximate)
    cols = [*by, *_transaction_columns(qs)]
    if with_clock:
        cols.append(_clock(as_of).alias("computed_at"))
    return _join_all(totals, [dist], by).select(*cols)


def revenue_kpis(df: DataFrame, by: Sequence[str] = (), fee_col: str = FEE, amount_col: str = AMOUNT,
                 timestamp_col: str = TIME) -> DataFrame:
    """Fee revenue, take rate and daily volume statistics over all statuses, per group.

    The daily series covers every date from the group's first to last dated
    row, 0 on empty dates. Its mean, peak and week-over-week change are
    derived from the dated days alone (empty days add zeros), so no calendar
    is materialised. ``wow_volume_growth_pct`` compares the last date with
    the date seven days earlier; null under 8 dates or on a zero base.
    """
    by = list(by)
    totals = group_totals(df, by, amount_col=amount_col, fee_col=fee_col, timestamp_col=timestamp_col)
    daily = _daily_volume(df, by, amount_col, timestamp_col)
    return _join_all(totals, [_daily_stats(daily, by)], by).select(*by, *_revenue_columns())


def compliance_kpis(df: DataFrame, by: Sequence[str] = (), amount_col: str = AMOUNT, status_col: str = STATUS,
                    high_value_threshold: float = HIGH_VALUE_USD) -> DataFrame:
    """High-value, flagged and failed counts and rates over all statuses, per group.

    ``high_value_pct_of_total`` is a share of rows, not of volume.
    """
    by = list(by)
    t = group_totals(df, by, amount_col=amount_col, status_col=status_col, high_value_threshold=high_value_threshold)
    return t.select(*by, *_compliance_columns())


def user_kpis(df: DataFrame, by: Sequence[str] = (), user_col: str = USER, amount_col: str = AMOUNT,
              timestamp_col: str = TIME) -> DataFrame:
    """Per-sender activity, daily active senders and the top-tenth volume share, per group.

    The caller's columns are never modified; a group without senders has
    zero counts and null statistics.
    """
    by = list(by)
    # Several branches read the day-and-sender grain; it is computed once.
    grain = materialize(sender_days(df, by, amount_col=amount_col, user_col=user_col, timestamp_col=timestamp_col))
    groups = group_totals(df, by, amount_col=amount_col, user_col=user_col, timestamp_col=timestamp_col).select(*by)
    parts = [_user_stats(grain, by), _daily_stats(_daily(grain, by), by)]
    return _join_all(groups, parts, by).select(*by, *_user_columns())


def all_kpis(df: DataFrame, by: Sequence[str] = (), as_of: dt.datetime | None = None) -> DataFrame:
    """The four families as structs ``transaction``, ``revenue``, ``compliance``, ``users`` per group.

    One group-level aggregation, one day-and-sender pre-aggregation and one
    distribution pass feed all four families, which are then projected from
    a single joined row per group.
    """
    by = list(by)
    qs = dict(STANDARD_QUANTILES)
    totals = group_totals(df, by)
    # Several branches read the day-and-sender grain; it is computed once.
    grain = materialize(sender_days(df, by))
    parts = [_distribution(df, by, AMOUNT, STATUS, qs, False),
             _daily_stats(_daily(grain, by), by), _user_stats(grain, by)]
    j = _join_all(totals, parts, by)
    return j.select(
        *by,
        F.struct(*_transaction_columns(qs), _clock(as_of).alias("computed_at")).alias("transaction"),
        F.struct(*_revenue_columns()).alias("revenue"),
        F.struct(*_compliance_columns()).alias("compliance"),
        F.struct(*_user_columns()).alias("users"),
        _clock(as_of).alias("report_generated_at"))


def _period_totals(df: DataFrame, by: Sequence[str], start: dt.date, end: dt.date,
                   amount_col: str, status_col: str) -> DataFrame:
    day = F.to_date(F.col(TIME))
    rows = df.where((day >= F.lit(start)) & (day <= F.lit(end)))
    ok = _confirmed_flag(df, status_col)
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("_conf"),
        F.coalesce(F.sum(F.when(ok, F.col(amount_col))), F.lit(0.0)).alias("_vol"))
    return agg.select(*by, "total",
                      round_half_even(F.lit(100.0) * F.col("_conf") / F.greatest(F.col("total"), F.lit(1)), R2)
                      .alias("rate"),
                      round_half_even("_vol", R2).alias("volume"))


def period_over_period(df: DataFrame, current: tuple[dt.date, dt.date], prior: tuple[dt.date, dt.date],
                       by: Sequence[str] = (), amount_col: str = AMOUNT, status_col: str = STATUS) -> DataFrame:
    """Changes in transaction KPIs from the ``prior`` to the ``current`` date range, per group.

    Changes use the rounded period figures; growth divides by
    ``max(|prior|, 1)``, so growth from 0 to 5 is 500%. A group with rows in
    only one period gets zeros for the other.
    """
    by = list(by)
    cur = _period_totals(df, by, *current, amount_col, status_col)
    pri = _period_totals(df, by, *prior, amount_col, status_col)
    for c in ("total", "rate", "volume"):
        cur = cur.withColumnRenamed(c, f"cur_{c}")
        pri = pri.withColumnRenamed(c, f"pri_{c}")
    if by:
        pri = pri.select(*[F.col(k).alias(f"_p_{k}") for k in by], "pri_total", "pri_rate", "pri_volume")
        j = cur.join(pri, on=[F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in by], how="full")
        j = j.select(*[F.coalesce(F.col(k), F.col(f"_p_{k}")).alias(k) for k in by],
                     "cur_total", "cur_rate", "cur_volume", "pri_total", "pri_rate", "pri_volume")
    else:
        j = cur.join(pri, how="left")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ("cur_total", "pri_total")}
    zd = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("cur_rate", "pri_rate", "cur_volume", "pri_volume")}
    return j.select(
        *by,
        round_half_even(zd["cur_volume"] - zd["pri_volume"], R2).alias("volume_delta_usd"),
        round_half_even(growth_pct(zd["cur_volume"], zd["pri_volume"]), R2).alias("volume_growth_pct"),
        (z["cur_total"] - z["pri_total"]).cast("long").alias("transaction_count_delta"),
        round_half_even(growth_pct(z["cur_total"], z["pri_total"]), R2).alias("transaction_count_growth_pct"),
        round_half_even(zd["cur_rate"] - zd["pri_rate"], R2).alias("success_rate_delta_pp"))


def period_changes(current: Column, prior: Column) -> list[Column]:
    """Changes between two transaction-KPI records (structs), from their rounded figures.

    A missing record counts as zero rows, rate 0 and volume 0.
    """
    cv = F.coalesce(current["total_volume_usd"], F.lit(0.0))
    pv = F.coalesce(prior["total_volume_usd"], F.lit(0.0))
    cn = F.coalesce(current["total_transactions"], F.lit(0))
    pn = F.coalesce(prior["total_transactions"], F.lit(0))
    cr = F.coalesce(current["success_rate_pct"], F.lit(0.0))
    pr = F.coalesce(prior["success_rate_pct"], F.lit(0.0))
    return [round_half_even(cv - pv, R2).alias("volume_delta_usd"),
            round_half_even(growth_pct(cv, pv), R2).alias("volume_growth_pct"),
            (cn - pn).cast("long").alias("transaction_count_delta"),
            round_half_even(growth_pct(cn, pn), R2).alias("transaction_count_growth_pct"),
            round_half_even(cr - pr, R2).alias("success_rate_delta_pp")]


def weekly_kpi_series(df: DataFrame, start: dt.date, amount_col: str = AMOUNT, status_col: str = STATUS) -> DataFrame:
    """Transaction KPIs per seven-day week from ``start`` with the volume change against the week before.

    Weeks run from 1 to the last week holding a dated row; empty weeks are
    included with zeros. The series has one row per week, so its window
    spans a calendar, not transactions.
    """
    day = F.to_date(F.col(TIME))
    week = (F.floor(F.datediff(day, F.lit(start)) / F.lit(7)) + F.lit(1)).cast("int")
    ok = _confirmed_flag(df, status_col)
    dated = df.where(F.col(TIME).isNotNull()).select(week.alias("week"), ok.alias("_ok"), F.col(amount_col).alias("_a"))
    dated = dated.where(F.col("week") >= 1)
    per_week = dated.groupBy("week").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("_ok").alias("_conf"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_a"))), F.lit(0.0)).alias("_vol"))
    spine = per_week.agg(F.max("week").alias("_last")).select(F.explode(F.sequence(F.lit(1), "_last")).alias("week"))
    j = spine.join(per_week, "week", "left")
    total = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long")
    vol = round_half_even(F.coalesce(F.col("_vol"), F.lit(0.0)), R2)
    rate = round_half_even(F.lit(100.0) * F.coalesce(F.col("_conf"), F.lit(0)) / F.greatest(total, F.lit(1)), R2)
    s = j.select("week", total.alias("total_transactions"), rate.alias("success_rate_pct"), vol.alias("total_volume_usd"))
    w = Window.orderBy("week")
    prev = F.lag("total_volume_usd").over(w)
    return s.select(
        "week", F.date_add(F.lit(start), (F.col("week") - F.lit(1)) * F.lit(7)).alias("week_start"),
        "total_transactions", "success_rate_pct", "total_volume_usd",
        F.when(prev.isNotNull(), round_half_even(growth_pct(F.col("total_volume_usd"), prev), R2))
        .alias("volume_growth_pct"))


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the KPI families above.
# Each template takes the grouping column list ("" for the whole table).
_CLEAN = """
WITH t AS (
  SELECT chain, from_address, status, "timestamp" AS ts, CAST("timestamp" AS DATE) AS d,
         CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amt,
         CASE WHEN isnan(gas_fee_usd) THEN NULL ELSE gas_fee_usd END AS fee
  FROM txns)
"""


def _r(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits})"


def _sel(keys: str) -> str:
    return f"{keys}, " if keys else ""


def _grp(keys: str) -> str:
    return f"GROUP BY {keys}" if keys else ""


def transaction_kpis_sql(keys: str = "", quantiles: tuple[str, ...] = ("median", "p95", "p99")) -> str:
    q = {"median": 0.5, "p95": 0.95, "p99": 0.99}
    ok = "status = 'confirmed'"
    klist = [k for k in keys.split(", ") if k]
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in klist) or "TRUE"
    ka = "".join(f"a.{k}, " for k in klist)
    pct = ", ".join(f"{_r(f'b.{n}', 2)} AS {n}_transaction_usd" for n in quantiles)
    dist = percentiles_sql("v", klist, "amt", {n: q[n] for n in quantiles})
    return _CLEAN + f"""
, v AS (SELECT {_sel(keys)}amt FROM t WHERE {ok} AND amt IS NOT NULL)
, a AS (
  SELECT {_sel(keys)}COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE {ok}) AS confirmed_transactions,
         {_r(f"CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE {ok}) / GREATEST(COUNT(*), 1)", 2)} AS success_rate_pct,
         {_r(f"COALESCE(SUM(amt) FILTER (WHERE {ok}), 0.0)", 2)} AS total_volume_usd,
         round_even(AVG(CAST(round(amt * 100, 0) AS BIGINT)) FILTER (WHERE {ok}), 0) / 100 AS avg_transaction_usd
  FROM t {_grp(keys)})
, b AS ({dist})
SELECT {ka}a.total_transactions, a.confirmed_transactions, a.success_rate_pct, a.total_volume_usd,
       a.avg_transaction_usd, {pct}
FROM a LEFT JOIN b ON {on}
"""


CHAIN_TRANSACTION_KPIS_SQL = transaction_kpis_sql("chain")
ACCOUNT_TRANSACTION_KPIS_SQL = transaction_kpis_sql("from_address", ("median", "p95"))


def compliance_kpis_sql(keys: str = "") -> str:
    hv, fl, failed = "amt >= 10000", "amt >= 50000", "status = 'failed'"
    return _CLEAN + f"""
SELECT {_sel(keys)}COUNT(*) FILTER (WHERE {hv}) AS high_value_transaction_count,
       {_r(f"COALESCE(SUM(amt) FILTER (WHERE {hv}), 0.0)", 2)} AS high_value_volume_usd,
       {_r(f"CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE {hv}) / GREATEST(COUNT(*), 1)", 3)} AS high_value_pct_of_total,
       COUNT(*) FILTER (WHERE {failed}) AS failed_transaction_count,
       {_r(f"CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE {failed}) / GREATEST(COUNT(*), 1)", 3)}
         AS failed_transaction_rate_pct,
       COUNT(*) FILTER (WHERE {fl}) AS flagged_for_review
FROM t {_grp(keys)}
"""


COMPLIANCE_KPIS_SQL = compliance_kpis_sql()
CHAIN_COMPLIANCE_KPIS_SQL = compliance_kpis_sql("chain")


def revenue_kpis_sql(keys: str = "") -> str:
    on = " AND ".join(f"x.{k} IS NOT DISTINCT FROM y.{k}" for k in keys.split(", ")) if keys else "TRUE"
    kx = f"{', '.join('x.' + k for k in keys.split(', '))}, " if keys else ""
    return _CLEAN + f"""
, dv AS (SELECT {_sel(keys)}d AS day, COALESCE(SUM(amt), 0.0) AS v FROM t WHERE ts IS NOT NULL
         {_grp(keys + (', ' if keys else '') + 'd')})
, m AS (SELECT {_sel(keys)}MIN(day) AS a, MAX(day) AS b FROM dv {_grp(keys)})
, s AS (SELECT {_sel(keys)}CAST(g.x AS DATE) AS day FROM m,
        generate_series(CAST(m.a AS TIMESTAMP), CAST(m.b AS TIMESTAMP), INTERVAL 1 DAY) AS g(x))
, f AS (SELECT {kx}x.day, COALESCE(y.v, 0.0) AS v FROM s x LEFT JOIN dv y ON {on} AND x.day = y.day)
, st AS (SELECT {_sel(keys)}COUNT(*) AS n, SUM(CAST(round(v * 100, 0) AS BIGINT)) AS sum_cents, MAX(v) AS peak, MAX(day) AS last,
                arg_max(v, day) AS lastv,
                SUM(v) FILTER (WHERE day = (SELECT MAX(z.day) FROM f z {'WHERE ' + ' AND '.join(f'z.{k} IS NOT DISTINCT FROM f.{k}' for k in keys.split(', ')) if keys else ''}) - 7) AS basev
         FROM f {_grp(keys)})
, tot AS (SELECT {_sel(keys)}COALESCE(SUM(fee), 0.0) AS fees, COALESCE(SUM(amt), 0.0) AS vol FROM t {_grp(keys)})
SELECT {kx}{_r('x.fees', 2)} AS total_fee_revenue_usd, {_r('x.vol', 2)} AS total_volume_usd,
       {_r('x.fees / GREATEST(x.vol, CAST(1 AS DOUBLE)) * 100', 4)} AS fee_revenue_pct,
       round_even(y.sum_cents / y.n, 0) / 100 AS avg_daily_volume_usd, {_r('y.peak', 2)} AS peak_daily_volume_usd,
       CASE WHEN y.n >= 8 AND COALESCE(y.basev, 0.0) <> 0 THEN {_r('(y.lastv / y.basev - 1) * 100', 2)} END
         AS wow_volume_growth_pct,
       CAST(COALESCE(y.n, 0) AS BIGINT) AS days_analyzed
FROM tot x LEFT JOIN st y ON {on}
"""


REVENUE_KPIS_SQL = revenue_kpis_sql()
CHAIN_REVENUE_KPIS_SQL = revenue_kpis_sql("chain")


def user_kpis_sql(keys: str = "") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM {{o}}.{k}" for k in keys.split(", ")) if keys else "TRUE"
    ka = f"{', '.join('g.' + k for k in keys.split(', '))}, " if keys else ""
    on_g = lambda o: " AND ".join(f"g.{k} IS NOT DISTINCT FROM {o}.{k}" for k in keys.split(", ")) if keys else "TRUE"
    return _CLEAN + f"""
, g AS (SELECT {_sel(keys)}COUNT(*) AS rows_ FROM t {_grp(keys)})
, u AS (SELECT {_sel(keys)}from_address, COUNT(amt) AS c, COALESCE(SUM(amt), 0.0) AS v FROM t
        WHERE from_address IS NOT NULL {_grp(_sel(keys) + 'from_address')})
, r AS (SELECT *, ROW_NUMBER() OVER ({part}ORDER BY v DESC) AS p,
               GREATEST(CAST(floor(COUNT(*) OVER ({part.strip()}) / 10) AS BIGINT), 1) AS k FROM u)
, a0 AS (SELECT {_sel(keys)}COUNT(*) AS users, AVG(c) AS avg_c, AVG(CAST(round(v * 100, 0) AS BIGINT)) AS avg_vc,
               SUM(v) AS all_v, SUM(v) FILTER (WHERE p <= k) AS top_v FROM r {_grp(keys)})
, md AS ({percentiles_sql("u", [k for k in keys.split(", ") if k], "CAST(c AS DOUBLE)", {"med": 0.5})})
, a AS (SELECT a0.*, md.med FROM a0 LEFT JOIN md ON {on_g("a0").replace("g.", "md.")})
, dd AS (SELECT {_sel(keys)}d, COUNT(DISTINCT from_address) AS n FROM t WHERE ts IS NOT NULL
         {_grp(_sel(keys) + 'd')})
, da AS (SELECT {_sel(keys)}AVG(n) AS avg_dau, MAX(n) AS peak FROM dd {_grp(keys)})
SELECT {ka}CAST(COALESCE(a.users, 0) AS BIGINT) AS total_unique_users, {_r('a.avg_c', 2)} AS avg_txn_per_user,
       {_r('a.med', 2)} AS median_txn_per_user, round_even(a.avg_vc, 0) / 100 AS avg_volume_per_user_usd,
       round_even(da.avg_dau, 0) AS avg_dau, CAST(da.peak AS BIGINT) AS peak_dau,
       {_r('CAST(100 AS DOUBLE) * a.top_v / GREATEST(a.all_v, CAST(1 AS DOUBLE))', 2)}
         AS power_users_top_10pct_volume_pct
FROM g LEFT JOIN a ON {on_g('a')} LEFT JOIN da ON {on_g('da')}
"""


USER_KPIS_SQL = user_kpis_sql()
CHAIN_USER_KPIS_SQL = user_kpis_sql("chain")


def period_over_period_sql(keys: str = "") -> str:
    kc = f"{', '.join('COALESCE(c.' + k + ', p.' + k + ') AS ' + k for k in keys.split(', '))}, " if keys else ""
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM p.{k}" for k in keys.split(", ")) if keys else "TRUE"
    join = "FULL OUTER JOIN" if keys else "CROSS JOIN"
    cond = f"ON {on}" if keys else ""

    def period(lo: str, hi: str) -> str:
        return f"""SELECT {_sel(keys)}COUNT(*) AS n,
                   {_r("CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE status = 'confirmed') / GREATEST(COUNT(*), 1)", 2)} AS rate,
                   {_r("COALESCE(SUM(amt) FILTER (WHERE status = 'confirmed'), 0.0)", 2)} AS vol
                   FROM t, w WHERE d BETWEEN {lo} AND {hi} {_grp(keys)}"""
    growth = lambda cur, pri: f"CAST(100 AS DOUBLE) * ({cur} - {pri}) / GREATEST(abs({pri}), CAST(1 AS DOUBLE))"
    cv, pv = "COALESCE(c.vol, 0.0)", "COALESCE(p.vol, 0.0)"
    cn, pn = "COALESCE(c.n, 0)", "COALESCE(p.n, 0)"
    cr, pr = "COALESCE(c.rate, 0.0)", "COALESCE(p.rate, 0.0)"
    return _CLEAN + f"""
, b AS (SELECT MIN(d) AS f, MAX(d) AS l FROM t)
, w AS (SELECT CAST(f + CAST(7 * (floor((l - f + 1) / 7) - 1) AS INTEGER) AS DATE) AS cs FROM b)
, c AS ({period('w.cs', 'w.cs + 6')})
, p AS ({period('w.cs - 7', 'w.cs - 1')})
SELECT {kc}{_r(f'{cv} - {pv}', 2)} AS volume_delta_usd, {_r(growth(cv, pv), 2)} AS volume_growth_pct,
       CAST({cn} - {pn} AS BIGINT) AS transaction_count_delta,
       {_r(growth(cn, pn), 2)} AS transaction_count_growth_pct,
       {_r(f'{cr} - {pr}', 2)} AS success_rate_delta_pp
FROM c {join} p {cond}
"""


PERIOD_OVER_PERIOD_SQL = period_over_period_sql()
CHAIN_PERIOD_OVER_PERIOD_SQL = period_over_period_sql("chain")

WEEKLY_KPI_SERIES_SQL = _CLEAN + f"""
, b AS (SELECT MIN(d) AS f FROM t)
, x AS (SELECT CAST(floor((t.d - b.f) / 7) AS INTEGER) + 1 AS week, status, amt FROM t, b WHERE ts IS NOT NULL)
, g AS (SELECT week, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'confirmed') AS c,
               COALESCE(SUM(amt) FILTER (WHERE status = 'confirmed'), 0.0) AS v FROM x WHERE week >= 1 GROUP BY week)
, s AS (SELECT CAST(r.w AS INTEGER) AS week FROM (SELECT MAX(week) AS m FROM g) mx, range(1, mx.m + 1) AS r(w))
, j AS (SELECT s.week, CAST(COALESCE(g.n, 0) AS BIGINT) AS n, COALESCE(g.c, 0) AS c,
               {_r('COALESCE(g.v, 0.0)', 2)} AS vol FROM s LEFT JOIN g ON s.week = g.week)
SELECT j.week, CAST(b.f + 7 * (j.week - 1) AS DATE) AS week_start, j.n AS total_transactions,
       {_r('CAST(100 AS DOUBLE) * j.c / GREATEST(j.n, 1)', 2)} AS success_rate_pct, j.vol AS total_volume_usd,
       CASE WHEN j.week > 1 THEN
         {_r('CAST(100 AS DOUBLE) * (j.vol - LAG(j.vol) OVER (ORDER BY j.week)) / GREATEST(abs(LAG(j.vol) OVER (ORDER BY j.week)), CAST(1 AS DOUBLE))', 2)}
       END AS volume_growth_pct
FROM j, b
"""
