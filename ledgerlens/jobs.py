"""Batch jobs: each reads the ledger or experiment tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
Parquet tables (``txns``, ``txn_landing``, ``experiments``,
``exp_observations``, ``exp_looks``, ``design_grid``). Jobs that publish a
report write it as a table below the session's shared folder
(``spark.checkpoint.dir``), replacing the previous run, and return the
stored rows. Report weeks are derived from the data: seven-day weeks
counted from the first event date, the current week being the last
complete one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import aggregates as agg
from ledgerlens.operators.columns import AMOUNT, CHAIN, HASH, INGESTED, STATUS, TIME, USER
from ledgerlens.operators.filters import calendar_parts, confirmed, filter_high_value, filter_status, risk_tier
from ledgerlens.operators.ordering import asc
from ledgerlens.operators.percentiles import approx_percentiles, exact_percentiles
from ledgerlens.operators.ranking import top_by, top_share, volume_rank
from ledgerlens.operators.versions import hash_conflicts, latest_versions
from ledgerlens.operators.windows import (
    amount_quartile, amount_rank, ordered_positions, rolling_daily, sender_sequences,
)
from ledgerlens.operators.windows import cumulative_users as running_new_users
from ledgerlens.plans import experiments as exp
from ledgerlens.plans import kpis
from ledgerlens.plans import ledger_reports as ledger
from ledgerlens.plans import activity, flows, oversight, reports, robust_tests
from ledgerlens.session import run_scoped_path, work_path
from ledgerlens.sources import landing as land
from ledgerlens.sources.experiments import read_design_grid, read_experiments, read_looks, read_observations
from ledgerlens.sources.ledger import delivered_clean, load_transactions_from, persist_transactions, read_delivered
from ledgerlens.sources.sinks import replace_table, write_json_lines
from ledgerlens.streaming.tables import KeyedTable, append_new


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_transactions_from(spark, _path(tables_dir, "txns"))


def _experiment_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_experiments(spark, _path(tables_dir, "experiments")),
            read_observations(spark, _path(tables_dir, "exp_observations")))


# --- report weeks -----------------------------------------------------------------

def ledger_weeks(txns: DataFrame) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]] | None:
    """(current, prior) week: the last complete seven-day week counted from the first event date."""
    row = agg.report_period(txns).first()
    if row is None or row["period_start"] is None:
        return None
    first, last = row["period_start"], row["period_end"]
    complete = ((last - first).days + 1) // 7
    if complete < 1:
        return None
    cur_start = first + dt.timedelta(days=7 * (complete - 1))
    current = (cur_start, cur_start + dt.timedelta(days=6))
    prior = (cur_start - dt.timedelta(days=7), cur_start - dt.timedelta(days=1))
    return current, prior


def ledger_start(txns: DataFrame) -> dt.date | None:
    return agg.report_period(txns).first()["period_start"]


def observation_schedule(observations: DataFrame, period_days: int = 7) -> tuple[dt.datetime, int] | None:
    """Midnight of the first observation date, and the number of periods up to the last observation."""
    row = observations.agg(F.min("observed_at").alias("a"), F.max("observed_at").alias("b")).first()
    if row is None or row["a"] is None:
        return None
    start = dt.datetime.combine(row["a"].date(), dt.time())
    looks = int((row["b"] - start) // dt.timedelta(days=period_days)) + 1
    return start, looks


# --- loading and sinks ------------------------------------------------------------

def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics table (thirteen columns, NaN money as null), registered as view ``transactions``."""
    return _txns(spark, tables_dir)


def persist_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the analytics table partitioned by year/month/day and return it read back."""
    return persist_transactions(_txns(spark, tables_dir), work_path(spark, "stored", "transactions"), view="stored_transactions")


EXAMPLE_ADHOC_SQL = """
WITH settled AS (
  SELECT chain, to_date(timestamp) AS trade_date, amount_usd
  FROM transactions WHERE status = 'confirmed')
SELECT chain, count(*) AS txn_count, sum(amount_usd) AS volume_usd, count(DISTINCT trade_date) AS active_days
FROM settled GROUP BY chain
"""


def adhoc_sql_job(spark: SparkSession, tables_dir: str, query: str = EXAMPLE_ADHOC_SQL) -> DataFrame:
    """Load the table, then run caller-supplied SQL (CTEs included) against view ``transactions``."""
    _txns(spark, tables_dir)
    return spark.sql(query)


# --- projections and filters ------------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land.parse_timestamps(land.read_landing(spark, _path(tables_dir, "txn_landing")))


def calendar_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_parts(_txns(spark, tables_dir)).select(HASH, TIME, "year", "month", "day")


def filter_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_status(_txns(spark, tables_dir)).select(HASH, USER, CHAIN, AMOUNT, STATUS, TIME)


def filter_high_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_high_value(_txns(spark, tables_dir)).select(HASH, USER, CHAIN, STATUS, AMOUNT, TIME, "flagged")


def risk_tier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = agg.address_exposure(_txns(spark, tables_dir))
    return e.select(USER, "high_value_count", "chains_used",
                    risk_tier(F.col("high_value_count"), F.col("chains_used")).alias("risk_tier"))


def ordered_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row numbered in event-time order (null first), then hash, then arrival."""
    rows = delivered_clean(spark, _path(tables_dir, "txns")).select(HASH, TIME, INGESTED, USER, AMOUNT, STATUS)
    # Rows equal in time, hash and arrival are ordered by their other columns,
    # so the numbering is the same on every run.
    order = [asc(TIME), asc(HASH), asc(INGESTED), asc(USER), asc(AMOUNT), asc(STATUS)]
    out = ordered_positions(rows, order, pos_col="row_pos")
    return out.select("row_pos", HASH, TIME, INGESTED, USER, AMOUNT, STATUS)


# --- aggregates -------------------------------------------------------------------

def daily_chain_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_chain_volume(_txns(spark, tables_dir))


def amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = exact_percentiles(confirmed(_txns(spark, tables_dir)), AMOUNT, [CHAIN])
    return p.select(CHAIN, "n", F.col("median").alias("median_usd"), F.col("p95").alias("p95_usd"),
                    F.col("p99").alias("p99_usd"))


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = approx_percentiles(confirmed(_txns(spark, tables_dir)), AMOUNT, [CHAIN])
    return p.select(CHAIN, "n", F.col("median").alias("median_usd"), F.col("p95").alias("p95_usd"),
                    F.col("p99").alias("p99_usd"))


def daily_volume_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_volume_filled(_txns(spark, tables_dir))


def user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.user_totals(_txns(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_active_users(_txns(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_daily_active_users(_txns(spark, tables_dir))


def user_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.user_lifetime(_txns(spark, tables_dir))


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.cohort_summary(agg.user_lifetime(_txns(spark, tables_dir)))


def address_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.address_exposure(_txns(spark, tables_dir))


def report_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.report_period(_txns(spark, tables_dir))


def top_decile_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume share of the top tenth of senders (at least one), all statuses."""
    s = top_share(agg.user_totals(_txns(spark, tables_dir)), "total_volume_usd")
    return s.select(F.coalesce("members", F.lit(0)).cast("long").alias("senders"),
                    F.coalesce("k", F.lit(1)).cast("long").alias("k"),
                    F.coalesce("top_sum", F.lit(0.0)).alias("top_volume_usd"),
                    F.coalesce("all_sum", F.lit(0.0)).alias("total_volume_usd"),
                    (F.lit(100.0) * F.coalesce("top_sum", F.lit(0.0))
                     / F.greatest(F.coalesce("all_sum", F.lit(0.0)), F.lit(1.0))).alias("share_pct"))


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last day's volume against the day a week before, all statuses, unrounded.

    The gap-filled daily series has one row per calendar day, so the window
    that finds its first and last day spans a calendar.
    """
    days = agg.daily_volume_filled(_txns(spark, tables_dir))
    whole = Window.partitionBy()
    d = days.withColumn("_first", F.min("day").over(whole)).withColumn("_last", F.max("day").over(whole))
    row = d.groupBy("_first", "_last").agg(
        F.sum(F.when(F.col("day") == F.col("_last"), F.col("volume_usd"))).alias("last_day_volume_usd"),
        F.sum(F.when(F.col("day") == F.date_sub(F.col("_last"), 7), F.col("volume_usd"))).alias("_base"))
    enough = F.datediff("_last", "_first") >= 7
    return row.select(F.col("_last").alias("last_day"), "last_day_volume_usd",
                      F.when(enough, F.col("_base")).alias("base_day_volume_usd"),
                      F.when(enough & (F.col("_base") != 0),
                             (F.col("last_day_volume_usd") / F.col("_base") - F.lit(1.0)) * F.lit(100.0))
                      .alias("wow_growth_pct"))


# --- windows and rankings ---------------------------------------------------------

def rolling_chain_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = rolling_daily(agg.daily_chain_volume(_txns(spark, tables_dir)))
    return d.select("trade_date", CHAIN, "total_volume_usd", "rolling_7d_volume_usd")


def rolling_chain_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = rolling_daily(agg.daily_chain_volume(_txns(spark, tables_dir)))
    return d.select("trade_date", CHAIN, "total_volume_usd", "rolling_7d_avg_daily_usd")


def cumulative_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = agg.cohort_summary(agg.user_lifetime(_txns(spark, tables_dir)))
    return running_new_users(c).select("cohort_date", "new_users", "cumulative_users")


def top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = agg.address_exposure(_txns(spark, tables_dir))
    return top_by(e, "high_value_volume_usd").select("position", USER, "high_value_volume_usd")


def volume_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = agg.address_exposure(_txns(spark, tables_dir)).select(USER, "high_value_volume_usd")
    return volume_rank(e, "high_value_volume_usd")


def _confirmed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confirmed(_txns(spark, tables_dir)).select(HASH, USER, TIME, AMOUNT)


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_sequences(_confirmed_rows(spark, tables_dir)).select(HASH, USER, TIME, AMOUNT, "running_total_usd")


def rolling_user_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_sequences(_confirmed_rows(spark, tables_dir)).select(HASH, USER, TIME, AMOUNT, "rolling_7d_avg_usd")


def previous_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_sequences(_confirmed_rows(spark, tables_dir)).select(HASH, USER, TIME, AMOUNT, "prev_txn_usd")


def amount_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sender_sequences(_confirmed_rows(spark, tables_dir)).select(HASH, USER, TIME, AMOUNT, "amount_delta_usd")


def amount_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_rank(_confirmed_rows(spark, tables_dir)).select(HASH, USER, AMOUNT, "txn_rank_by_amount")


def amount_quartile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_quartile(_confirmed_rows(spark, tables_dir)).select(HASH, AMOUNT, "amount_quartile")


# --- ledger reports ---------------------------------------------------------------

def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return replace_table(df, work_path(spark, "published", name), view=name)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "daily_revenue", ledger.daily_revenue(_txns(spark, tables_dir)))


def daily_revenue_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "daily_revenue_by_token", ledger.daily_revenue_by_token(_txns(spark, tables_dir)))


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "user_cohorts", ledger.user_cohorts(_txns(spark, tables_dir)))


def chain_user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "chain_user_cohorts", ledger.user_cohorts(_txns(spark, tables_dir), by=[CHAIN]))


def compliance_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "compliance_risk_tiers", ledger.compliance_risk_tiers(_txns(spark, tables_dir)))


def window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "window_metrics", ledger.window_metrics(_txns(spark, tables_dir)))


# --- KPIs -------------------------------------------------------------------------

def transaction_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.transaction_kpis(_txns(spark, tables_dir))


def chain_transaction_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.transaction_kpis(_txns(spark, tables_dir), by=[CHAIN], with_clock=False)


def approx_transaction_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.transaction_kpis(_txns(spark, tables_dir), by=[CHAIN], approximate=True, with_clock=False)


def account_transaction_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.transaction_kpis(_txns(spark, tables_dir), by=[USER], quantiles={"median": 0.5, "p95": 0.95},
                                 with_clock=False)


def revenue_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.revenue_kpis(_txns(spark, tables_dir))


def chain_revenue_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.revenue_kpis(_txns(spark, tables_dir), by=[CHAIN])


def compliance_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.compliance_kpis(_txns(spark, tables_dir))


def chain_compliance_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.compliance_kpis(_txns(spark, tables_dir), by=[CHAIN])


def user_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.user_kpis(_txns(spark, tables_dir))


def chain_user_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.user_kpis(_txns(spark, tables_dir), by=[CHAIN])


def all_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPI families of the whole ledger as one record of structs."""
    return kpis.all_kpis(_txns(spark, tables_dir))


def _weeks(txns: DataFrame):
    weeks = ledger_weeks(txns)
    if weeks is None:
        raise ValueError("the ledger has no complete week")
    return weeks


def period_over_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _txns(spark, tables_dir)
    current, prior = _weeks(t)
    return kpis.period_over_period(t, current, prior)


def chain_period_over_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _txns(spark, tables_dir)
    current, prior = _weeks(t)
    return kpis.period_over_period(t, current, prior, by=[CHAIN])


def weekly_kpi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _txns(spark, tables_dir)
    return kpis.weekly_kpi_series(t, ledger_start(t))


# --- reports ----------------------------------------------------------------------

def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested weekly report record: current week, prior-week comparison and narrative."""
    t = _txns(spark, tables_dir)
    current, prior = _weeks(t)
    return reports.kpi_report(t, current, prior)


def report_narrative(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = kpi_report(spark, tables_dir)
    return r.select(F.size("narrative").alias("sentences"), "narrative")


def report_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_markdown(kpi_report(spark, tables_dir)).select("title", "markdown")


def report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as JSON lines (null fields kept), read back as text."""
    r = kpi_report(spark, tables_dir)
    return write_json_lines(r, work_path(spark, "published", "kpi_report_json"))


def _full_report(spark: SparkSession, tables_dir: str, by: list[str], name: str) -> DataFrame:
    t = _txns(spark, tables_dir)
    current, prior = _weeks(t)
    r = reports.report_markdown(reports.kpi_report(t, current, prior, by=by))
    stored = replace_table(r, work_path(spark, "published", name), view=name)
    write_json_lines(stored.drop("markdown"), work_path(spark, "published", f"{name}_json"))
    return stored.select(*by, "title", "author", "generated_at", F.col("period.start").alias("period_start"),
                         F.col("period.end").alias("period_end"), "narrative", "markdown",
                         reports.report_json(stored.drop("markdown")).alias("report_json"))


def weekly_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly report: KPI families, comparison, narrative, Markdown and a JSON file."""
    return _full_report(spark, tables_dir, [], "weekly_kpi_report")


def chain_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weekly report per chain, in one job."""
    return _full_report(spark, tables_dir, [CHAIN], "chain_reports")


# --- experiments ------------------------------------------------------------------

def arm_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.arm_statistics(read_observations(spark, _path(tables_dir, "exp_observations")))


def ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, o = _experiment_tables(spark, tables_dir)
    return _publish(spark, "ab_test_results", exp.ab_test(e, o))


def proportion_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.proportion_test(*_experiment_tables(spark, tables_dir))


def welch_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.welch_test(*_experiment_tables(spark, tables_dir))


def power_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, o = _experiment_tables(spark, tables_dir)
    return exp.power_analysis(e, o, read_design_grid(spark, _path(tables_dir, "design_grid")))


def experiment_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.experiment_decision(read_looks(spark, _path(tables_dir, "exp_looks")))


def sequential_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.sequential_test(read_looks(spark, _path(tables_dir, "exp_looks")))


def _schedule(o: DataFrame) -> tuple[dt.datetime, int]:
    sched = observation_schedule(o)
    if sched is None:
        raise ValueError("no observations")
    return sched


def weekly_looks(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, o = _experiment_tables(spark, tables_dir)
    start, looks = _schedule(o)
    return exp.weekly_looks(e, o, start, looks)


def sequential_test_from_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, o = _experiment_tables(spark, tables_dir)
    start, looks = _schedule(o)
    return exp.sequential_test_from_observations(e, o, start, looks)


# --- deliveries, landing and merges -----------------------------------------------

def transaction_hash_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hash_conflicts(read_delivered(spark, _path(tables_dir, "txns")))


def ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landing feed into a fresh ledger and quarantine; returns the ledger rows."""
    valid, bad = land.split_landing(land.read_landing(spark, _path(tables_dir, "txn_landing")))
    root = run_scoped_path(spark, "landing")
    ledger_path, quarantine_path = f"{root}/ledger", f"{root}/quarantine"
    append_new(valid, ledger_path, land.RECORD_KEY)
    append_new(bad, quarantine_path, land.RECORD_KEY)
    return spark.read.schema(valid.schema).parquet(ledger_path)


def quarantine_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    _valid, bad = land.split_landing(land.read_landing(spark, _path(tables_dir, "txn_landing")))
    return bad


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all delivered records into a fresh table keyed by hash; latest arrival wins."""
    table = KeyedTable(spark, run_scoped_path(spark, "upsert"), key=HASH, version=INGESTED)
    table.merge(delivered_clean(spark, _path(tables_dir, "txns")))
    return table.read()


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each transaction, computed without a stored table."""
    return latest_versions(delivered_clean(spark, _path(tables_dir, "txns")))


def sender_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly return rate of each acquisition cohort."""
    return ledger.cohort_retention(_txns(spark, tables_dir))


def chain_token_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily token shares of each chain's volume."""
    return ledger.token_mix(_txns(spark, tables_dir))


# --- oversight --------------------------------------------------------------------

def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drill-down total of the dashboard."""
    return oversight.dashboard_cube(read_delivered(spark, _path(tables_dir, "txns")))


def settlement_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and duration of pending transactions per chain."""
    return oversight.settlement_times(read_delivered(spark, _path(tables_dir, "txns")))


def structuring_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders who may be splitting payments to stay below the high-value threshold."""
    return oversight.structuring_alerts(read_delivered(spark, _path(tables_dir, "txns")))


def flagged_funds_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that money from transfers under review could have reached."""
    return oversight.flagged_funds_trace(read_delivered(spark, _path(tables_dir, "txns")))


def experiment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the arms of each experiment are evenly filled."""
    return oversight.experiment_balance(*_experiment_tables(spark, tables_dir))


def circular_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value transfers whose funds could be back with their sender within a day."""
    return flows.circular_transfers(read_delivered(spark, _path(tables_dir, "txns")))


def address_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the money in circulation flows towards each address."""
    return flows.address_influence(read_delivered(spark, _path(tables_dir, "txns")))


# --- activity ---------------------------------------------------------------------

def sender_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of activity per sender."""
    return activity.sender_sessions(read_delivered(spark, _path(tables_dir, "txns")))


def active_sender_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of active senders per day and count distinct senders over every span of days from these."""
    sketches = activity.daily_sender_sketches(read_delivered(spark, _path(tables_dir, "txns")))
    return activity.active_senders(replace_table(sketches, work_path(spark, "stored", "daily_senders")))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a chain's confirmed volume was unusual for the weekday."""
    return activity.volume_anomalies(read_delivered(spark, _path(tables_dir, "txns")))


# --- experiments whose metrics or looks break the usual assumptions ----------------

def rank_sum_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robust_tests.rank_sum_test(*_experiment_tables(spark, tables_dir))


def bootstrap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robust_tests.bootstrap_intervals(*_experiment_tables(spark, tables_dir))


def always_valid_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robust_tests.always_valid_test(read_looks(spark, _path(tables_dir, "exp_looks")))
