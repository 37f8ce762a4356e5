"""Stored reports replace the previous run for every reader; ad-hoc SQL sees the loaded table."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.session import work_path
from ledgerlens.sources.sinks import VERSION, new_version, read_latest, replace_table

from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("job,view", [
    (jobs.persist_transactions_job, "stored_transactions"), (jobs.daily_revenue, "daily_revenue"), (jobs.user_cohorts, "user_cohorts"),
    (jobs.compliance_risk_tiers, "compliance_risk_tiers"), (jobs.window_metrics, "window_metrics")])
def test_two_runs_leave_one_copy(spark, small_dir, job, view):
    job(spark, small_dir)
    rows = job(spark, small_dir).collect()
    assert_same_rows(spark.table(view).collect(), rows)


def test_two_read_outs_leave_one_row_per_experiment(spark, small_dir):
    jobs.ab_test(spark, small_dir)
    rows = jobs.ab_test(spark, small_dir).count()
    assert spark.table("ab_test_results").count() == rows == spark.table("ab_test_results").select("experiment").distinct().count()


def test_a_write_that_was_cut_off_is_not_read(spark):
    path = work_path(spark, "stored", new_version())
    replace_table(spark.range(20), path, view="twenty")
    spark.range(1).write.parquet(f"{path}/{VERSION}={new_version()}")
    assert read_latest(spark, path).count() == 20 == spark.table("twenty").count()
    with pytest.raises(FileNotFoundError):
        read_latest(spark, f"{path}/none")


def test_adhoc_sql_runs_on_the_loaded_table(spark, small_dir):
    found = jobs.adhoc_sql_job(spark, small_dir, """WITH big AS (SELECT * FROM transactions WHERE amount_usd >= 10000)
                                                    SELECT status, count(*) n, sum(amount_usd) v FROM big GROUP BY status""")
    want = duck(small_dir).sql("SELECT status, count(*), sum(amount_usd) FROM txns WHERE amount_usd >= 10000 AND NOT isnan(amount_usd) GROUP BY status").fetchall()
    assert len(want) > 1
    assert_same_rows(found.collect(), want)
    assert {r.chain for r in jobs.adhoc_sql_job(spark, small_dir).collect()} >= {"ethereum", "solana"}


def test_weekly_report_is_stored_once(spark, small_dir):
    jobs.weekly_kpi_report(spark, small_dir)
    report = jobs.weekly_kpi_report(spark, small_dir).collect()
    assert len(report) == 1 == spark.table("weekly_kpi_report").count() and report[0].markdown.startswith("#")
