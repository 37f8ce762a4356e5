"""KPI reports as rows: nested record, narrative sentences, Markdown statement and JSON lines.

A report is one row per ``by`` group (one in all for the whole ledger),
so a statement per chain or per account is one job, and nothing is
gathered on the driver. Text is built with column expressions.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import ratio_or_null
from ledgerlens.functions.text import grouped, money, percent, signed
from ledgerlens.operators.aggregates import report_period
from ledgerlens.operators.ordering import null_safe_join
from ledgerlens.plans.kpis import _clock, all_kpis, period_changes, transaction_kpis

DEFAULT_TITLE = "Weekly Ledger KPI Report"
DEFAULT_AUTHOR = "Ledger Analytics"


def kpi_report(df: DataFrame, current: tuple[dt.date, dt.date] | None = None,
               prior: tuple[dt.date, dt.date] | None = None, by: Sequence[str] = (),
               title: str = DEFAULT_TITLE, author: str = DEFAULT_AUTHOR, as_of: dt.datetime | None = None) -> DataFrame:
    """One nested report row per group: title, author, period, KPI families,
    optional period-over-period comparison and narrative.

    With ``current`` the KPIs cover those dates only; with ``prior`` as well,
    the comparison of the two ranges is added. Without ``current`` the whole
    frame is reported, as given.
    """
    by = list(by)
    day = F.to_date(F.col("timestamp"))
    cur_rows = df.where((day >= F.lit(current[0])) & (day <= F.lit(current[1]))) if current else df
    period = report_period(cur_rows, by)
    kpis = all_kpis(cur_rows, by, as_of=as_of)
    rep = null_safe_join(kpis, period, by)
    has_pop = prior is not None and current is not None
    if has_pop:
        # Both periods' transaction KPIs come from one pass grouped by period;
        # the changes are derived from those same rounded figures.
        period = (F.when((day >= F.lit(current[0])) & (day <= F.lit(current[1])), F.lit("current"))
                   .when((day >= F.lit(prior[0])) & (day <= F.lit(prior[1])), F.lit("prior")))
        tagged = df.withColumn("_period", period).where(F.col("_period").isNotNull())
        both = transaction_kpis(tagged, [*by, "_period"], with_clock=False)
        fields = [c for c in both.columns if c not in (*by, "_period")]
        packed = both.select(*by, "_period", F.struct(*fields).alias("_k"))
        cur_k = packed.where(F.col("_period") == "current").select(*by, F.col("_k").alias("current_period"))
        pri_k = packed.where(F.col("_period") == "prior").select(*by, F.col("_k").alias("prior_period"))
        keys = _groups_of(df, by)
        pop = null_safe_join(null_safe_join(keys, cur_k, by), pri_k, by)
        pop = pop.where(F.col("current_period").isNotNull() | F.col("prior_period").isNotNull())
        pop = pop.select(*by, F.struct(*period_changes(F.col("current_period"), F.col("prior_period")),
                                       "current_period", "prior_period").alias("period_over_period"))
        if by:  # a group may have rows in the prior range only
            rep = null_safe_join(pop.select(*by), rep, by)
        rep = null_safe_join(rep, pop, by)
    else:
        rep = rep.withColumn("period_over_period", F.lit(None).cast(
            "struct<volume_delta_usd:double,volume_growth_pct:double,transaction_count_delta:bigint,"
            "transaction_count_growth_pct:double,success_rate_delta_pp:double>"))
    out = rep.select(
        *by,
        F.lit(title).alias("title"), F.lit(author).alias("author"),
        _clock(as_of).alias("generated_at"),
        F.struct(F.col("period_start").alias("start"), F.col("period_end").alias("end")).alias("period"),
        F.struct("transaction", "revenue", "compliance", "users").alias("kpis"),
        "period_over_period")
    return out.withColumn("narrative", narrative(F.col("kpis"), F.col("period_over_period")))


def _groups_of(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*by).distinct() if by else df.sparkSession.range(1).select()


def narrative(kpis: Column, pop: Column) -> Column:
    """Two or three lines: what changed most on the prior period if there is one, where the money went, and how busy it was."""
    def number(family: str, name: str) -> Column:
        return F.coalesce(kpis[family][name].cast("double"), F.lit(0.0))

    def size_and_text(label: str, name: str, unit: str) -> Column:
        value = F.coalesce(pop[name], F.lit(0.0))
        return F.struct((-F.abs(value)).alias("rank"), F.concat(F.lit(f"{label} "), F.format_string(f"%+.1f{unit}", value)).alias("text"))

    moves = F.transform(F.array_sort(F.array(
        size_and_text("volume", "volume_growth_pct", "%%"), size_and_text("transactions", "transaction_count_growth_pct", "%%"),
        size_and_text("success rate", "success_rate_delta_pp", " points"))), lambda move: move["text"])
    changed = F.when(pop.isNotNull(), F.concat(
        F.lit("Changes, largest first: "), F.array_join(moves, ", "), F.lit("; in dollars "), signed(pop["volume_delta_usd"], 0, "$"), F.lit(".")))
    volume, large = number("revenue", "total_volume_usd"), number("compliance", "high_value_volume_usd")
    spent = F.concat(
        F.lit("Money: "), money(volume, 0), F.lit(" moved, "), money(large, 0), F.lit(" or "),
        percent(F.coalesce(ratio_or_null(100 * large, volume), F.lit(0.0)), 1), F.lit(" of it in high-value transfers; fees took "), money(number("revenue", "total_fee_revenue_usd"), 0),
        F.lit(" ("), percent(number("revenue", "fee_revenue_pct"), 3), F.lit(")."))
    busy = F.concat(
        F.lit("Activity: "), grouped(number("transaction", "total_transactions"), 0), F.lit(" transactions with a success rate of "),
        percent(number("transaction", "success_rate_pct"), 1), F.lit(", among them "),
        grouped(number("compliance", "high_value_transaction_count"), 0), F.lit(" of high value and "),
        grouped(number("compliance", "flagged_for_review"), 0), F.lit(" to review."))
    return F.array_compact(F.array(changed, spent, busy))


def _figure(value: Column, name: str) -> Column:
    """A record field as text, by the unit that its name ends in."""
    if name.endswith("_usd"):
        return money(value)
    if name.endswith(("_pct", "_pp")) or "_pct_" in name:
        return percent(value, 2)
    return grouped(F.coalesce(value.cast("double"), F.lit(0.0)), 2 if name.startswith(("avg", "median")) else 0)


def _record_table(record: Column, fields: Sequence[T.StructField]) -> Column:
    """A Markdown table with one row for each number in a record, named after its field."""
    rows = [F.concat(F.lit(f"| {f.name.replace('_', ' ')} | "), _figure(record[f.name], f.name), F.lit(" |"))
            for f in fields if isinstance(f.dataType, T.NumericType)]
    return F.concat_ws("\n", F.lit("| figure | value |"), F.lit("|:--|--:|"), *rows)


def report_markdown(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``markdown``: header, narrative, a table for each KPI family, and one for the comparison if there is one.

    The tables follow the KPI records, so a figure added to a family appears
    in its statement.
    """
    parts = [
        F.concat(F.lit("# "), F.col("title")),
        F.concat(F.lit("*"), F.coalesce(F.col("period.start").cast("string"), F.lit("no data")), F.lit(" – "),
                 F.coalesce(F.col("period.end").cast("string"), F.lit("no data")), F.lit("*, "), F.col("author"),
                 F.lit(", "), F.date_format("generated_at", "yyyy-MM-dd HH:mm")),
        F.array_join("narrative", " ")]
    for family in report.schema["kpis"].dataType.fields:
        parts += [F.lit(f"## {family.name.capitalize()} figures"), _record_table(F.col("kpis")[family.name], family.dataType.fields)]
    change = F.col("period_over_period")
    parts.append(F.when(change.isNotNull(), F.concat(
        F.lit("## Change on prior period\n\n"), _record_table(change, report.schema["period_over_period"].dataType.fields))))
    return report.withColumn("markdown", F.concat_ws("\n\n", *parts))


def report_json(report: DataFrame) -> Column:
    """The nested report as one JSON object, null fields kept."""
    return F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})
