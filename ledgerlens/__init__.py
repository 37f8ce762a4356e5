"""Ledger analytics on Spark.

Lazy DataFrame operators for blockchain payment ledgers and A/B tests:
daily revenue and rolling volume, acquisition cohorts, high-value risk
tiers, per-account window metrics, KPI families with period-over-period
comparison, experiment read-outs (sample sizing, proportion and Welch
tests, sequential looks), reports as nested rows, Markdown and JSON, and
streaming jobs that keep these current as records arrive.

Every operator takes and returns a DataFrame and accepts an optional
``by`` list of grouping columns, so one job answers for many chains,
accounts or experiments at once.
"""

__version__ = "0.1.0"
