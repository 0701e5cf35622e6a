"""clearwell: hourly payment-card clearing on Spark.

Ingests fixed-width clearing, dispute, chip and terminal files; recovers card
numbers; classifies transactions and attaches merchant deposit accounts,
issuing banks, tax rates and contactless device types; rescales loyalty
amounts; recomputes interchange fees; keeps terminal settlement batches; and
keeps a ledger of loads with missing/failed/incomplete alerts.

Every operator is a DataFrame-in, DataFrame-out function, so the same code
runs for one hourly slot, a year of backfill, or inside a Structured
Streaming ``foreachBatch``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
