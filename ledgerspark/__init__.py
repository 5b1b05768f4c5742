"""Finance analytics on Spark.

Turns raw accounting feeds (receivables, payables, settlements, sales,
contracts, bank balances and paged API payloads) into a typed star schema and
computes cash position and runway, daily and monthly cash series,
recurring-revenue metrics, an income statement, rankings and what-if
scenarios. Every operator is a function from DataFrames to a DataFrame with
an explicit ``as_of`` date; nothing reads the wall clock or collects data.
"""

__all__ = ["settings"]
