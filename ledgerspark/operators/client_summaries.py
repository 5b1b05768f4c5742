"""Clients per month as small mergeable summaries.

A Theta sketch keeps a fixed number of hashed names, whatever the number of
sales. Sketches can be united and intersected, so questions about any months are
answered from the stored summaries and the sales are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .revenue import typed_sales

# A sketch keeps 2^16 hashes, half a megabyte; up to so many clients it is exact, beyond within about 0.4%.
LOG_ENTRIES = 16


def monthly_client_summaries(sales: DataFrame) -> DataFrame:
    """``month`` and ``clients``, a sketch of the customer names with a sale in it."""
    named = typed_sales(sales).where(F.col("customer_name").isNotNull() & F.col("sale_date").isNotNull())
    return named.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.theta_sketch_agg("customer_name", LOG_ENTRIES).alias("clients"))


def client_retention(summaries: DataFrame) -> DataFrame:
    """Estimated clients in both and in either of any two months, each month with itself included."""
    later = summaries.select(F.col("month").alias("later_month"), F.col("clients").alias("later_clients"))
    # The pairs of a few hundred months are the result itself.
    pairs = summaries.join(F.broadcast(later), F.col("month") <= F.col("later_month"))
    return pairs.select(
        "month", "later_month",
        F.theta_sketch_estimate(F.theta_intersection("clients", "later_clients")).alias("shared_clients"),
        F.theta_sketch_estimate(F.theta_union("clients", "later_clients", LOG_ENTRIES)).alias("all_clients"),
    )


def clients_between(summaries: DataFrame, first_month, last_month) -> DataFrame:
    """One row: estimated number of clients with a sale in any month of a range."""
    months = F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
    return summaries.where(months).agg(F.theta_sketch_estimate(F.theta_union_agg("clients", LOG_ENTRIES)).alias("clients"))
