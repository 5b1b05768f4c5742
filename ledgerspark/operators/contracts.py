"""Contracts: backfill from sales, sales metrics, renewal terms and renewal gaps."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import MONEY, zero, money
from ..functions.dates import as_date, parse_date
from .revenue import typed_sales

ACTIVE, INACTIVE = "ATIVO", "INATIVO"


def contract_backfill(contracts: DataFrame, sales: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Landed contracts plus one inferred contract per contract id seen only in sales."""
    as_of = as_date(as_of)
    landed = contracts.select(
        "id", F.lit("LANDED").alias("source"), "number",
        F.upper(F.trim("status")).alias("status"),
        parse_date("start_date").alias("start_date"),
        parse_date("next_due_date").alias("next_due_date"),
        F.col("customer.id").alias("customer_id"), F.col("customer.name").alias("customer_name"),
    )
    s = typed_sales(sales).where(F.col("contract_id").isNotNull())
    missing = s.join(contracts.select(F.col("id").alias("_cid")), s["contract_id"] == F.col("_cid"), "left_anti")
    latest = F.struct(F.col("sale_date").isNull(), F.col("sale_date"), F.col("id"))
    inferred = missing.groupBy("contract_id").agg(
        F.min("sale_date").alias("start_date"),
        F.min(F.when(F.col("sale_date") >= F.lit(as_of), F.col("sale_date"))).alias("next_due_date"),
        F.max_by(F.struct("customer_id", "customer_name"), latest).alias("_c"),
    ).select(
        F.col("contract_id").alias("id"), F.lit("SALES").alias("source"), F.lit(0).alias("number"),
        F.when(F.col("next_due_date").isNotNull(), ACTIVE).otherwise(INACTIVE).alias("status"),
        "start_date", "next_due_date",
        F.col("_c.customer_id").alias("customer_id"), F.col("_c.customer_name").alias("customer_name"),
    )
    return landed.unionByName(inferred)


def contract_sales_metrics(sales: DataFrame) -> DataFrame:
    """Per contract: sale count, first/last sale, months spanned, recurring flag, renewal base.

    Sales are first reduced to one row per (contract, month), so the per-contract
    window sees at most one row per calendar month.
    """
    s = typed_sales(sales).where(F.col("contract_id").isNotNull() & F.col("sale_date").isNotNull())
    monthly = s.groupBy("contract_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total").alias("_t"),
        F.min("sale_date").alias("_first"),
        F.max_by(F.struct("sale_date", "total"), F.struct("sale_date", "id")).alias("_last"),
    )
    w = Window.partitionBy("contract_id")
    monthly = monthly.withColumn("_lm", F.max("month").over(w))
    per = monthly.groupBy("contract_id").agg(
        F.sum("_n").cast("bigint").alias("sales"),
        F.min("_first").alias("first_sale"),
        F.max_by("_last", "month").alias("_last"),
        F.max("month").alias("last_month"),
        F.min("month").alias("_fm"),
        F.coalesce(F.sum(F.when(F.col("month") >= F.add_months("_lm", -2), F.col("_t"))), F.lit(0)).alias("_t3"),
    )
    months = (F.months_between("last_month", "_fm").cast("int") + 1)
    return per.select(
        "contract_id", "sales", "first_sale",
        F.col("_last.sale_date").alias("last_sale"),
        "last_month",
        months.alias("months_billed"),
        (F.col("sales") >= 4).alias("recurring"),
        F.col("_last.total").cast(MONEY).alias("last_amount"),
        money(F.col("_t3") / F.least(F.lit(3), months)).alias("renewal_base"),
    )


def contract_renewal_terms(backfilled: DataFrame, metrics: DataFrame) -> DataFrame:
    """Contracts with sales metrics, a 12-month renewal window and eligibility."""
    j = backfilled.join(metrics, backfilled["id"] == metrics["contract_id"], "left")
    start = F.coalesce(
        F.add_months(F.col("last_month"), 1),
        F.trunc(F.add_months(F.col("next_due_date"), 1), "month"),
    )
    j = j.select(
        "id", "status", "customer_id", "next_due_date",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("months_billed", F.lit(0)).cast("int").alias("months_billed"),
        F.coalesce("recurring", F.lit(False)).alias("recurring"),
        "last_sale",
        F.coalesce("renewal_base", zero()).alias("renewal_base"),
        F.coalesce(F.col("last_sale") > F.col("next_due_date"), F.lit(False)).alias("sale_after_due"),
        start.alias("renewal_start"),
    )
    return j.withColumn("renewal_end", F.add_months("renewal_start", 11)).withColumn(
        "eligible",
        F.coalesce(
            (F.col("status") == ACTIVE) & F.col("recurring") & (F.col("renewal_base") > 0)
            & F.col("renewal_start").isNotNull(),
            F.lit(False),
        ),
    )


def eligible_contracts(terms: DataFrame, scenario: DataFrame) -> DataFrame:
    """Eligible contracts not excluded by the scenario; none when renewal is switched off.

    ``scenario`` is the snapshot of ``scenario.scenario_state``.
    """
    switch = scenario.where(F.col("item") == "RENEWAL").agg(
        F.coalesce(F.max(F.col("renewal_active").cast("int")), F.lit(1))
    ).scalar()
    excluded = scenario.where(F.col("item") == "EXCLUDED").select(F.col("id").alias("_x"))
    e = terms.where(
        F.col("eligible") & F.col("renewal_start").isNotNull() & F.col("renewal_base").isNotNull()
        & (switch == 1)
    )
    return e.join(excluded, e["id"] == excluded["_x"], "left_anti").select(
        "id", "customer_id", "renewal_start", "renewal_end", "renewal_base"
    )


def renewal_gap_detection(eligible: DataFrame, customer_unpaid: DataFrame) -> DataFrame:
    """Month each renewal starts counting, from the customer's monthly unpaid receivables.

    Renews from the start when the month before it had nothing unpaid, else from
    the first month in the window whose unpaid falls by more than half the base
    against the month before; contracts with no such month give no row.
    """
    months = eligible.select(
        "id", "customer_id", "renewal_start", "renewal_end", "renewal_base",
        F.explode(
            F.sequence(F.add_months("renewal_start", -1), "renewal_end", F.expr("interval 1 month"))
        ).alias("month"),
    )
    u = customer_unpaid.select(F.col("customer_id").alias("_c"), F.col("month").alias("_m"), F.col("unpaid").alias("_u"))
    j = months.join(u, (months["customer_id"] == u["_c"]) & (months["month"] == u["_m"]), "left")
    j = j.withColumn("u", F.coalesce(F.col("_u"), zero()))
    w = Window.partitionBy("id").orderBy("month")
    j = j.withColumn("prev", F.lag("u").over(w))
    drop = (F.col("month") >= F.col("renewal_start")) & (F.col("u") < F.col("prev") - F.col("renewal_base") / 2)
    per = j.groupBy("id", "customer_id", "renewal_start", "renewal_end", "renewal_base").agg(
        F.max(F.when(F.col("month") < F.col("renewal_start"), F.col("u"))).alias("_before"),
        F.min(F.when(drop, F.col("month"))).alias("_drop"),
    )
    renew_from = F.when(F.col("_before") == 0, F.col("renewal_start")).otherwise(F.col("_drop"))
    return per.select(
        "id", "customer_id", renew_from.alias("renew_from"), "renewal_end", "renewal_base"
    ).where(F.col("renew_from").isNotNull())


def renewal_series(intervals: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Monthly renewal inflow of ``year`` from (renew_from, renewal_end, renewal_base) intervals."""
    from .scenario import monthly_interval_sum

    return monthly_interval_sum(
        intervals, "renew_from", "renewal_end", F.col("renewal_base"), year
    ).withColumnRenamed("amount", "inflow")


def billing_gaps(terms: DataFrame, sales: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Runs of months in which a running contract was not billed, with the revenue probably missed.

    A gap lies between two billed months of an active recurring contract, or
    between its last one and the last month that ended before ``as_of``. What
    was missed is valued at the month before the gap. Sales are summed per month
    first, so a contract has a row per calendar month at most.
    """
    last_ended = F.add_months(F.trunc(F.lit(as_date(as_of)), "month"), -1)
    running = terms.where(F.col("recurring") & (F.col("status") == ACTIVE)).select(F.col("id").alias("contract_id"), "customer_id")
    billed = typed_sales(sales).where("sale_date IS NOT NULL").groupBy("contract_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("total").cast(MONEY).alias("monthly_amount"))
    following = F.lead("month").over(Window.partitionBy("contract_id").orderBy("month"))
    gaps = billed.join(running, "contract_id").select(
        "contract_id", "customer_id", "monthly_amount", following.isNotNull().alias("resumed"),
        F.add_months("month", 1).alias("from_month"), F.least(F.add_months(following, -1), last_ended).alias("to_month"),
    ).where("to_month >= from_month")
    months = (F.months_between("to_month", "from_month") + 1).cast("int")
    return gaps.select("contract_id", "customer_id", "from_month", "to_month", months.alias("gap_months"), "monthly_amount",
                       (F.col("monthly_amount") * months).cast(MONEY).alias("missed"), "resumed")
