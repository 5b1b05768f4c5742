"""Settlements (payment events) and the realized cash-flow fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import zero, sum_money
from ..functions.dates import parse_date
from ..functions.nested import first_field

SETTLEMENT_COLUMNS = [
    "id", "installment_id", "event_type", "paid_date", "gross", "net",
    "signed_gross", "created_at", "updated_at",
]


def type_settlements(raw: DataFrame) -> DataFrame:
    """Row-level typing: payment date and amount aliases, type normalized and signed."""
    gross = F.coalesce(F.col("composition.gross"), F.col("value"), F.lit(0)).cast("decimal(18,2)")
    event_type = F.upper(F.trim("event_type"))
    return raw.select(
        "id",
        "installment_id",
        event_type.alias("event_type"),
        F.coalesce(parse_date("paid_date"), parse_date("settlement_date")).alias("paid_date"),
        gross.alias("gross"),
        F.coalesce(F.col("composition.net"), zero()).cast("decimal(18,2)").alias("net"),
        F.when(event_type == S.PAYABLE, -gross).otherwise(gross).alias("signed_gross"),
        "created_at",
        "updated_at",
    )


def settlement_ingest(raw: DataFrame) -> DataFrame:
    """One row per settlement id (rows sharing an id are exact copies)."""
    return type_settlements(raw.dropDuplicates(["id"]))


def realized_flow(settlements: DataFrame, installments: DataFrame) -> DataFrame:
    """Settlements left-joined to their origin installment, dated by payment day.

    An id present on both sides yields one row per side; orphans keep NULL
    origin columns and a realized net of 0.
    """
    origin = installments.select(
        F.col("id").alias("_origin_id"),
        F.col("kind").alias("origin_kind"),
        F.col("status").alias("origin_status"),
        "due_date",
        "accrual_date",
        "party_id",
        "party_name",
        first_field(F.col("categories"), "id").alias("first_category_id"),
        first_field(F.col("categories"), "name").alias("first_category_name"),
        first_field(F.col("cost_centers"), "name").alias("first_cost_center_name"),
    )
    j = settlements.join(origin, settlements["installment_id"] == origin["_origin_id"], "left")
    realized_net = (
        F.when(F.col("origin_kind") == S.RECEIVABLE, F.col("net"))
        .when(F.col("origin_kind") == S.PAYABLE, -F.col("net"))
        .otherwise(zero())
    )
    return j.select(
        "id", "installment_id", "origin_kind", "origin_status",
        F.col("paid_date").alias("flow_date"),
        "gross", "net",
        F.col("signed_gross").alias("flow_value"),
        realized_net.alias("realized_net"),
        "due_date", "accrual_date", "party_id", "party_name",
        "first_category_id", "first_category_name", "first_cost_center_name",
        "event_type",
    )


REALIZED_COLUMNS = [
    "id", "installment_id", "origin_kind", "origin_status", "flow_date", "gross", "net",
    "flow_value", "realized_net", "due_date", "accrual_date", "party_id", "party_name",
    "first_category_id", "first_category_name", "first_cost_center_name",
]


def settlement_lookup_outcomes(candidates: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per candidate id: FOUND or EMPTY with count and gross; one ORPHAN row for the rest."""
    per_id = settlements.groupBy("installment_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gross").alias("_g")
    )
    found = candidates.join(per_id, candidates["id"] == per_id["installment_id"], "left").select(
        "id",
        F.when(F.col("_n") > 0, "FOUND").otherwise("EMPTY").alias("outcome"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("settlements"),
        F.coalesce(F.col("_g"), zero()).cast("decimal(18,2)").alias("gross_total"),
    )
    orphans = per_id.join(candidates, per_id["installment_id"] == candidates["id"], "left_anti").agg(
        F.lit(None).cast("string").alias("id"),
        F.lit("ORPHAN").alias("outcome"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("settlements"),
        sum_money(F.col("_g")).alias("gross_total"),
    )
    return found.unionByName(orphans)


def settlement_sign_check(realized: DataFrame) -> DataFrame:
    """Settlements whose own type disagrees with the origin side, or that have no origin."""
    issue = (
        F.when(F.col("origin_kind").isNull(), "ORPHAN")
        .when(F.col("event_type").isNull(), "NO_TYPE")
        .when(F.col("event_type") != F.col("origin_kind"), "MISMATCH")
    )
    return realized.select(
        "id", "origin_kind", "event_type", issue.alias("issue"), "flow_value", "realized_net"
    ).where(F.col("issue").isNotNull())


def realized_monthly_by_side(realized: DataFrame) -> DataFrame:
    """Realized cash per payment month and origin side (NULL side for orphans)."""
    return (
        realized.where(F.col("flow_date").isNotNull())
        .groupBy(F.trunc("flow_date", "month").alias("month"), "origin_kind")
        .agg(
            F.count(F.lit(1)).alias("settlements"),
            F.sum("gross").cast("decimal(18,2)").alias("gross"),
            F.sum("net").cast("decimal(18,2)").alias("net"),
        )
    )


def settlement_reconciliation(installments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each installment's paid amount against the settlements landed for it.

    Installments with nothing paid and no settlement are left out. Settlements
    are summed per installment before the join, so one with very many of them
    costs no more than any other.
    """
    per_id = settlements.groupBy(F.col("installment_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("gross").alias("_gross"), F.max("paid_date").alias("last_paid_date")
    )
    settled = F.coalesce(F.col("_gross"), zero()).cast("decimal(18,2)")
    j = installments.select("kind", "id", "paid").join(per_id, F.col("id") == F.col("_sid"), "left").where(
        (F.col("paid") != 0) | F.col("_n").isNotNull()
    )
    return j.select(
        "kind", "id", "paid",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("settlements"),
        settled.alias("settled"),
        (F.col("paid") - settled).cast("decimal(18,2)").alias("difference"),
        "last_paid_date",
        F.when(F.col("_n").isNull(), "MISSING").when(settled == F.col("paid"), "MATCHED")
        .when(settled < F.col("paid"), "UNDER").otherwise("OVER").alias("result"),
    )
