"""Receivable and payable installments: typing, current state and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.amounts import money_or_zero
from ..functions.dates import as_date, bad_date_text, parse_date
from ..functions.nested import count_elements, first_field
from .keys import first_per_key, version_order

INSTALLMENT_COLUMNS = [
    "kind", "id", "description", "status", "due_date", "accrual_date", "paid_date",
    "created_at", "updated_at", "total", "paid", "unpaid", "document_amount",
    "signed_document", "party_id", "party_name", "categories", "cost_centers",
    "category_count",
]
DATE_COLUMNS = ["due_date", "accrual_date", "paid_date"]


LANDED_COLUMNS = [
    "description", "status", "due_date", "accrual_date", "paid_date", "total", "paid", "unpaid",
    "composition", "value", "categories", "cost_centers", "party",
]


def completeness():
    """Number of landed columns that are filled: breaks ties between versions stamped alike."""
    return sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in LANDED_COLUMNS)


def tie_break():
    """All landed columns in table order: the greater value wins where versions are as complete."""
    return F.struct(*LANDED_COLUMNS)


def version_keys() -> list:
    return version_order() + [F.col("completeness").desc(), F.col("tie_break").desc()]


VERSION_COLUMNS = ["kind", "id", "created_at", "updated_at", "completeness", "tie_break"]


def landed_versions(raw: DataFrame, kind: str) -> DataFrame:
    """Landed rows of one side as they are ranked and stored: keys, stamps and one struct of all landed values.

    The struct both breaks ties and holds the values to type, so they move only once.
    """
    party = "customer" if kind == S.RECEIVABLE else "supplier"
    return raw.withColumnRenamed(party, "party").select(
        F.lit(kind).alias("kind"), "id", "created_at", "updated_at",
        completeness().alias("completeness"), tie_break().alias("tie_break"),
    )


def typed_versions(versions: DataFrame) -> DataFrame:
    """The installment columns of :func:`landed_versions` rows."""
    return versions.select(*VERSION_COLUMNS, "tie_break.*").select(*typed_columns())


def typed_columns() -> list:
    """Typing of landed columns, the party under one name, into the installment columns."""
    name = F.trim(F.col("party.name"))
    doc = F.coalesce(F.col("composition.gross"), F.col("value"), F.lit(0)).cast("decimal(18,2)")
    return [
        "kind",
        "id",
        "description",
        F.upper(F.trim("status")).alias("status"),
        *[parse_date(c).alias(c) for c in DATE_COLUMNS],
        "created_at",
        "updated_at",
        money_or_zero(F.col("total")).alias("total"),
        money_or_zero(F.col("paid")).alias("paid"),
        money_or_zero(F.col("unpaid")).alias("unpaid"),
        doc.alias("document_amount"),
        F.when(F.col("kind") == S.PAYABLE, -doc).otherwise(doc).alias("signed_document"),
        F.col("party.id").alias("party_id"),
        F.when(name != "", name).alias("party_name"),
        "categories",
        "cost_centers",
        count_elements(F.col("categories")).alias("category_count"),
        "completeness",
        "tie_break",
    ]


def type_installments(raw: DataFrame, kind: str) -> DataFrame:
    """Row-level typing of one landed side, every version kept.

    ``kind`` is ``RECEITA`` for receivables (party = customer) or ``DESPESA``
    for payables (party = supplier). ``completeness`` and ``tie_break`` keep
    the landed-version ordering keys for later merges.
    """
    return typed_versions(landed_versions(raw, kind))


def current_installments(versions: DataFrame) -> DataFrame:
    """Newest version per (kind, id), typed or not; among equal timestamps the most complete one."""
    return first_per_key(versions, ["kind", "id"], version_keys())


def overdue_flag(as_of: dt.date, exempt=S.OVERDUE_EXEMPT_STATUSES):
    """Due before ``as_of`` and not in a paid status (NULL status is not paid)."""
    return (
        F.col("due_date").isNotNull()
        & (F.col("due_date") < F.lit(as_of))
        & (F.col("status").isNull() | ~F.col("status").isin(list(exempt)))
    )


def installment_ingest(receivables: DataFrame, payables: DataFrame, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Current-state installments of both sides: typed, signed, one row per (kind, id).

    Versions are ranked on the landed columns first and only the winners are
    typed, so date parsing runs once per installment, after the shuffle.
    """
    as_of = as_date(as_of)
    landed = landed_versions(receivables, S.RECEIVABLE).unionByName(landed_versions(payables, S.PAYABLE))
    return typed_versions(current_installments(landed)).select(*INSTALLMENT_COLUMNS, overdue_flag(as_of).alias("overdue"))


def date_quality(receivables: DataFrame, payables: DataFrame) -> DataFrame:
    """Rows whose date text is non-empty but unparsable, per side and column."""
    def side(raw, kind):
        return raw.select(
            F.lit(kind).alias("kind"),
            *[F.count_if(bad_date_text(c)).alias(c) for c in DATE_COLUMNS],
        )
    return side(receivables, S.RECEIVABLE).unionByName(side(payables, S.PAYABLE))


def consolidated_ledger(installments: DataFrame) -> DataFrame:
    """Both sides in one ledger, with ``yyyy-MM`` accrual and due month keys."""
    return installments.select(
        "kind", "id", "status", "accrual_date", "due_date",
        F.date_format("accrual_date", "yyyy-MM").alias("accrual_month"),
        F.date_format("due_date", "yyyy-MM").alias("due_month"),
        "total", "unpaid", "signed_document",
    )


def committed_flow(installments: DataFrame) -> DataFrame:
    """Every installment as a scheduled flow on its due day (signed document amount)."""
    return installments.select(
        "kind", "id", "status",
        F.col("due_date").alias("flow_date"),
        F.col("signed_document").alias("flow_value"),
        "unpaid",
    )


def nested_ref_summary(installments: DataFrame) -> DataFrame:
    """First id, first name (chosen independently) and element count of both arrays."""
    c, cc = F.col("categories"), F.col("cost_centers")
    return installments.select(
        "kind", "id",
        first_field(c, "id").alias("category_id"),
        first_field(c, "name").alias("category_name"),
        count_elements(c).alias("category_count"),
        first_field(cc, "id").alias("cost_center_id"),
        first_field(cc, "name").alias("cost_center_name"),
        count_elements(cc).alias("cost_center_count"),
    )


def settlement_candidates(receivables: DataFrame, payables: DataFrame,
                          statuses=S.SETTLEMENT_LOOKUP_STATUSES) -> DataFrame:
    """Distinct installment ids (any landed version) that may have settlements."""
    def side(raw):
        return raw.where(
            F.upper(F.trim("status")).isin(list(statuses)) | (F.col("paid") > 0)
        ).select("id")
    return side(receivables).unionByName(side(payables)).where(F.col("id").isNotNull()).distinct()


def recent_installments(installments: DataFrame, as_of=S.DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Paid, or due on/after ``as_of`` − 30×months days; one row per id, receivables first."""
    as_of = as_date(as_of)
    since = as_of - dt.timedelta(days=30 * months)
    kept = installments.where(
        F.col("paid_date").isNotNull() | (F.col("due_date") >= F.lit(since))
    ).where(F.col("id").isNotNull())
    one = first_per_key(kept, ["id"], [F.when(F.col("kind") == S.RECEIVABLE, 0).otherwise(1)])
    return one.select("kind", "id", "status", "due_date", "paid_date", "total", "paid", "unpaid")


def installment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Installments that are new in ``after`` or whose status, due date or amounts moved.

    Both inputs are current states as :func:`installment_ingest` gives them.
    Adding ``unpaid_change`` to the unpaid total before gives the total after.
    """
    watched = ["status", "due_date", "total", "paid", "unpaid"]
    old = before.select("kind", "id", F.struct(*watched).alias("old"))
    j = after.select("kind", "id", F.struct(*watched).alias("new")).join(old, ["kind", "id"], "left")
    is_new = F.col("old").isNull()

    def change(amount: str):
        return (F.col(f"new.{amount}") - F.coalesce(F.col(f"old.{amount}"), F.lit(0))).cast("decimal(18,2)")

    return j.where(is_new | ~F.col("old").eqNullSafe(F.col("new"))).select(
        "kind", "id",
        F.when(is_new, "NEW").otherwise("CHANGED").alias("change"),
        F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"),
        F.col("old.due_date").alias("old_due_date"), F.col("new.due_date").alias("new_due_date"),
        change("paid").alias("paid_change"), change("unpaid").alias("unpaid_change"),
    )
