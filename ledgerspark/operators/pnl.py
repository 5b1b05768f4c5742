"""Income-statement tree, category dimension, allocation and statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.dates import month_end, month_start
from .rows import one_row

STATEMENT_ITEMS = [
    "gross_revenue", "deductions", "net_revenue", "operating_costs", "gross_profit",
    "operating_expenses", "ebitda", "financial_result", "other_non_operating", "net_income",
]
SUBTOTAL_LINES = (3, 5, 7, 10)


def pnl_tree_flatten(pnl_tree: DataFrame) -> DataFrame:
    """One row per category two levels down; the first occurrence in tree order wins.

    The order of the groups is that of ``position`` if there is such a column,
    else that of the rows as they come.
    """
    row = F.col("position") if "position" in pnl_tree.columns else F.monotonically_increasing_id()
    t = pnl_tree.select(row.alias("_row"), "description", "subitems")
    subs = t.select("_row", "description", F.posexplode("subitems").alias("_sp", "_sub"))
    cats = subs.select(
        "_row", "_sp", "description",
        F.col("_sub.description").alias("_subgroup"),
        F.posexplode("_sub.categories").alias("_cp", "_cat"),
    ).where(F.col("_cat.id").isNotNull())
    return cats.groupBy(F.col("_cat.id").alias("category_id")).agg(
        F.min_by(
            F.struct(F.col("description").alias("g"), F.col("_subgroup").alias("s")),
            F.struct("_row", "_sp", "_cp"),
        ).alias("_first")
    ).select("category_id", F.col("_first.g").alias("pnl_group"), F.col("_first.s").alias("pnl_subgroup"))


def category_dimension(categories: DataFrame, pnl_tree: DataFrame,
                       fallback: dict[str, str] | None = None) -> DataFrame:
    """Categories with statement group, subgroup and entry.

    A missing entry is filled with the smallest entry used by another category
    of the same subgroup, else from ``fallback`` keyed by subgroup label.
    """
    flat = pnl_tree_flatten(pnl_tree)
    c = categories.join(flat, categories["id"] == flat["category_id"], "left").drop("category_id")
    sub_entry = (
        c.where(F.col("pnl_entry").isNotNull() & F.col("pnl_subgroup").isNotNull())
        .groupBy(F.col("pnl_subgroup").alias("_sg"))
        .agg(F.min("pnl_entry").alias("_sub_entry"))
    )
    c = c.join(sub_entry, c["pnl_subgroup"] == sub_entry["_sg"], "left")
    mapped: Column = F.lit(None).cast("string")
    if fallback:
        m = F.create_map(*[F.lit(x) for kv in fallback.items() for x in kv])
        mapped = F.when(F.col("pnl_subgroup").isNotNull(), F.try_element_at(m, F.col("pnl_subgroup")))
    return c.select(
        "id", "name", "kind", "pnl_group", "pnl_subgroup",
        F.coalesce(F.col("pnl_entry"), F.col("_sub_entry"), mapped).alias("pnl_entry"),
    )


def pnl_shares(installments: DataFrame, category_dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Equal shares of ``total`` over category elements that have an id.

    ``share`` is the exact decimal quotient (sums of shares stay order
    independent); ``amount`` is its DOUBLE value. No such element gives one
    unmapped row with the whole amount. Columns named in ``carry`` are kept.
    """
    kept = F.filter("categories", lambda x: x["id"].isNotNull())
    n = F.coalesce(F.size(kept), F.lit(0))
    e = installments.select(
        *carry, "kind", "id", "total", "due_date", "accrual_date", n.alias("_n"),
        F.posexplode_outer(kept).alias("_pos", "_cat"),
    )
    e = e.select(
        *carry, "kind", "id", "due_date", "accrual_date",
        F.coalesce(F.col("_pos"), F.lit(0)).cast("int").alias("position"),
        F.col("_cat.id").alias("category_id"),
        (F.col("total") / F.greatest(F.col("_n"), F.lit(1))).alias("share"),
    )
    dim = category_dim.select(F.col("id").alias("_cid"), "pnl_group", "pnl_entry")
    return e.join(dim, e["category_id"] == dim["_cid"], "left").drop("_cid")


def pnl_allocation(installments: DataFrame, category_dim: DataFrame) -> DataFrame:
    return pnl_shares(installments, category_dim).select(
        "kind", "id", "position", "category_id", "pnl_group", "pnl_entry",
        F.col("share").cast("double").alias("amount"),
    )


def _group_sum(kind: str, group: str) -> Column:
    return F.coalesce(
        F.sum(F.when((F.col("kind") == kind) & (F.col("pnl_group") == group), F.col("share"))),
        F.lit(0),
    )


def _statement_aggs() -> list[Column]:
    R, P = S.RECEIVABLE, S.PAYABLE
    return [
        _group_sum(R, S.GROUP_REVENUE).alias("_gr"),
        _group_sum(P, S.GROUP_DEDUCTIONS).alias("_de"),
        _group_sum(P, S.GROUP_COSTS).alias("_co"),
        _group_sum(P, S.GROUP_EXPENSES).alias("_ex"),
        (_group_sum(R, S.GROUP_FINANCIAL) - _group_sum(P, S.GROUP_FINANCIAL)).alias("_fi"),
        (_group_sum(R, S.GROUP_OTHER) - _group_sum(P, S.GROUP_OTHER)).alias("_ot"),
    ]


def _statement_columns() -> list[Column]:
    gr, de, co, ex, fi, ot = (
        F.col(c).cast("double") for c in ("_gr", "_de", "_co", "_ex", "_fi", "_ot")
    )
    net_revenue = gr - de
    gross_profit = net_revenue - co
    ebitda = gross_profit - ex
    return [
        gr.alias("gross_revenue"), de.alias("deductions"), net_revenue.alias("net_revenue"),
        co.alias("operating_costs"), gross_profit.alias("gross_profit"),
        ex.alias("operating_expenses"), ebitda.alias("ebitda"), fi.alias("financial_result"),
        ot.alias("other_non_operating"), (ebitda + fi + ot).alias("net_income"),
    ]


def income_statement(shares: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """One row: the ten statement values for installments accrued in ``year``."""
    y0, y1 = month_start(year, 1), month_end(year, 12)
    return (
        shares.where(F.col("accrual_date").between(F.lit(y0), F.lit(y1)))
        .agg(*_statement_aggs())
        .select(*_statement_columns())
    )


def pnl_history_by_year(shares: DataFrame) -> DataFrame:
    """The statement for every accrual year present, one row per year."""
    return (
        shares.where(F.col("accrual_date").isNotNull())
        .groupBy(F.year("accrual_date").alias("year"))
        .agg(*_statement_aggs())
        .select("year", *_statement_columns())
    )


def statement_by_month(shares: DataFrame) -> DataFrame:
    """The statement for every accrual month present, one row per month."""
    return (
        shares.where(F.col("accrual_date").isNotNull())
        .groupBy(F.trunc("accrual_date", "month").alias("month"))
        .agg(*_statement_aggs())
        .select("month", *_statement_columns())
    )


def statement_lines(statement: DataFrame) -> DataFrame:
    """Ten ordered lines with subtotal flags and share of gross revenue."""
    pairs = ", ".join(f"{i + 1}, '{name}', {name}" for i, name in enumerate(STATEMENT_ITEMS))
    lines = statement.select(
        "gross_revenue",
        F.expr(f"stack(10, {pairs}) as (line, item, value)"),
    )
    base = F.when(F.col("gross_revenue") == 0, F.lit(1.0)).otherwise(F.col("gross_revenue"))
    return lines.select(
        F.col("line").cast("int").alias("line"), "item", "value",
        F.col("line").isin(list(SUBTOTAL_LINES)).alias("subtotal"),
        (F.col("value") / base * 100).alias("pct"),
    )


def yearly_sales(sales: DataFrame, year: int) -> DataFrame:
    """Sales totals of ``year`` and the year before, in one row."""
    from ..functions.dates import parse_date

    d = parse_date("sale_date")
    t = F.coalesce(F.col("total"), F.lit(0))
    return sales.agg(
        F.coalesce(F.sum(F.when(F.year(d) == year, t)), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.when(F.year(d) == year - 1, t)), F.lit(0)).alias("_p"),
    )


def rule_of_40(sales: DataFrame, statement: DataFrame, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Sales growth plus EBITDA margin, and whether it reaches 40."""
    r = one_row(yearly_sales(sales, year), statement.select("ebitda", "gross_revenue"))
    growth = F.when(F.col("_p") > 0, (F.col("_s").cast("double") / F.col("_p").cast("double") - 1) * 100)
    margin = F.when(
        F.col("gross_revenue") > 0, F.col("ebitda") / F.col("gross_revenue") * 100
    ).otherwise(F.lit(0.0))
    return r.select(growth.alias("growth"), margin.alias("margin")).select(
        "growth", "margin", (F.col("growth") + F.col("margin")).alias("score")
    ).select("growth", "margin", "score", (F.col("score") >= 40).alias("passes"))
