"""The raw layer: one flat table per extracted feed.

Nested objects become columns named by their path and lists stay lists, so the
tables can be read without knowing how the accounting API nests its answers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..functions.nested import flatten_structs
from ..operators import installments as I
from ..sources import pages, storage
from .model import FinanceModel
from .parallel import run_all
from . import reports

log = logging.getLogger(__name__)

# Fields of the items in each paged feed.
ITEM_SCHEMAS = {
    "people": "id string, nome string, documento string, perfis array<struct<tipo_perfil: string>>, "
              "endereco struct<cidade: string, uf: string>, ativo boolean",
    "invoices": "id string, numero bigint, valor decimal(18,2), data_emissao string, status string, "
                "cliente struct<id: string, nome: string>",
    "financial_accounts": "id string, nome string, tipo string, ativo boolean",
}
LANDED_TABLES = ["categories", "pnl_tree", "cost_centers", "receivables", "payables", "contract_sales"]


def feed_items(feed_pages: DataFrame, feed: str) -> DataFrame:
    """Every item of one paged feed with its fields as columns and its JSON text."""
    items = pages.feed_page_items(feed_pages.where(F.col("feed") == feed))
    fields = F.from_json("item", ITEM_SCHEMAS[feed]).alias("fields")
    flat = flatten_structs(items.select("batch_id", "page", "item_index", "item", fields))
    return flat.withColumnsRenamed({c: c.removeprefix("fields_") for c in flat.columns})


def raw_tables(spark: SparkSession, root: str, as_of=S.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The fourteen tables; settlements are kept for recent installments that may have any."""
    m = FinanceModel(spark, root, as_of)
    recent = I.recent_installments(m.installments, as_of)
    looked_up = I.settlement_candidates(m.feeds.receivables, m.feeds.payables).join(recent, "id", "left_semi")
    return {
        **{name: getattr(m.feeds, name) for name in LANDED_TABLES},
        **{name: feed_items(m.feeds.feed_pages, name) for name in ITEM_SCHEMAS},
        "account_balances": reports.account_balance_lookup(spark, root),
        "transfers": reports.transfer_slice_merge(spark, root),
        "contracts": reports.contract_backfill(spark, root, as_of),
        "installments": recent,
        "settlements": reports.settlement_ingest(spark, root).join(
            looked_up.select(F.col("id").alias("installment_id")), "installment_id", "left_semi"
        ),
    }


def write_raw_layer(spark: SparkSession, root: str, output_root: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Write all tables into a new run folder, then make it current; returns (name, rows).

    Readers keep seeing the previous run until every table is written. Empty
    tables are written with their columns and reported as a warning.
    """
    run_id = storage.unique_name()

    def write(name: str, df: DataFrame) -> int:
        seen = Observation(f"raw:{name}")
        flatten_structs(df).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(
            f"{output_root}/runs/{run_id}/{name}")
        return int(seen.get["rows"])

    tables = raw_tables(spark, root, as_of)
    counts = run_all({name: (lambda n=name, d=df: write(n, d)) for name, df in tables.items()})
    storage.publish(spark, f"{output_root}/CURRENT", run_id)
    empty = sorted(name for name, rows in counts.items() if rows == 0)
    if empty:
        log.warning("raw layer has empty tables: %s", ", ".join(empty))
    return spark.createDataFrame(list(counts.items()), "name string, rows bigint")
