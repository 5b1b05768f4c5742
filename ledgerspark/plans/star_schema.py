"""Daily full refresh of the sixteen-table star schema, with a run manifest.

Every run writes all tables into a new run folder; the folder becomes the
current mart only when its manifest and the ``CURRENT`` pointer are published.
A stop at any point leaves the previous mart current and no partial table
visible; rerunning simply builds a new run folder. The manifest names the landed
folder, where reports find what the star schema does not hold.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators import dimensions as D
from ..operators import installments as I
from ..operators import settlements as ST
from ..sources import pages, storage
from .model import SUMS_FOLDER, report_sums
from .parallel import run_all
from ..sources.feeds import Feeds, feed_path, in_file_order
from ..sources.schemas import FEED_SCHEMAS
from ..operators import contracts as C, pnl

STAR_TABLES = [
    "dim_category", "dim_pnl_tree", "dim_cost_center", "dim_financial_account", "dim_person",
    "dim_calendar", "fact_balances", "fact_receivables", "fact_payables", "fact_transfers",
    "fact_sales", "fact_contracts", "fact_settlements", "fact_realized_flow",
    "fact_committed_flow", "fact_consolidated",
]


# Facts are sorted by their business date within each file, so Parquet
# row-group statistics let month and year filters skip most of a file.
SORT_KEYS = {
    "fact_receivables": "due_date", "fact_payables": "due_date", "fact_settlements": "paid_date",
    "fact_realized_flow": "flow_date", "fact_committed_flow": "flow_date", "fact_consolidated": "due_date",
}


def _write(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    if name in SORT_KEYS:
        df = df.sortWithinPartitions(SORT_KEYS[name])
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def build_star_schema(spark: SparkSession, landed_root: str, run_dir: str, as_of=S.DEFAULT_AS_OF):
    """Write the sixteen tables under ``run_dir``; returns [(name, rows)].

    The installment and settlement current states feed six tables each, so
    they are written once to a staging folder of the run and read back: later
    tables reuse the materialized rows instead of recomputing the de-duplication.
    The sums that most cash reports need are kept beside the tables.
    """
    f = Feeds(spark, landed_root)
    stage = f"{run_dir}/_staging"
    counts: list[tuple[str, int]] = []

    inst_path = f"{stage}/installments"
    I.installment_ingest(f.receivables, f.payables, as_of).write.parquet(inst_path)
    installments = spark.read.parquet(inst_path)
    set_path = f"{stage}/settlements"
    ST.settlement_ingest(f.settlements).write.parquet(set_path)
    settlements = spark.read.parquet(set_path)
    realized = ST.realized_flow(settlements, installments)
    terms = C.contract_renewal_terms(
        C.contract_backfill(f.contracts, f.contract_sales, as_of), C.contract_sales_metrics(f.contract_sales)
    )
    tables = {
        "dim_category": pnl.category_dimension(f.categories, in_file_order(f.pnl_tree)),
        "dim_pnl_tree": f.pnl_tree,
        "dim_cost_center": f.cost_centers,
        "dim_financial_account": pages.financial_accounts_dimension(f.feed_pages),
        "dim_person": pages.people_dimension(f.feed_pages),
        "dim_calendar": D.calendar_dimension(installments, settlements),
        "fact_balances": D.account_balance_lookup(f.account_balances),
        "fact_receivables": installments.where(F.col("kind") == S.RECEIVABLE),
        "fact_payables": installments.where(F.col("kind") == S.PAYABLE),
        "fact_transfers": D.transfer_slice_merge(f.transfers),
        "fact_sales": f.contract_sales,
        "fact_contracts": terms,
        "fact_settlements": settlements,
        "fact_realized_flow": realized,
        "fact_committed_flow": I.committed_flow(installments),
        "fact_consolidated": I.consolidated_ledger(installments),
    }
    written = run_all({name: (lambda n=name: _write(tables[n], f"{run_dir}/{n}", n)) for name in STAR_TABLES})
    counts.extend(written.items())
    sums = report_sums(installments, *(spark.read.parquet(f"{run_dir}/{n}") for n in ("fact_realized_flow", "dim_category")))
    run_all({name: (lambda n=name: sums[n].write.parquet(f"{run_dir}/{SUMS_FOLDER}/{n}")) for name in sums})
    return counts


def write_quality(spark: SparkSession, landed_root: str, run_dir: str) -> dict:
    """Data-quality side outputs of a refresh, written beside the tables under ``_quality``.

    - ``settlement_issues``: quarantine of settlements without origin or whose
      own type disagrees with the origin side;
    - ``date_quality``: per side, rows with unparsable non-empty date text;
    - the number of contracts backfilled from sales.
    """
    f = Feeds(spark, landed_root)
    issues = ST.settlement_sign_check(spark.read.parquet(f"{run_dir}/fact_realized_flow"))
    quarantined = _write(issues, f"{run_dir}/_quality/settlement_issues", "settlement_issues")
    dq = I.date_quality(f.receivables, f.payables)
    dq.write.parquet(f"{run_dir}/_quality/date_quality")
    bad_dates = {r["kind"]: {c: int(r[c]) for c in I.DATE_COLUMNS}
                 for r in spark.read.parquet(f"{run_dir}/_quality/date_quality").collect()}
    backfilled = spark.read.parquet(f"{run_dir}/fact_contracts").join(
        C.contract_backfill(f.contracts, f.contract_sales).where(F.col("source") == "SALES").select("id"), "id"
    ).count()
    return {"settlement_issues": quarantined, "unparsable_dates": bad_dates, "backfilled_contracts": backfilled}


def refresh_star_schema(spark: SparkSession, landed_root: str, output_root: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Build, publish and describe one refresh. Returns the manifest (name, rows, empty)."""
    started = time.time()
    run_id = storage.unique_name()
    run_dir = f"{output_root.rstrip('/')}/runs/{run_id}"
    counts = build_star_schema(spark, landed_root, run_dir, as_of)
    quality = write_quality(spark, landed_root, run_dir)
    duration = round(time.time() - started, 3)
    manifest = {
        "run_id": run_id,
        "as_of": str(as_of),
        "duration_seconds": duration,
        "landed": {
            "root": storage.full_path(spark, landed_root),
            "feeds": [name for name in FEED_SCHEMAS if storage.exists(spark, feed_path(landed_root, name))],
        },
        "tables": [{"name": n, "rows": r, "empty": r == 0} for n, r in counts],
        "empty_tables": [n for n, r in counts if r == 0],
        "quality": quality,
    }
    storage.write_json_atomic(spark, f"{run_dir}/manifest.json", manifest)
    storage.publish(spark, f"{output_root.rstrip('/')}/CURRENT", run_id)
    return read_manifest(spark, output_root)


def current_run_dir(spark: SparkSession, output_root: str) -> str | None:
    run_id = storage.read_published(spark, f"{output_root.rstrip('/')}/CURRENT")
    return None if run_id is None else f"{output_root.rstrip('/')}/runs/{run_id}"


def read_manifest(spark: SparkSession, output_root: str) -> DataFrame:
    """The published manifest of the current mart as a DataFrame (name, rows, empty)."""
    run_dir = current_run_dir(spark, output_root)
    path = f"{run_dir}/manifest.json"
    return (
        spark.read.option("multiLine", "true").json(path)
        .select(F.explode("tables").alias("t"))
        .select(F.col("t.name").alias("name"), F.col("t.rows").cast("bigint").alias("rows"),
                F.col("t.empty").alias("empty"))
    )
