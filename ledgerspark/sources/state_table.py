"""Current-state installment table that batches of landed versions are merged into.

Rows are spread over a fixed number of hash buckets of (kind, id). They are
kept as they landed and typed when read, so no value is moved or stored twice.
Layout under ``root``::

    data/<uuid>/bucket=<k>/   Parquet rows of bucket k written by one batch
    _commits/<n>.json         {"version": n, "batch_id": ..., "buckets": {k: "data/<uuid>/bucket=<k>"}}

A batch rewrites only the buckets its rows fall in (copy-on-write); the
commit file maps every bucket to the folder holding its current rows, and
becomes visible only when published by an atomic rename. A stop while writing
leaves nothing half-applied, and a batch id that already has a commit is
skipped. Merging keeps, per (kind, id), the newest version by updated_at
(NULL oldest) then created_at, completeness and landed values, which is
associative and commutative: any split or order of batches gives the same
final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import settings as S
from ..operators.installments import VERSION_COLUMNS, landed_versions, typed_versions, version_keys
from ..operators.keys import first_per_key
from . import storage

DEFAULT_BUCKETS = 64


# Tasks that may share the work on one bucket.
BUCKET_PARTS = 16


def bucket_of(buckets: int):
    return F.pmod(F.xxhash64("kind", "id"), F.lit(buckets)).cast("int")


def newest_by_bucket(versions: DataFrame, buckets: int) -> DataFrame:
    """Newest version per (kind, id) with its ``bucket``, dealt out by bucket, so that rows move once to be ranked and written."""
    part = F.pmod(F.hash("kind", "id"), F.lit(BUCKET_PARTS))
    dealt = versions.withColumns({"bucket": bucket_of(buckets), "_part": part}).repartition("bucket", "_part")
    return first_per_key(dealt, ["bucket", "_part", "kind", "id"], version_keys()).drop("_part")


class CurrentStateTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _commits(self) -> list[dict]:
        names = [n for n in storage.list_files(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        out = [storage.read_json(self.spark, f"{self.root}/_commits/{n}") for n in names]
        return sorted(out, key=lambda c: c["version"])

    def applied_batches(self) -> set[str]:
        return {c["batch_id"] for c in self._commits()}

    def _read(self, paths: list[str]) -> DataFrame | None:
        """Stored versions as they landed."""
        if not paths:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{p}" for p in paths]).select(*VERSION_COLUMNS)

    def current(self) -> DataFrame | None:
        """The typed current rows; None before any batch."""
        commits = self._commits()
        if not commits:
            return None
        return typed_versions(self._read(sorted(commits[-1]["buckets"].values())))

    def apply(self, versions: DataFrame, batch_id: str) -> bool:
        """Merge a batch of ``landed_versions`` or ``type_installments`` rows; False when already applied."""
        commits = self._commits()
        if batch_id in {c["batch_id"] for c in commits}:
            return False
        buckets = dict(commits[-1]["buckets"]) if commits else {}
        batch = versions.select(*VERSION_COLUMNS)
        touched = [r.bucket for r in batch.select(bucket_of(self.buckets).alias("bucket")).distinct().collect()]
        if not touched:
            return False
        stored = self._read([buckets[str(b)] for b in touched if str(b) in buckets])
        merged = batch if stored is None else stored.unionByName(batch)
        data = f"data/{storage.unique_name()}"
        newest_by_bucket(merged, self.buckets).write.partitionBy("bucket").parquet(f"{self.root}/{data}")
        for b in touched:
            buckets[str(b)] = f"{data}/bucket={b}"
        version = (commits[-1]["version"] + 1) if commits else 0
        storage.write_json_atomic(
            self.spark, f"{self.root}/_commits/{version:020d}.json",
            {"version": version, "batch_id": batch_id, "buckets": buckets},
        )
        return True

    def apply_landed(self, receivables: DataFrame, payables: DataFrame, batch_id: str) -> bool:
        """Merge raw landed rows of both sides as one batch."""
        sides = landed_versions(receivables, S.RECEIVABLE).unionByName(landed_versions(payables, S.PAYABLE))
        return self.apply(sides, batch_id)
