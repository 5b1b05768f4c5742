"""Tables stored by month and published together.

Each month of a table is one folder of Parquet files that is never changed. What
is current is one small JSON document that names the folder of every month with
its control sums; a refresh writes only the months that changed and publishes a
new document. A stop before that leaves all tables as they were. Earlier
documents stay readable, so two refreshes can be compared.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import storage

NO_DATE = "none"

# Months that a task keeps a file open for; rows of further ones are sorted first.
OPEN_MONTHS = 120


def month_key(date: Column | str) -> Column:
    """``yyyy-MM-01`` of a date; all null dates make up one month of their own."""
    return F.coalesce(F.date_format(F.trunc(date, "month"), "yyyy-MM-dd"), F.lit(NO_DATE))


def month_date(key: str) -> dt.date | None:
    return None if key == NO_DATE else dt.date.fromisoformat(key)


class MonthlyTables:
    """All tables below ``root`` as one published refresh left them, by default the latest."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.number = storage.published_number(spark, f"{self.root}/_current") - 1 if number is None else number
        text = storage.read_published(spark, f"{self.root}/_current", self.number) if self.number >= 0 else None
        self.tables: dict[str, dict[str, dict]] = json.loads(text) if text else {}

    def months(self, name: str) -> dict[str, dict]:
        """Folder, rows, amount and control sum of each month of a table."""
        return self.tables.get(name, {})

    def read(self, name: str, schema: StructType, months: set[str] | None = None) -> DataFrame:
        """The rows of a table; with ``months``, only the folders of those are read."""
        return self.rows_of({key: m for key, m in self.months(name).items() if months is None or key in months}, schema)

    def rows_of(self, months: dict[str, dict], schema: StructType) -> DataFrame:
        """The rows of months as ``months`` or ``write`` describe them, published or not."""
        paths = [f"{self.root}/{m['path']}" for _, m in sorted(months.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, name: str, rows: DataFrame, date: Column, amount: Column) -> dict[str, dict]:
        """Write the whole new content of some months; returns what is to be published for them.

        Months without rows are left out. Each task writes its rows to a file
        per month, so rows are neither moved nor sorted to be written.
        """
        folder = f"data/{name}/{storage.unique_name()}"
        keyed = rows.withColumn("_month", month_key(date))
        self.spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS)
        keyed.write.partitionBy("_month").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(keyed.schema).parquet(f"{self.root}/{folder}")
        content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        sums = written.groupBy("_month").agg(F.count("*").alias("rows"), F.sum(amount).alias("amount"), content.alias("checksum"))
        return {r["_month"]: {"path": f"{folder}/_month={r['_month']}", "rows": r["rows"], "amount": str(r["amount"] or Decimal(0)), "checksum": r["checksum"]}
                for r in sums.collect()}

    def publish(self, changed: dict[str, tuple[set[str], dict[str, dict]]]) -> bool:
        """Put new months in place of old ones in all tables at once; False if another refresh came first."""
        tables = dict(self.tables)
        for name, (months, written) in changed.items():
            tables[name] = {k: m for k, m in self.months(name).items() if k not in months} | written
        return storage.publish(self.spark, f"{self.root}/_current", json.dumps(tables), after=self.number + 1)
