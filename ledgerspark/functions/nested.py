"""Helpers for arrays of {id, name} references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_field(arr: Column, field: str) -> Column:
    """The field of the first element where that field is not null."""
    return F.get(F.filter(arr, lambda x: x[field].isNotNull()), 0)[field]


def count_elements(arr: Column) -> Column:
    """Array length, 0 for a null array."""
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def any_name_in(arr: Column, names: list[str]) -> Column:
    """True when some element's name is one of ``names``."""
    return F.coalesce(F.exists(arr, lambda x: x["name"].isin(names)), F.lit(False))


def flatten_structs(df, sep: str = "_"):
    """Nested struct fields become top-level columns named by their path; arrays are kept.

    ``customer.id`` becomes ``customer_id``; the walk follows the schema, so it
    is a single projection whatever the nesting depth.
    """
    from pyspark.sql.types import StructType

    def walk(prefix: list[str], dtype):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                yield from walk(prefix + [f.name], f.dataType)
        else:
            path = ".".join(f"`{p}`" for p in prefix)
            yield F.col(path).alias(sep.join(prefix))

    return df.select(*[c for f in df.schema.fields for c in walk([f.name], f.dataType)])


def first_present(df, candidates: list[str]) -> Column:
    """First non-null among the candidate columns (dotted paths allowed) that exist in ``df``."""
    def exists(path: str) -> bool:
        t = df.schema
        for part in path.split("."):
            names = {f.name: f for f in getattr(t, "fields", [])}
            if part not in names:
                return False
            t = names[part].dataType
        return True

    present = [F.col(c) for c in candidates if exists(c)]
    if not present:
        return F.lit(None)
    return present[0] if len(present) == 1 else F.coalesce(*present)
