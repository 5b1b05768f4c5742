"""Landed page payloads of the paged feeds (people, invoices, financial accounts).

Payloads are parsed once into Spark's VARIANT type, so envelopes with
different shapes (object with ``itens``, bare list, ``{}``, HTML error pages)
are handled by built-in expressions without a schema per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import settings as S
from ..operators.keys import first_per_key

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def unique_pages(pages: DataFrame) -> DataFrame:
    """Rows sharing (feed, batch_id, page) are landed copies: keep one."""
    return pages.dropDuplicates(["feed", "batch_id", "page"])


def page_objects(pages: DataFrame) -> DataFrame:
    """Per page, the list of item objects as VARIANTs.

    A JSON array gives its object elements; an object gives the object
    elements of its ``itens`` array; anything else gives an empty list.
    """
    v = F.try_parse_json("payload")
    arr = F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.try_variant_get(v, "$.itens", "array<variant>"),
        F.array().cast("array<variant>"),
    )
    return pages.select("*", v.alias("_v")).select(
        "*", F.filter(arr, _is_object).alias("_objs")
    )


def item_variants(pages: DataFrame) -> DataFrame:
    """One row per kept item object: feed, batch_id, page, fetched_at, item_index, item (VARIANT)."""
    return page_objects(unique_pages(pages)).select(
        "feed", "batch_id", "page", "fetched_at",
        F.posexplode("_objs").alias("item_index", "item"),
    )


def feed_page_items(pages: DataFrame) -> DataFrame:
    """One row per item with its id as text and the object as JSON text."""
    return item_variants(pages).select(
        "feed", "batch_id", "page",
        F.col("item_index").cast("int").alias("item_index"),
        F.try_variant_get("item", "$.id", "string").alias("item_id"),
        F.to_json("item").alias("item"),
    )


def _declared(v: Column, path: str) -> Column:
    x = F.variant_get(v, path, "variant")
    t = F.schema_of_variant(x)
    as_text = F.try_variant_get(x, "$", "string")
    return (
        F.when(t.isin(*_INT_TYPES), F.try_variant_get(x, "$", "bigint"))
        .when((t == "STRING") & as_text.rlike(r"^-?\d+$"), as_text.try_cast("bigint"))
    )


def feed_page_audit(pages: DataFrame, default_size: int = S.DEFAULT_PAGE_SIZE,
                    sizes: dict[str, int] = S.PAGE_SIZES) -> DataFrame:
    """Per (feed, batch): declared versus landed pages and items, truncation flags."""
    p = page_objects(unique_pages(pages))
    v = F.col("_v")
    obj = _is_object(v)
    declared = F.when(
        obj,
        F.coalesce(_declared(v, "$.itens_totais"), _declared(v, "$.total_itens"),
                   _declared(v, "$.paginacao.total_itens")),
    )
    per_page = p.select("feed", "batch_id", "page", declared.alias("_d"), F.size("_objs").alias("_n"))
    size = F.lit(default_size)
    for feed, n in sizes.items():
        size = F.when(F.col("feed") == feed, F.lit(n)).otherwise(size)
    agg = per_page.groupBy("feed", "batch_id").agg(
        F.count_distinct("page").alias("pages_landed"),
        F.sum("_n").cast("bigint").alias("items_landed"),
        F.max("_d").alias("_dmax"),
        F.count_distinct(F.when(F.col("_n") == 0, F.col("page"))).alias("bad_pages"),
    )
    total = F.coalesce(F.col("_dmax"), F.col("items_landed"))
    expected = F.greatest(F.lit(1), F.ceil(total / size)).cast("bigint")
    return agg.select(
        "feed", "batch_id", "pages_landed", "items_landed",
        total.cast("bigint").alias("declared_total"),
        F.col("_dmax").isNull().alias("declared_missing"),
        expected.alias("expected_pages"),
        F.greatest(F.lit(0), expected - F.col("pages_landed")).cast("bigint").alias("missing_pages"),
        F.col("bad_pages").cast("bigint").alias("bad_pages"),
        (F.col("items_landed") < total).alias("truncated"),
    )


def latest_items(pages: DataFrame, feed: str) -> DataFrame:
    """Items of one feed, one per non-null id: latest page fetch, then page, then position."""
    items = item_variants(pages.where(F.col("feed") == feed)).withColumn(
        "_id", F.try_variant_get("item", "$.id", "string")
    ).where(F.col("_id").isNotNull())
    return first_per_key(
        items, ["_id"],
        [F.col("fetched_at").desc_nulls_last(), F.col("page").desc(), F.col("item_index").desc()],
    )


def people_dimension(pages: DataFrame) -> DataFrame:
    """Customers and suppliers from the ``people`` feed."""
    it = F.col("item")
    return latest_items(pages, "people").select(
        F.col("_id").alias("id"),
        F.try_variant_get(it, "$.nome", "string").alias("name"),
        F.try_variant_get(it, "$.documento", "string").alias("document"),
        F.try_variant_get(it, "$.ativo", "boolean").alias("active"),
        F.try_variant_get(it, "$.endereco.cidade", "string").alias("city"),
        F.try_variant_get(it, "$.endereco.uf", "string").alias("state"),
        F.transform(
            F.try_variant_get(it, "$.perfis", "array<variant>"),
            lambda x: F.try_variant_get(x, "$.tipo_perfil", "string"),
        ).alias("profiles"),
    )


def financial_accounts_dimension(pages: DataFrame) -> DataFrame:
    """Bank accounts from the ``financial_accounts`` feed, inactive ones included."""
    it = F.col("item")
    return latest_items(pages, "financial_accounts").select(
        F.col("_id").alias("id"),
        F.try_variant_get(it, "$.nome", "string").alias("name"),
        F.try_variant_get(it, "$.tipo", "string").alias("account_type"),
        F.try_variant_get(it, "$.ativo", "boolean").alias("active"),
    )


# Quoted strings of either kind with their escapes, and what stands between them.
# The repeats are possessive: a backtracking one would nest a call per character of a long quote.
_LITERAL_PARTS = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++|['"]"""

# All fields that items of the landed feeds have.
ITEM_TYPE = (
    "struct<id:string,nome:string,documento:string,ativo:boolean,tipo:string,"
    "perfis:array<struct<tipo_perfil:string>>,endereco:struct<cidade:string,uf:string>,"
    "numero:bigint,valor:decimal(18,2),data_emissao:string,status:string,cliente:struct<id:string,nome:string>>"
)


def literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal style text (single quotes, None/True/False) as JSON.

    Words are replaced outside quotes only. Text in double quotes, as literals
    with an apostrophe have it, stays as it is.
    """
    def part(x: Column) -> Column:
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"\\'", "'")
        quoted = F.concat(F.lit('"'), F.regexp_replace(inner, r'(?<!\\)"', r'\\"'), F.lit('"'))
        words = x
        for literal, json_word in (("None", "null"), ("True", "true"), ("False", "false")):
            words = F.regexp_replace(words, rf"\b{literal}\b", json_word)
        return F.when(x.startswith("'") & (F.length(x) > 1), quoted).when(x.startswith('"'), x).otherwise(words)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_LITERAL_PARTS), F.lit(0)), part), "")


def coerce_nested_items(text: Column) -> Column:
    """Item list stored as text → ARRAY<VARIANT> of objects.

    JSON or literal-style text; a list gives its objects, an object with an
    ``itens`` list gives those, a single object gives itself; junk gives [].
    """
    def objects(v: Column) -> Column:
        lst = F.coalesce(
            F.try_variant_get(v, "$", "array<variant>"),
            F.try_variant_get(v, "$.itens", "array<variant>"),
            F.when(_is_object(v), F.array(v)),
        )
        return F.filter(lst, _is_object)

    direct = F.try_parse_json(text)
    fixed = F.try_parse_json(literal_to_json(text))
    return F.coalesce(objects(direct), objects(fixed), F.array().cast("array<variant>"))


def typed_items(items: Column, item_type: str = ITEM_TYPE) -> Column:
    """ARRAY<VARIANT> of objects → array of ``item_type``; fields that an object lacks are null."""
    return F.transform(items, lambda x: F.try_variant_get(x, "$", item_type))


def nested_items_repair(pages: DataFrame) -> DataFrame:
    """Per landed page: the repaired item list as typed objects, and whether text needed rewriting."""
    p = unique_pages(pages)
    return p.select(
        "feed", "batch_id", "page",
        F.try_parse_json("payload").isNull().alias("rewritten"),
        typed_items(coerce_nested_items(F.col("payload"))).alias("items"),
    ).select("*", F.size("items").alias("item_count"))
