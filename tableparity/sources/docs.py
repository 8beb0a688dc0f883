"""Profile documents: the JSON form in which profiles travel between systems.

A document is {"TABLES": {table: {column: [{MEASURE: "text", ...}]}}}. Documents received from
other systems may be in a loose form (white space, newlines and a comma before a closing brace or
bracket); that comma is dropped before parsing, outside string literals only. Parsing is Spark's
own (`try_parse_json` and `try_variant_get`), row by row inside the tasks; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableparity.schema import MEASURE_NAMES, MEASURE_TYPES, PROFILE_COLUMNS

DOC_SHAPE = "map<string,map<string,array<map<string,string>>>>"
# A string literal (kept) or a comma before a closing brace or bracket (dropped).
# Possessive, so that a long literal takes no stack.
TRAILING_COMMA = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|,\s*([}\]])'


def strict_text(body: Column) -> Column:
    """The body with commas directly before a closing brace or bracket removed."""
    return F.regexp_replace(body, TRAILING_COMMA, "$1$2")


def parse_body(body: Column) -> Column:
    """The body as the only element of a JSON array; NULL if it is not one JSON value and nothing else.

    The parser stops at the end of the first value, so text after it only shows inside an array.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), strict_text(body), F.lit("]")))
    alone = F.try_variant_get(whole, "$[0]", "variant").isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    return F.when(alone, whole)


def parse_tables(body: Column) -> Column:
    """The TABLES object of a body as map<table, map<column, array<map<measure, text>>>>, or NULL."""
    return F.try_variant_get(parse_body(body), "$[0].TABLES", DOC_SHAPE)


def _shape_ok(tables: Column) -> Column:
    bad_entry = F.exists(
        F.map_values(tables),
        lambda cols: cols.isNull()
        | F.exists(F.map_values(cols), lambda arr: arr.isNull() | F.exists(arr, lambda m: m.isNull())),
    )
    return tables.isNotNull() & ~bad_entry


def classify_docs(docs: DataFrame) -> DataFrame:
    """Each distinct document with `tables` (parsed) and `reason` (NULL when loadable).

    Reasons: 'missing' (NULL or blank body), 'unreadable' (not JSON even without trailing commas),
    'bad_shape' (JSON, but not an object holding a TABLES object of objects of arrays of objects).
    """
    once = docs.dropDuplicates(["doc_id"])
    parsed = once.select(
        "*",
        parse_body(F.col("body")).alias("__v"),
        parse_tables(F.col("body")).alias("tables"),
    )
    reason = (
        F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("missing"))
        .when(F.col("__v").isNull(), F.lit("unreadable"))
        .when(~_shape_ok(F.col("tables")), F.lit("bad_shape"))
    )
    return parsed.withColumn("reason", reason).drop("__v")


def quarantine_docs(docs: DataFrame) -> DataFrame:
    """Documents that cannot be loaded, with the reason."""
    return classify_docs(docs).where(F.col("reason").isNotNull()).select("doc_id", "run_id", "reason")


def flatten_docs(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (doc, table, column, array position, measure) of every loadable document.

    `carried` names further document columns to keep.
    """
    ok = classify_docs(docs).where(F.col("reason").isNull())
    t = ok.select("*", F.explode("tables").alias("table_name", "columns"))
    c = t.select("*", F.explode("columns").alias("column_name", "entries"))
    p = c.select("*", F.posexplode("entries").alias("position", "measures"))
    m = p.select("*", F.explode("measures").alias("measure", "value"))
    return m.select("doc_id", "run_id", "table_name", "column_name", F.col("position").cast("int"), "measure", "value",
                    *carried)


def pivot_measures(flat: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (doc, table, column) with the ten named measures as text columns.

    The greatest text wins where a measure repeats; absent measures are NULL; other names are ignored.
    """
    key = ["doc_id", "table_name", "column_name", *carried]
    wide = flat.groupBy(*key).pivot("measure", MEASURE_NAMES).agg(F.max("value"))
    return wide.select(*key, *[F.col(m).alias(m.lower()) for m in MEASURE_NAMES])


def typed_measures(wide: DataFrame) -> list[Column]:
    """The ten text measures cast to store types; values that do not cast become NULL."""
    out = []
    for name, dtype in MEASURE_TYPES.items():
        col = F.col(name)
        out.append((col if dtype.typeName() == "string" else col.try_cast(dtype)).alias(name))
    return out


def document_measures(docs: DataFrame) -> DataFrame:
    """The measures of every loadable document as text, with its run, upper-case database, schema and `received_at`."""
    meta = ("run_id", "table_database", "table_schema", "received_at")
    named = docs.withColumn("table_database", F.upper("table_database"))
    return pivot_measures(flatten_docs(named, meta), meta)


def latest_measures(measures: DataFrame, whole_tables: bool = False) -> DataFrame:
    """Typed measure rows keyed by (run, database, schema, table, column), from those of distinct documents.

    Where documents repeat a key, the latest received wins, then the larger doc id. With
    `whole_tables` the latest document replaces earlier ones of its table in full, so a column that
    only an earlier one has is gone.
    """
    table = ["run_id", "table_database", "table_schema", "table_name"]
    key = table if whole_tables else [*table, "column_name"]
    w = Window.partitionBy(*key).orderBy(F.col("received_at").desc(), F.col("doc_id").desc())
    latest = measures.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1)
    return latest.select(*table, "column_name", *typed_measures(latest), "received_at")


def load_docs(docs: DataFrame, whole_tables: bool = False) -> DataFrame:
    """The `latest_measures` of documents, of which repeated ones count once."""
    return latest_measures(document_measures(docs), whole_tables)


def measure_text(col: str) -> Column:
    """A stored measure as document text: counts as digits, decimals with their 10 places."""
    return F.col(col).cast("string")


def export_docs(store: DataFrame) -> DataFrame:
    """One strict-JSON document per stored (run, database, schema, table).

    Where a column has several rows under one key, the latest update wins.
    """
    key = ["run_id", "table_database", "table_schema", "table_name"]
    w = Window.partitionBy(*key, "column_name").orderBy(F.col("update_ts").desc_nulls_last())
    latest = store.select(PROFILE_COLUMNS).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    measures = F.create_map(*[c for m in MEASURE_NAMES for c in (F.lit(m), measure_text(m.lower()))])
    per_col = latest.select(*key, F.struct(F.col("column_name"), F.array(measures)).alias("entry"))
    per_table = per_col.groupBy(*key).agg(F.map_from_entries(F.collect_list("entry")).alias("columns"))
    doc = F.to_json(F.struct(F.create_map(F.col("table_name"), F.col("columns")).alias("TABLES")))
    return per_table.select(*key, doc.alias("doc"))

