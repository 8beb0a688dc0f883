"""Structured Streaming jobs: profiles, reconciliation and intake that keep up as data arrives.

Every query keeps its state and progress in a checkpoint folder under `spark.checkpoint.dir`, so a
restart neither loses nor double-counts input. No watermark is set: late rows are never dropped,
and what they keep (each batch's value counts, per-day totals, seen ids) is bounded by the distinct values of
batches, days, requests or documents rather than by rows. Runs use `availableNow` triggers, which process all
input present at start in bounded micro-batches and stop; a long-running deployment would use a
processing-time trigger on the same plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.functions.values import value_hash
from tableparity.operators.cells import count_cells, slots_of, stack_cells
from tableparity.operators.profile import descriptor_frame, finish_all, text_extremes
from tableparity.plans.documents import store_rows_from_docs
from tableparity.plans.profiling import seeded_store
from tableparity.session import work_path
from tableparity.sources import docs
from tableparity.sources.catalog import base_tables
from tableparity.sources.columns import schema_columns
from tableparity.sources.requests import parse_precision, path_parts
from tableparity.sources.store import ProfileStore
from tableparity.sources.warehouse import read_parquet_table

PRECISION = 3
# Size of the files that a batch takes at most; a larger file is a batch of its own.
BATCH_BYTES = 2 << 30


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table `name` in `folder` read as a file stream (new files are new input).

    Files are taken together up to `bytes_per_batch`: every batch has a fixed cost, whatever the size of its files.
    """
    schema = read_parquet_table(spark, folder, name).schema
    return (
        spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}.parquet*")
    )


def run_to_table(df: DataFrame, mode: str, checkpoint: str, target: str) -> None:
    """Run a streaming query over all available input, keeping its latest output at `target`.

    In complete mode each batch carries the whole result, so overwriting is idempotent; in append
    mode each batch is written under its batch id, so a replayed batch replaces itself.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            batch.write.mode("overwrite").parquet(f"{target}/current")
        else:
            batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (
        df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def streaming_profile(stream: DataFrame, specs, precision: int, work: str) -> DataFrame:
    """Running row, NULL and distinct counts and extremes per column; the result once caught up.

    Each batch counts its values and saves the counts under its batch id, so a replayed batch replaces itself.
    The profile comes from the saved counts alone, however many batches or restarts they took.
    """
    spark = stream.sparkSession
    counts, texts = f"{work}/counts", f"{work}/texts"

    def count(batch: DataFrame, batch_id: int) -> None:
        count_cells(stack_cells(batch, specs, precision), specs).write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
        text_extremes(batch, specs, precision).write.mode("overwrite").parquet(f"{texts}/batch={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(count)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    saved = spark.read.parquet(counts)
    slots = slots_of(specs)
    raw = [f(c).alias(c) for f, c in ((F.min, "raw_min"), (F.max, "raw_max")) if c in saved.columns]
    values = saved.groupBy("ord", "isnull", *slots).agg(F.sum("cnt").alias("cnt"), *raw)
    aggs = [F.sum("cnt").alias("n"), F.sum(F.when(~F.col("isnull"), F.col("cnt"))).alias("nn"),
            F.count_if(~F.col("isnull")).alias("distinct")]
    # Long texts are counted by digest, so the extremes of texts are kept apart.
    aggs += [c for k in slots if k not in ("r", "s") for c in (F.min(k).alias(f"min_{k}"), F.max(k).alias(f"max_{k}"))]
    if raw:
        aggs += [F.min("raw_min").alias("fmin"), F.max("raw_max").alias("fmax")]
    extremes = spark.read.parquet(texts).groupBy("ord").agg(F.min("min_s").alias("min_s"), F.max("max_s").alias("max_s"))
    rows = descriptor_frame(spark, specs, precision).join(values.groupBy("ord").agg(*aggs), "ord", "left")
    out = finish_all(rows.join(extremes, "ord", "left"), specs, precision, spark)
    return out.select("column_name", "total_tbl_row_count", "null_count", "distinct_values_count",
                      "minimum_value", "maximum_value")


def stream_profile_freight(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """A running column profile of PROD freight as loads arrive; the result after all have arrived."""
    work = work or work_path(spark, "stream-profile")
    stream = table_stream(spark, folder, "freight_prod")
    return streaming_profile(stream, schema_columns(stream), PRECISION, work)


def stream_daily_reconcile(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """QA against PROD per ship date while both tables stream in.

    Per day: rows per side, their difference, fee totals (each fee rounded to 2 places), and
    whether both sides hold the same multiset of shipment ids, decided by equal counts and equal
    sums of 60-bit per-id hashes (a multiset fingerprint) so that one aggregation suffices.
    """
    work = work or work_path(spark, "stream-reconcile")

    def side(name: str, flag: int) -> DataFrame:
        s = table_stream(spark, folder, name)
        fee = F.round(F.col("fee_amount").cast("decimal(38,10)"), 2).cast("decimal(38,2)")
        return s.select("ship_date", F.lit(flag).alias("is_prod"), fee.alias("fee"),
                        value_hash("CAST(shipment_id AS STRING)").alias("h"))

    both = side("freight_prod", 1).unionByName(side("freight_qa", 0))
    prod, qa = F.col("is_prod") == 1, F.col("is_prod") == 0
    per_day = both.groupBy("ship_date").agg(
        F.count_if(prod).alias("prod_rows"), F.count_if(qa).alias("qa_rows"),
        F.sum(F.when(prod, F.col("fee"))).alias("prod_fee_total"), F.sum(F.when(qa, F.col("fee"))).alias("qa_fee_total"),
        F.sum(F.when(prod, F.col("h"))).alias("prod_h"), F.sum(F.when(qa, F.col("h"))).alias("qa_h"),
    )
    run_to_table(per_day, "complete", f"{work}/checkpoint", f"{work}/days")
    days = spark.read.parquet(f"{work}/days/current")
    matched = (F.col("prod_rows") == F.col("qa_rows")) & F.coalesce(F.col("prod_h") == F.col("qa_h"),
                                                                     F.col("prod_h").isNull() & F.col("qa_h").isNull())
    return days.select(
        "ship_date", "prod_rows", "qa_rows", (F.col("qa_rows") - F.col("prod_rows")).alias("row_diff"),
        F.col("prod_fee_total").cast("decimal(38,2)").alias("prod_fee_total"),
        F.col("qa_fee_total").cast("decimal(38,2)").alias("qa_fee_total"),
        matched.alias("matched"),
    )


def stream_profile_requests(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Accept profiler calls as a stream: drop repeated request ids, resolve path, precision, run id."""
    work = work or work_path(spark, "stream-requests")
    tables = base_tables(read_parquet_table(spark, folder, "catalog_tables")).select(
        F.col("table_catalog").alias("table_database"), "table_schema", "table_name", F.lit(True).alias("known")
    ).dropDuplicates(["table_database", "table_schema", "table_name"])
    stream = table_stream(spark, folder, "profile_requests").dropDuplicates(["request_id"])
    db, schema, table, n = path_parts(F.col("full_table_path"))
    parsed = stream.select(
        "request_id", db.alias("table_database"), schema.alias("table_schema"), table.alias("table_name"),
        ((n == 3) & (db != "") & (schema != "") & (table != "")).alias("complete"),
        F.when((F.col("run_id").isNotNull()) & (F.col("run_id") != 0), F.col("run_id")).alias("run_id"),
        parse_precision(F.col("float_precision")).alias("float_precision"),
    )
    resolved = parsed.join(tables, ["table_database", "table_schema", "table_name"], "left")
    valid = F.col("complete") & F.coalesce(F.col("known"), F.lit(False)) & F.col("float_precision").isNotNull()
    out = resolved.select("request_id", "table_database", "table_schema", "table_name", valid.alias("valid"),
                          "run_id", "float_precision")
    run_to_table(out, "append", f"{work}/checkpoint", f"{work}/accepted")
    return spark.read.parquet(f"{work}/accepted").drop("batch")


def stream_ingest_docs(stream: DataFrame, store: ProfileStore, work: str) -> None:
    """Load documents into the store as they arrive; unreadable ones go to quarantine.

    A document id counts once, however late it is repeated. Each batch is parsed once, and its measures are logged
    under its batch id (a replay overwrites itself). Then the store partitions the batch touches are rebuilt from the
    log, so the winner of a key does not depend on arrival order and a restart upserts each document exactly once.
    """
    spark = stream.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        received = f"{work}/received/batch={batch_id}"
        batch.write.mode("overwrite").parquet(received)
        new = spark.read.schema(batch.schema).parquet(received)
        docs.quarantine_docs(new).write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        # In the order of runs, so that a later batch passes over the runs it doesn't touch.
        docs.document_measures(new).sort("run_id").write.mode("overwrite").parquet(f"{work}/log/batch={batch_id}")
        touched = new.select("run_id", F.upper("table_database").alias("table_database"), "table_schema").distinct()
        first, last = new.agg(F.min("run_id"), F.max("run_id")).first()
        logged = spark.read.parquet(f"{work}/log").drop("batch").where(F.col("run_id").between(first, last))
        again = logged.join(touched, ["run_id", "table_database", "table_schema"], "left_semi")
        store.upsert(store_rows_from_docs(docs.latest_measures(again)))

    query = (
        stream.dropDuplicates(["doc_id"]).writeStream.option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(load).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_ingest_profile_docs(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or work_path(spark, "stream-docs")
    store = seeded_store(spark, folder, "stream-docs-store")
    stream_ingest_docs(table_stream(spark, folder, "profile_docs"), store, work)
    keys = ["run_id", "table_database", "table_schema", "table_name", "column_name"]
    return store.read().join(spark.read.parquet(f"{work}/log").select(*keys), keys, "left_semi").select(
        *keys, "total_tbl_row_count", "distinct_values_count", "null_count", "minimum_value", "maximum_value",
        "average_value", "median_value", "hash_agg",
    )
