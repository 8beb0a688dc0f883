"""Turn raw documents into packed training sequences, stage by stage.

Poor texts go first, then near-duplicates, so that the later stages work on less. Personal data is
replaced before anything is mixed or packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.llm import mixing, packing, pii, quality, simhash
from tableparity.llm.queries import END_ID, GOOD_FROM, TOKENIZER
from tableparity.session import materialize, work_tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model) >= GOOD_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, a null id last."""
    # The documents' own columns travel as one, so that none can clash with those added here.
    numbered = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row"),
                           simhash.fingerprint_column().alias("fp"))
    numbered = materialize(numbered, "near-duplicates")
    found = simhash.near_duplicates(numbered.select("doc.doc_id", "row", "fp"))
    kept = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(F.coalesce("component_id", "fp"), F.col("component_id").isNull())
        .agg(F.min("row").alias("row"))
        .select("row")
    )
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; `n_chars`, if there is one, follows the new text."""
    clean = docs.withColumn("text", pii.redacted())
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source until each has its share of the token budget."""
    return mixing.mix(docs, seed=13).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into full training sequences."""
    return packing.pack(docs, packing.tokenizer_file(TOKENIZER), END_ID)


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's output is written and read again.

    Only the last stage's output is kept.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *earlier, (_, last) = STAGES
    with work_tables(spark) as keep:
        for _, stage in earlier:
            docs = keep(stage(spark, docs, sf_dir), "corpus")
        return materialize(last(spark, docs, sf_dir), "corpus")
