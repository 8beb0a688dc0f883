"""Corpus jobs over the tables of a folder, with the settings used in production."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.llm import (
    alignment, fuzzyhash, mixing, packing, pii, quality, simhash, tokenfiles, topk, toxicity, whitening, wordpiece,
)
from tableparity.llm.labels import held_out
from tableparity.session import materialize, work_path

#: A document passes as good from this score on.
GOOD_FROM = 0.3
TOKENIZER = "word_bpe_49k.json"
PIECES = "byte_bpe_50k.tiktoken"
#: The two tokenizers that are compared with each other.
COMPARED = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Ends each document in a packed sequence.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, and whether it passes."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    docs = _table(spark, folder, "documents")
    prints = materialize(docs.select("doc_id", simhash.fingerprint_column().alias("fp")), "simhash")
    found = simhash.near_duplicates(prints)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts, a digest of the base kinds, and all spans."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data().alias("found"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(_of_kinds(*pii.BASE_KINDS)), 256).alias("base_sha256"),
                        _digest(F.col("found")).alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a training mixture takes, once for each epoch: half English, small sources favoured."""
    docs = _table(spark, folder, "documents")
    weights = {(domain, "en"): 0.5 for domain in ("note", "article", "longform")}
    mixed = mixing.mix(docs, seed=13, weights=weights)
    return mixed.select("doc_id", "lang", "source", F.col("mix_domain").alias("domain"),
                        F.col("mix_tokens").alias("tokens"), F.col("mix_epoch").alias("epoch"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), packing.tokenizer_file(TOKENIZER), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, disguised words restored."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word pieces in each document."""
    pieces = wordpiece.read_ranks(packing.tokenizer_file(PIECES))
    return _table(spark, folder, "documents").select("doc_id", wordpiece.token_count(pieces).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, components in 256ths."""
    vectors = _table(spark, folder, "embeddings").where(topk.usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_products(vectors, F.col("vec_id") % 50 == 0, 5)


def _compare_edits(pairs: Iterator[tuple[int, str, str]]) -> Iterator[tuple]:
    last_text, last_print = None, ""
    for doc_id, text, following in pairs:
        own = last_print if text is last_text else fuzzyhash.fingerprint(text)
        last_text, last_print = following, fuzzyhash.fingerprint(following)
        edited = fuzzyhash.replace_second_half(text, following)
        edited_print = fuzzyhash.fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        yield (doc_id, len(text), digest, own, edited_print, fuzzyhash.likeness(own, edited_print), fuzzyhash.likeness(own, last_print))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of its text with the second half taken from the next document."""
    return fuzzyhash.with_next_text(
        _table(spark, folder, "documents"), _compare_edits,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of each embedding, taken in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, folder, "embeddings").where(whitening.usable("embedding")).select("vec_id", steps.alias("vector"))
    white = whitening.whiten(vectors)
    each = F.arrays_zip("whitened", "explained")
    return white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", F.posexplode(each).alias("at", "one")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the token files written for training, read back from these."""
    files = work_path(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), packing.tokenizer_file(TOKENIZER), END_ID, files)
    return tokenfiles.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how usual its token pairs are in the corpus."""
    files = []
    for name in COMPARED:
        with open(packing.tokenizer_file(name), "rb") as file:
            files.append(file.read())
    documents, _ = alignment.align_tokenizers(_table(spark, folder, "documents"), *files, _sha256)
    return documents.withColumnRenamed("groups", "groups_sha256")
