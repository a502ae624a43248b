"""The text jobs over a data folder; each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import bpe, credential_scan, curve_search, exact_search, jaccard_join, language_id, license_scan
from stockcast.llm import source_mixing, token_alignment, toxicity, training_shards
from stockcast.session import new_store_root
from stockcast.sources.tables import read_table

TOXIC_FROM = 0.7

def held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by a checksum of its id; models don't learn from these."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    items = _vectors(spark, data_dir).where(exact_search.usable(F.col("vector")))
    items = items.select("vec_id", exact_search.integer_weights(F.col("vector")).alias("vector"))
    return exact_search.exact_top_k(items.where("vec_id % 20 = 0"), items, k=20)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(bpe.encode_texts(read_table(spark, data_dir, "documents")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, in training order."""
    mix = source_mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "position")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and offending spans of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = toxicity.tag_toxicity(docs, toxicity_model(spark, docs, data_dir))
    predicted = (F.col("toxic_score") >= TOXIC_FROM).cast("int").alias("predicted")
    return tagged.select("doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"), predicted, "toxic_spans")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.fit_language_model(docs.where(~held_out() & F.col("doc_id").isNotNull()))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 5 nearest vectors by cosine of every fiftieth vector among all others."""
    items = _vectors(spark, data_dir)
    return curve_search.nearest_by_curves(items.where("vec_id % 50 = 0"), items, k=5)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fixed-stride token records in training order, stored in a folder of their own."""
    folder = new_store_root(spark, "token-shards")
    training_shards.write_shards(read_table(spark, data_dir, "documents"), folder)
    return training_shards.stored_shards(spark, folder)


def found_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, with weak candidates that complete each other."""
    found = credential_scan.find_credentials(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = credential_scan.written_out
    return found.select(
        "doc_id", *map(count, credential_scan.STRONG),
        F.sha2(written(F.col("strong")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary overlap in every document."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"))
