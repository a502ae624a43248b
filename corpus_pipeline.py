"""From raw documents to a tokenised training mix, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import bpe, jaccard_join, jobs, language_id, source_mixing, toxicity
from stockcast.llm.copies import joined_on, one_of_each, with_text_key
from stockcast.llm.storage import saved
from stockcast.sources.tables import read_table


def with_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; texts without any letter go."""
    found = language_id.identify_languages(docs, jobs.language_model(docs))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def without_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    tagged = toxicity.tag_toxicity(docs, jobs.toxicity_model(spark, docs, data_dir))
    return tagged.where(F.col("toxic_score") < jobs.TOXIC_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows that agree in ``doc_id`` and text count as one document.  Different
    texts that share a ``doc_id``, or have none, are told apart by their text.
    """
    keys = ["doc_id", "text_key"]
    gone = saved(jaccard_join.similar_texts(docs).where("not is_first").select(*keys).distinct(), "texts-to-drop")
    rows = with_text_key(docs, "doc_id")
    return one_of_each(joined_on(rows, gone, keys, "left_anti"), keys).select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as the training run reads them: by target weight of their source, in training order."""
    return source_mixing.mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every text."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language", with_a_language),
    ("toxicity", without_toxicity),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
