"""From raw documents to encoded training data, in stages that each write their result.

``run(spark, sf_dir)`` applies STAGES to ``documents``. A stage is a function of
(spark, docs, sf_dir); its result is written as parquet and read again as the
next one's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import bpe, mixing, passages, queries, simhash, toxicity
from holdwise.llm.tables import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects.

    The text alone decides, so rows that lack or repeat an id are judged by their own text.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    scored = toxicity.score(docs.select(text.alias("doc_id"), "text"), queries.toxicity_model(spark, sf_dir))
    toxic = scored.where("predicted = 1").select(F.col("doc_id").alias("digest")).distinct()
    return docs.join(toxic, text == F.col("digest"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = simhash.keep_one_each(docs, queries.FINGERPRINT_WORDS, queries.FINGERPRINT_DISTANCE)
    return kept.select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each long passage in the first document that holds it and cut it from the others."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixture, and the text they decode to."""
    return bpe.encode(docs, queries.word_end_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded training data from the documents of the folder ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
