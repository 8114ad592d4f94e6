"""The text operators applied to the whole tables of one folder.

Every function takes a Spark session and a folder with ``documents``,
``labels`` and ``pages`` as ``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import alignment, bpe, lengths, licenses, lmscore, mixing, ordermin, passages, quality, simhash, toxicity
from holdwise.llm.tables import documents, id_remainder
from holdwise.sources.tables import read_table

HELD_OUT = 2
FINGERPRINT_WORDS = 4
FINGERPRINT_DISTANCE = 4


def word_end_tokenizer() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Trained on labelled documents of three of the four parts of the id split."""
    labels = read_table(spark, root, "labels").where(id_remainder(F.col("doc_id"), 4) != HELD_OUT)
    return toxicity.train(documents(spark, root), labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the sentences to blame; held-out documents were not trained on."""
    scored = toxicity.score(documents(spark, root), toxicity_model(spark, root))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 4) == HELD_OUT).alias("held_out"),
                         "score", "predicted", "offending")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, root), FINGERPRINT_WORDS, FINGERPRINT_DISTANCE)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document holds too."""
    return passages.repeated_passages(documents(spark, root))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture with source weights 1, 2, 3 takes."""
    mix = mixing.document_copies(documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.digests(bpe.encode(documents(spark, root), word_end_tokenizer()))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality.judge(documents(spark, root))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the corpus for every context limit, and the distribution of document lengths."""
    return lengths.context_totals(lengths.encoded_lengths(documents(spark, root), byte_tokenizer()))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash fingerprint of every document, compared with an edited form and with the next document."""
    return ordermin.compare_with_edits(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; the held-out seventh was neither counted nor trained on."""
    docs = documents(spark, root)
    held_out = id_remainder(F.col("doc_id"), 7) == HELD_OUT
    return lmscore.score(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                 "train_tokens", "base_score", "score")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their pairings are."""
    return alignment.align_tokenizers(documents(spark, root), byte_tokenizer(), piece_model())


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names, by known phrases and by the wording of notices."""
    return licenses.scan(documents(spark, root))
