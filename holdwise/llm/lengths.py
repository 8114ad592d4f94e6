"""Token totals for every context limit, from one exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm import bytelevel
from holdwise.llm.tables import written
from holdwise.session import ship_package

LENGTHS_PER_BLOCK = 1024


def encoded_lengths(docs: DataFrame, byte_tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens) of every row under a byte-level vocabulary (JSON file); null and empty texts have none."""
    ship_package(docs.sparkSession)
    with open(byte_tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = bytelevel.encoder(shared.value).ids
        for batch in batches:
            sizes = [len(ids(text)) if text else 0 for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(sizes, np.int64))], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def context_totals(lengths: DataFrame) -> DataFrame:
    """One row for every length that occurs in ``lengths`` (n_tokens), read as a context limit.

    n_docs and tokens count documents of exactly that length; docs_reaching
    and tokens_reaching those of at least that length. tokens_within is what
    remains when every document is truncated to the limit, and quantile the
    share of documents no longer than it. Between two lengths tokens_within
    grows by docs_reaching of the upper one per token, so the rows answer any
    limit. An empty table gives no rows.

    Suffix sums come in two steps, over blocks of lengths and within a block,
    so that no task reads the whole histogram.
    """
    limit = F.col("context_limit")
    histogram = (lengths.where("n_tokens is not null").groupBy(F.col("n_tokens").alias("context_limit"))
                 .agg(F.count("*").alias("n_docs"))
                 .withColumn("tokens", limit * F.col("n_docs"))
                 .withColumn("block", F.floor(limit / LENGTHS_PER_BLOCK)))
    histogram = written(histogram, "length-histogram")  # read twice below, and texts are encoded once
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select("block", F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("docs_above"),
                           F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_above"),
                           F.sum("block_docs").over(everything).alias("all_docs"),
                           F.sum("block_tokens").over(everything).alias("all_tokens"))
    suffix = Window.partitionBy("block").orderBy(limit.desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (histogram.join(blocks, "block")
            .withColumn("docs_reaching", F.sum("n_docs").over(suffix) + F.col("docs_above"))
            .withColumn("tokens_reaching", F.sum("tokens").over(suffix) + F.col("tokens_above"))
            .select("context_limit", "n_docs", "tokens", "docs_reaching", "tokens_reaching",
                    (F.col("all_tokens") - F.col("tokens_reaching") + limit * F.col("docs_reaching")).alias("tokens_within"),
                    (1 - (F.col("docs_reaching") - F.col("n_docs")) / F.col("all_docs")).alias("quantile")))
