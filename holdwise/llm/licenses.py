"""License notices in texts: known phrases, and an exact set-similarity join with the wording of notices.

Everything is DataFrame functions. Words of notices are ordered by how many
texts hold them, rarest first. A block of text that contains enough of a notice
must hold one of its rarest words, so all other blocks drop out while the text
is scanned; length and position bound the possible overlap before it is counted.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import written

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # once capitals are lowered
CONTAINMENT = 0.9

# Phrases that name a license by themselves, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Public wordings of license notices by SPDX-like label. At a containment of 0.9 those of
# fewer than ten different words must stand whole, so that the name of the license counts.
NOTICES = {
    "agpl-3.0": ["GNU Affero General Public License version 3"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by-4.0": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-2.0": ["licensed under the GNU General Public License, version 2"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "mit-text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["the Mozilla Public License, v. 2.0"],
}


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in small letters: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), NOT_WORD), "")


def _starts(words: Column, phrase: list[str]) -> Column:
    """Positions at which the words of ``phrase`` follow each other."""
    def here(at: Column) -> Column:
        same = F.get(words, at) == phrase[0]
        for i in range(1, len(phrase)):
            same = same & F.coalesce(F.get(words, at + i) == phrase[i], F.lit(False))
        return same

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _places(words: Column, phrases: Mapping[str, str]) -> Column:
    """(start, label) of every place of a phrase; null for texts without the first word of any."""
    def labelled(phrase: str) -> Column:
        return F.transform(_starts(words, phrase.split()), lambda at: F.struct(at.alias("start"), F.lit(phrases[phrase]).alias("label")))

    heads = F.array(*[F.lit(w) for w in sorted({phrase.split()[0] for phrase in phrases})])
    return F.when(F.arrays_overlap(words, heads), F.concat(*[labelled(phrase) for phrase in phrases]))


def _notice_sets(docs: DataFrame, notices: Mapping[str, Sequence[str]]) -> tuple[list[str], list[tuple[str, list[str]]], int]:
    """(words of all notices from rare to frequent in ``docs``, each wording as (label, its words in that order), longest wording)."""
    spark = docs.sparkSession
    wordings = [(label, text) for label, texts in notices.items() for text in texts]
    table = spark.createDataFrame(wordings, "label string, text string").select("label", words_of(F.col("text")).alias("words")).collect()
    known = sorted({w for row in table for w in row["words"]})
    held = docs.select(F.explode(F.array_intersect(F.array(*[F.lit(w) for w in known]), words_of(F.col("text")))).alias("word"))
    texts_with = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    order = sorted(known, key=lambda w: (texts_with.get(w, 0), w))
    return order, [(row["label"], sorted(set(row["words"]), key=order.index)) for row in table], max(len(row["words"]) for row in table)


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
         containment: float = CONTAINMENT) -> DataFrame:
    """Licenses named in every row of ``docs`` (doc_id, text): doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of ``phrases``; first_word and last_word are the smallest and largest
    start of one, in words from 0 (null without any). Blocks are runs of words, twice as long as the
    longest notice and overlapping by half, over the whole text; so a notice is never cut, and line
    breaks within it don't matter. labels adds every notice of which a block holds at least
    ``containment`` of the distinct words. score is the largest such share, 1 where a phrase stands.

    Null and empty texts have no words and no labels. Rows that share doc_id and text get equal
    results each; an empty table gives none. Other columns are ignored. Notices are an argument of at
    most some thousand wordings: only their words and the texts that hold each are sent to Spark's driver.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order, sets, longest = _notice_sets(texts, notices)
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words in sets]
    index = [(n, label, words, needed[n], word, at) for n, (label, words) in enumerate(sets)
             for at, word in enumerate(words[:len(words) - needed[n] + 1])]
    rare = F.array(*[F.lit(w) for w in sorted({row[4] for row in index})])
    ranked = F.array(*[F.lit(w) for w in order])

    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest))
    blocks = F.transform(starts, lambda at: F.array_intersect(ranked, F.slice(words, at, 2 * longest)))
    blocks = F.filter(blocks, lambda b: (F.size(b) >= min(needed)) & F.arrays_overlap(b, rare))
    split = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    found = split.select("doc_id", "text_hash", F.size(words).cast("long").alias("n_words"), _places(words, phrases).alias("places"),
                         F.when(F.arrays_overlap(words, rare), F.array_distinct(blocks)).alias("blocks"))
    found = written(found, "license-blocks")

    spark = docs.sparkSession
    probes = spark.createDataFrame(index, "notice int, label string, wording array<string>, needed int, word string, at int")
    held = F.size(F.array_intersect("wording", "block"))
    pairs = (found.select("doc_id", "text_hash", F.explode("blocks").alias("block"))
             .select("doc_id", "text_hash", "block", F.posexplode("block").alias("block_at", "word"))
             .join(probes, "word")
             .where(F.least(F.size("wording") - F.col("at"), F.size("block") - F.col("block_at")) >= F.col("needed"))
             .withColumn("held", held).where("held >= needed"))
    notices_in = pairs.groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("notices"), F.max(F.col("held") / F.size("wording")).alias("share"))
    notices_in = notices_in.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "notices", "share")

    places, none = F.coalesce("places", F.array()), F.array().cast("array<string>")
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    start = F.transform("places", lambda p: p["start"].cast("long"))
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    n_base = F.coalesce(F.size("places"), F.lit(0)).cast("long")
    return (found.join(notices_in, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "n_words", n_base.alias("n_base"), F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
                    listed(F.coalesce(base, none)).alias("base_labels"),
                    listed(F.array_union(F.coalesce(base, none), F.coalesce("notices", none))).alias("labels"),
                    F.when(n_base > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
