"""Finding licence texts in documents by votes on diagonals.

Every pair of neighbouring words in a document joins the places where a
licence phrase has the same pair.  Word pairs of one copied passage all have
the same distance between their place in the document and in the phrase: they
vote for one diagonal.  Neighbouring diagonals merge, which bridges a few
inserted or missing words.  A span in which enough of the phrase turns up is
then verified: its pairs must stand in the order of the phrase, each counted
once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.word_hashing import PUNCTUATION, shingle_hashes, word_hashes

# Names that state a licence when they stand as written, with their labels.
NAMES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Opening sentences of well-known licences, with their labels.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
     "the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
     "public license", "lgpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("all rights reserved no part of this publication may be reproduced", "proprietary"),
]

_DOCUMENT = 0  # a key that stands for the document itself, so that every document comes out of the join


def _phrase_places(names: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> list[tuple]:
    """``(pair, phrase, label, is_name, place, pairs)`` for every word pair of every phrase."""
    rows: list[tuple] = [(_DOCUMENT, -1, None, False, 0, 1)]
    for i, (phrase, label) in enumerate([*names, *notices]):
        pairs = shingle_hashes(word_hashes(phrase, PUNCTUATION), 2).view(np.int64).tolist()
        if not pairs:
            raise ValueError(f"a phrase needs two words: {phrase!r}")
        rows += [(pair, i, label, i < len(names), place, len(pairs)) for place, pair in enumerate(pairs)]
    return rows


def _word_pairs(docs: DataFrame) -> DataFrame:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = word_hashes(text.as_py(), PUNCTUATION)
                counts.append(len(words))
                found.append(np.append(shingle_hashes(words, 2).view(np.int64), _DOCUMENT))
            cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), lists], ["doc_id", "n_words", "pairs"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pairs, "doc_id long, n_words long, pairs array<long>")


def pairs_in_order(diagonals: Sequence[Sequence[int]], drift: int) -> int:
    """The longest row of matches that goes forward in text and phrase, ``drift`` words inserted or missing at a time.

    ``diagonals`` holds for each diagonal its number and then the places of
    the phrase that were found on it.
    """
    numbers = np.array([d[0] for d in diagonals], dtype=np.int64)
    places = [np.asarray(d[1:], dtype=np.int64) for d in diagonals]
    column = np.repeat(numbers - numbers.min() + drift, [len(p) for p in places])
    place = np.concatenate(places)
    # longest[p] is the best row of matches up to place p - 1 that ends on each diagonal.
    longest = np.zeros((place.max() + 2, column.max() + drift + 1), dtype=np.int32)
    for p in range(len(longest) - 1):
        here = column[place == p]
        longest[p + 1] = longest[p]
        for shift in range(-drift, drift + 1):  # a later diagonal must leave room for the text to go forward
            before = longest[max(0, p - max(0, shift)), here + shift]
            longest[p + 1, here] = np.maximum(longest[p + 1, here], before + 1)
    return int(longest[-1].max())


def scan_licenses(
    docs: DataFrame,
    names: Sequence[tuple[str, str]] = NAMES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    drift: int = 3,
    coverage: float = 0.6,
) -> DataFrame:
    """Licences stated in each row of ``docs (doc_id, text)``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places where a
    name's words stand one after another; ``first_word`` and ``last_word``,
    the smallest and largest word position of such a place (from 0, else
    NULL); ``base_labels``, their labels; ``labels``, with those of notices of
    which at least ``coverage`` of the word pairs were found in order, ``drift``
    words inserted or missing between them at most; and ``score``, the largest
    share of a phrase's pairs that one span holds (0 to 1).  Labels are distinct, sorted and
    joined by commas.  Upper case counts as lower case, everything but ASCII
    letters and digits and non-ASCII characters separates words.  NULL and
    empty texts have no words.  Rows that repeat are scanned like any others.
    """
    spark = docs.sparkSession
    places = spark.createDataFrame(
        _phrase_places(names, notices), "pair long, phrase int, label string, is_name boolean, place int, phrase_pairs int"
    )
    votes = (
        _word_pairs(docs)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "n_words", F.posexplode("pairs").alias("at", "pair"))
        .join(F.broadcast(places), "pair")  # as large as the phrases given
        .withColumn("diagonal", F.when(F.col("phrase") >= 0, F.col("at") - F.col("place")).otherwise(0))
    )
    phrase = ["row", "doc_id", "n_words", "phrase", "label", "is_name", "phrase_pairs"]
    diagonals = votes.groupBy(*phrase, "diagonal").agg(F.collect_set("place").alias("places"))

    # A notice's neighbouring diagonals become one span; a name must stand on a single one.
    order = Window.partitionBy("row", "phrase").orderBy("diagonal")
    step = F.col("is_name") | (F.col("diagonal") - F.lag("diagonal").over(order) > drift)
    spans = (
        diagonals.withColumn("span", F.sum(F.coalesce(step, F.lit(False)).cast("int")).over(order))
        .groupBy(*phrase, "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
            F.collect_list(F.concat(F.array("diagonal"), F.col("places").cast("array<long>"))).alias("found"),
            F.min("diagonal").alias("start"),
        )
        .withColumn("share", F.col("votes") / F.col("phrase_pairs"))
    )

    @F.pandas_udf("long")
    def in_order(found: pd.Series) -> pd.Series:
        return found.map(lambda diagonals: 0 if diagonals is None else pairs_in_order(diagonals, drift)).astype("int64")

    likely = (F.col("phrase") >= 0) & ~F.col("is_name") & (F.col("share") >= coverage)
    spans = spans.withColumn("in_order", in_order(F.when(likely, F.col("found")))).drop("found")
    base = F.col("is_name") & (F.col("votes") == F.col("phrase_pairs"))
    notice = likely & (F.col("in_order") / F.col("phrase_pairs") >= coverage)
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base | notice).alias("labels"),
        F.coalesce(F.max(F.when(F.col("phrase") >= 0, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
