"""Finding license notices by an exact set-similarity join, in DataFrame operations.

Texts are cut into overlapping blocks of words.  A template (a license phrase
or a notice) matches a block that contains a given share of its words.  With
the words of a template ordered by how rare they are in the corpus, a matching
block must hold one of the first few; only blocks with such a word are joined,
and the number of words left behind it must still suffice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.text_io import id_and_text
from roadlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEP = 64


@dataclass(frozen=True)
class Template:
    """A text to look for; a phrase must stand word for word."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)

# Opening sentences of widely used license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)


def words_column(text: Column) -> Column:
    """Words of a text: runs of 0-9, a-z and non-ASCII characters, A-Z in lower case."""
    spaced = F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    trimmed = F.trim(F.translate(spaced, UPPER, LOWER))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_places, first_word, last_word, phrase_labels, labels, score).

    n_places counts the places where a phrase stands, first_word and last_word
    are the first words of its first and last place (from 0; null without a
    place).  labels adds those of matching notices; both lists are distinct
    and sorted.  score is the largest share of a template's words in one
    block, 0 without a match.  Notices may have up to 64 words.  Null and
    empty texts have no words; every row gives one row.
    """
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", words_column(F.coalesce("text", F.lit(""))).alias("words")
    )
    vocabulary = sorted({word for t in templates for word in t.text.split()})
    # documents that hold each template word; one row for each of these few words
    found = texts.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    frequency = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}

    entries, rare = [], set()
    for number, template in enumerate(templates):
        words = sorted(set(template.text.split()), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(template.share * len(words) - 1e-9)
        for place, word in enumerate(words[: len(words) - needed + 1]):
            rare.add(word)
            entries.append(F.struct(
                F.lit(word).alias("word"),
                F.lit(number).alias("template"),
                F.lit(template.label).alias("label"),
                _strings(template.text.split() if template.phrase else []).alias("phrase"),
                _strings(words).alias("template_words"),
                _strings(words[:place]).alias("rarer"),
                F.lit(needed).alias("needed"),
            ))
    spark = docs.sparkSession
    prefixes = spark.range(1, numPartitions=1).select(F.inline(F.array(*entries)))

    # only documents with a prefix word keep their words
    stored = materialize(
        texts.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.size("words").cast("long").alias("n_words"),
            F.when(F.arrays_overlap("words", _strings(sorted(rare))), F.col("words")).alias("words"),
        ),
        "license-words",
    )
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP))
    blocks = (
        stored.where("words is not null")
        .select("row", "words", F.explode(starts).alias("start"))
        .select("row", "start", F.slice("words", F.col("start") + 1, 2 * STEP).alias("block"))
        .withColumn("block_words", F.array_distinct("block"))
    )
    candidates = (
        blocks.withColumn("word", F.explode(F.array_intersect("block_words", _strings(sorted(rare)))))
        .join(F.broadcast(prefixes), "word")
        # length and place: enough words in the block, and enough left in the template
        .where(F.size("block_words") >= F.col("needed"))
        .where(F.size("template_words") - F.size("rarer") >= F.col("needed"))
        # a block meets a template once, at its rarest common word
        .where(~F.arrays_overlap("block_words", "rarer"))
    )
    common = F.size(F.array_intersect("block_words", "template_words"))
    in_step = F.sequence(F.lit(0), F.least(F.size("block"), F.lit(STEP)) - 1)
    places = F.filter(
        in_step, lambda i: F.slice("block", i + 1, F.size("phrase")) == F.col("phrase")
    )
    matches = (
        candidates.where(common >= F.col("needed"))
        .select(
            "row", "label", "start",
            (F.size("phrase") > 0).alias("is_phrase"),
            (common / F.size("template_words")).alias("share"),
            F.when(F.size("phrase") > 0, places).alias("places"),
        )
        .where("not is_phrase or size(places) > 0")
    )
    labels = F.array_join(F.array_sort(F.collect_set("label")), ",")
    phrase_labels = F.collect_set(F.when(F.col("is_phrase"), F.col("label")))
    by_row = matches.groupBy("row").agg(
        F.sum(F.when(F.col("is_phrase"), F.size("places")).otherwise(0)).alias("n_places"),
        F.min(F.col("start") + F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.col("start") + F.array_max("places")).cast("long").alias("last_word"),
        F.array_join(F.array_sort(phrase_labels), ",").alias("phrase_labels"),
        labels.alias("labels"),
        F.max("share").alias("score"),
    )
    return stored.drop("words").join(by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_places", F.lit(0).cast("long")).alias("n_places"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
