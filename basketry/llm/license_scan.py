"""Finding licence statements in texts by diagonal voting.

Every pair of neighbouring words of a text is joined to the word pairs of the
licence templates.  A match votes for the diagonal (text position less template
position) on which the template would lie; a complete diagonal is an exact
occurrence.  Neighbouring diagonals are merged, so a notice with a few words put
in or left out still counts as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short phrases that name a licence; every exact occurrence is reported.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices, found also when slightly changed (63 word pairs at most).
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Word pairs made of these alone stand in any text and do not vote for a notice.
FUNCTION_WORDS = frozenset("a an and any are at by for from in is it may of on or that the this to under use with you".split())
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals of one notice at most so many words apart are one occurrence.
MAX_SHIFT = 3
MIN_COVERAGE = 0.7


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per voting word pair: its hash, text, place in the template and the template's number of pairs."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = text.split()
            pairs = [
                (i, f"{a} {b}")
                for i, (a, b) in enumerate(zip(words, words[1:]))
                if exact or not {a, b} <= FUNCTION_WORDS
            ]
            if not pairs or len(words) > 64:
                raise ValueError(f"a licence template needs 2 to 64 words: {text!r}")
            number = len(rows)
            rows += [(number, label, exact, place, pair, len(pairs)) for place, pair in pairs]
    schema = "template int, label string, exact boolean, place int, pair string, pairs int"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("pair"))


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Licence statements of each document, and its number of words.

    ``docs`` has doc_id and text; other columns are not read.  Returns row_no
    (one per input row), doc_id, n_words, and for each occurrence label, exact,
    start (its first word, from 0) and coverage.  Every input row appears at least
    once; rows with a null label only tell its number of words and how much of a
    template it has by chance.  Null and empty texts have no words, and repeated
    rows are scanned each.  An exact occurrence has all its phrase's words in
    a row; a notice needs ``min_coverage`` of its word pairs.
    """
    pairs = template_pairs(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    words = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        # lower() also folds letters beyond ASCII; they are word characters in either case
        F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "").alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    positions = words.select(
        "row_no", "doc_id", "n_words",
        F.posexplode_outer(F.zip_with("words", following, lambda a, b: F.concat_ws(" ", a, b))).alias("position", "pair"),
    ).withColumn("hash", F.xxhash64("pair"))
    # the templates are constants of this module or the caller's short list: a few hundred rows
    votes = positions.join(F.broadcast(pairs), ["hash", "pair"], "left")
    diagonals = votes.groupBy(
        "row_no", "doc_id", "n_words", "template", "label", "exact", "pairs",
        (F.col("position") - F.col("place")).alias("diagonal"),
    ).agg(F.expr("bit_or(shiftleft(1L, place))").alias("places"))
    near = Window.partitionBy("row_no", "template").orderBy("diagonal")
    merged = (
        diagonals.withColumn("gap", F.col("diagonal") - F.lag("diagonal").over(near))
        .withColumn("apart", (F.col("exact") | F.col("gap").isNull() | (F.col("gap") > MAX_SHIFT)).cast("int"))
        .withColumn("occurrence", F.sum("apart").over(near))
        .groupBy("row_no", "doc_id", "n_words", "template", "label", "exact", "pairs", "occurrence")
        .agg(F.min("diagonal").alias("start"), F.expr("bit_count(bit_or(places))").alias("found"))
        .withColumn("coverage", F.col("found") / F.col("pairs"))
    )
    holds = F.when(F.col("exact"), F.col("found") == F.col("pairs")).otherwise(F.col("coverage") >= min_coverage)
    kept = [F.when(holds, F.col(c)).alias(c) for c in ("label", "exact", "start")]
    return merged.select("row_no", "doc_id", "n_words", *kept, F.coalesce("coverage", F.lit(0.0)).alias("coverage"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents state a licence, which one, and where?

    Returns one row per document: doc_id, n_words, n_base (exact places of the
    phrases), first_word and last_word (smallest and largest start of those),
    base_labels, labels (with those of changed notices), and score, the best
    coverage of any template (1 for an exact place).
    """
    spans = license_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    start = F.when(F.col("exact"), F.col("start").cast("long"))
    def joined(c):
        return F.array_join(F.array_sort(F.collect_set(c)), ",")

    return (
        spans.groupBy("row_no", "doc_id", "n_words")
        .agg(
            F.count(start).alias("n_base"),
            F.min(start).alias("first_word"),
            F.max(start).alias("last_word"),
            joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
        .drop("row_no")
    )
