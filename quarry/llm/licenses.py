"""Find license statements in documents.

License templates are cut into word trigrams, and every trigram of every
document is joined to the template places that have the same one. Hits of one
template on one diagonal (the difference of the two places) belong to one
passage. Neighbouring diagonals are merged, since an added or missing word only
shifts the rest, and a passage is confirmed if it covers enough of its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import run_hashes

GRAM = 3
SHIFT = 3
COVERED = 0.7

# Phrases that count wherever their words stand in a row, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Standard wording of licenses, found also if a few words differ.
WORDING = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "you may not use this file except in compliance with the license": "apache-2-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "licensed under the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "licensed under a creative commons attribution sharealike license": "cc-by-sa",
}

# Everything in ASCII that is neither a letter nor a digit.
BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, digits and non-ASCII
    characters. Null and texts without words give an empty array."""
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BREAKS))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, BREAK))


def _templates(spark: SparkSession, phrases: dict[str, str], exact: bool) -> DataFrame:
    return spark.createDataFrame([(p, label, exact) for p, label in phrases.items()], "template string, label string, exact boolean")


def _grams(words: Column) -> Column:
    """Hash of each run of ``GRAM`` words, at the place of its first."""
    return F.when(F.size(words) >= GRAM, run_hashes(words, GRAM))


def license_passages(docs: DataFrame, phrases: dict[str, str] = PHRASES, wording: dict[str, str] = WORDING) -> DataFrame:
    """License passages of ``docs`` (``doc_id``, ``text``).

    ``phrases`` are matched word for word, ``wording`` if at least ``COVERED``
    of its trigrams are there in order. Templates have three words or more.
    Returns ``doc_id``, ``label``, ``exact``, ``first_word``, ``last_word``
    (places from 0) and ``covered`` (share of the template), a row per passage.
    Texts without a match give no row; rows with an equal ``doc_id`` are taken
    as one text and should be made distinct before.
    """
    templates = _templates(docs.sparkSession, phrases, True).union(_templates(docs.sparkSession, wording, False))
    places = (templates.withColumn("words", license_words(F.col("template"))).withColumn("length", F.size("words") - GRAM + 1)
              .select("template", "label", "exact", "length", F.posexplode(_grams(F.col("words"))).alias("at", "gram")))
    hits = (docs.select("doc_id", F.posexplode(_grams(license_words(F.col("text")))).alias("word", "gram"))
            .join(F.broadcast(places), "gram"))
    passage = ["doc_id", "template", "label", "exact", "length"]
    diagonals = (hits.groupBy(*passage, (F.col("word") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("found"), F.min("word").alias("first_word"), (F.max("word") + GRAM - 1).alias("last_word")))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT)
    merged = (diagonals.withColumn("passage", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
              .groupBy(*passage, "passage")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.min("first_word").alias("first_word"),
                   F.max("last_word").alias("last_word")))
    return (merged.withColumn("covered", F.col("n") / F.col("length"))
            .where(F.when(F.col("exact"), F.col("covered") == 1)
                   .otherwise((F.col("covered") >= COVERED) & (F.col("last_word") - F.col("first_word") < 2 * (F.col("length") + GRAM))))
            .select("doc_id", "label", "exact", "first_word", "last_word", "covered"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    names = lambda only: F.array_join(F.sort_array(F.collect_set(F.when(only, F.col("label")))), ",")
    found = license_passages(docs).groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        names(F.col("exact")).alias("base_labels"), names(F.lit(True)).alias("labels"), F.max("covered").alias("score"))
    return (docs.select("doc_id", F.size(license_words(F.col("text"))).cast("long").alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
