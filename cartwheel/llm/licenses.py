"""Find license notices in text: exact phrases, and passages that hold most of the
words of a license template. A passage is a line, or for notices wrapped over several
lines a run of twice as many words as the template has.

The second is an exact set-similarity join. A template's words are ordered from rare
to frequent over the whole corpus. A passage with enough of them must hold one of its
first few words, so only passages with such a word are compared; sizes and the words'
places in the order rule out more before the word sets are counted. DataFrame
functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import text_or_empty

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: License notices as they stand in files and on pages.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Share of a template's words that a passage must hold.
CONTAINED = 0.8

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _pattern(phrases: list[str]) -> str:
    """Java pattern for places where the words of a phrase stand consecutively. Only
    A-Z and a-z are equal in it."""
    some = "|".join(phrase.replace(" ", _GAP) for phrase in phrases)
    return f"(?i)(?<!{_WORD})(?:{some})(?!{_WORD})"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _lower(text: Column) -> Column:
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(text, upper, upper.lower())


def word_frequencies(rows: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many texts each of the given words stands. The result is as small as
    the list."""
    wanted = F.array(*map(F.lit, words))
    found = rows.select(F.explode(F.array_intersect(wanted, F.split(F.lower("text"), _GAP))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def template_matches(rows: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                     contained: float = CONTAINED) -> DataFrame:
    """Licenses of which a passage of ``rows`` (key, text) holds at least ``contained`` of a
    template's distinct words: key, license and score (the largest share held).

    Runs are sought in overlapping pieces of text, long enough to hold each run whole."""
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    often = word_frequencies(rows, vocabulary)
    order = sorted(vocabulary, key=lambda w: (often.get(w, 0), w))
    index, first_words = [], set()
    for name, text in templates:
        words = sorted(set(text.split()), key=order.index)
        least = math.ceil(contained * len(words) - 1e-9)
        for place, word in enumerate(words[:len(words) - least + 1]):
            first_words.add(word)
            index.append((word, place, name, words, least, 2 * len(text.split())))
    probe = F.broadcast(rows.sparkSession.createDataFrame(
        index, "word string, place int, license string, words array<string>, least int, run int"))
    longest = max(run for *_, run in index)
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.split(_lower(line), _GAP))
    pieces = F.flatten(F.transform(F.array(F.split(_lower(F.col("text")), _GAP)), lambda held: F.transform(
        F.sequence(F.lit(0), F.size(held) - 1, F.lit(longest)), lambda at: F.slice(held, at + 1, 2 * longest))))
    parts = (rows.where(F.col("text").rlike(_pattern(sorted(first_words))))
             .select("key", F.posexplode(F.array(lines, pieces)).alias("wrapped", "parts"))
             .select("key", "wrapped", F.explode("parts").alias("held")))
    parts = parts.select("key", F.when(F.col("wrapped") == 1, F.col("held")).alias("piece"),
                         F.array_intersect(F.array(*map(F.lit, order)), F.col("held")).alias("known"))
    starts = parts.select("key", "piece", "known", F.posexplode("known").alias("at", "word"))
    # Length: enough words in all. Position: enough words left in both orders after this one.
    near = starts.join(probe, "word").where(
        (F.size("known") >= F.col("least"))
        & (F.least(F.size("known") - F.col("at"), F.size("words") - F.col("place")) + F.least("at", "place")
           >= F.col("least")))
    shared = F.size(F.array_intersect("known", "words"))
    in_run = F.expr("array_max(transform(sequence(1, greatest(size(piece) - run + 1, 1)),"
                    " k -> size(array_intersect(slice(piece, k, run), words))))")
    near = near.where(shared >= F.col("least")).select(
        "key", "license", "words", "least", F.when(F.col("piece").isNull(), shared).otherwise(in_run).alias("shared"))
    return near.where("shared >= least").groupBy("key", "license").agg(
        F.max(F.col("shared") / F.size("words")).alias("score"))


def scanned(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License notices of every document.

    ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and ``last_word`` (start of
    the first and last such place, in words from 0; null without one), ``base_labels``,
    ``labels`` (also from templates; sorted, comma-joined) and ``score`` (the largest share
    of a template held in a passage; 1 with a phrase). Null and empty texts hold nothing; rows
    that repeat an id each get the labels of all of them; other columns are ignored."""
    rows = docs.select(F.col(id_column).alias("key"), text_or_empty(text_column).alias("text"))
    text, any_phrase = F.col("text"), _pattern(list(PHRASES))
    words = _WORD + "+"
    has = text.rlike(any_phrase)
    names = F.filter(F.array(*[F.when(text.rlike(_pattern([p])), F.lit(name)) for p, name in PHRASES.items()]),
                     lambda x: x.isNotNull())
    base = rows.select(
        "key", _count(text, words).alias("n_words"),
        F.when(has, F.struct(
            _count(text, any_phrase).alias("n"),
            _count(F.regexp_extract(text, f"(?s)^(.*?){any_phrase}", 1), words).alias("first"),
            _count(F.regexp_extract(text, f"(?s)^(.*){any_phrase}", 1), words).alias("last"),
            names.alias("names"))).alias("base"))
    more = template_matches(rows).groupBy("key").agg(
        F.collect_set("license").alias("more"), F.max("score").alias("score"))
    none = F.array().cast("array<string>")
    own = F.coalesce("base.names", none)
    return base.alias("b").join(more.alias("m"), F.col("b.key").eqNullSafe(F.col("m.key")), "left").select(
        F.col("b.key").alias("doc_id"), "n_words", F.coalesce("base.n", F.lit(0)).cast("long").alias("n_base"),
        F.col("base.first").alias("first_word"), F.col("base.last").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(own)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(own, F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size(own) > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scanned(spark.read.parquet(f"{sf_dir}/documents.parquet"))
