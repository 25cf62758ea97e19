"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs that suit one language or site reject the ordinary text of another.
Here each measure's quantiles are sketched per language and source, and a document
is rejected only if it lies far outside what is usual there. Sketches of small groups
are merged into their language's. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_or_empty

SPACES = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = r" \t\n\x0B\f\r".encode().decode("unicode_escape")
_SYMBOLS = "#*$%&|<>"

#: Measures, each a share of words or lines or a length, and how far above the usual a
#: document may always lie.
MEASURES = {"symbols_per_word": 0.3, "marks_per_word": 0.3, "repeated_words": 0.3,
            "repeated_lines": 0.6, "mean_word_length": 4.0}

#: A group needs so many documents for quantiles of its own.
OWN_QUANTILES = 200


def _let(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


#: Words in windows of three words that occur twice or more in the array ``words``:
#: sort the windows by hash, take the places of equal neighbours, and count the words
#: that these places cover.
_COVERED = _let(
    "sort_array(transform(h, (x, i) -> struct(x as x, i as i)))", "s",
    _let("sort_array(transform(filter(s, (v, k) -> coalesce(get(s, k - 1).x = v.x, false)"
         " or coalesce(get(s, k + 1).x = v.x, false)), v -> v.i))", "p",
         "aggregate(transform(p, (v, k) -> least(3, coalesce(get(p, k + 1) - v, 3))), 0L, (a, b) -> a + b)"))
_REPEATED = _let(
    "words", "w",
    "case when size(w) < 4 then 0L else " + _let(
        "transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))", "h",
        f"case when size(array_distinct(h)) = size(h) then 0L else {_COVERED} end") + " end")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` as one struct column ``doc`` with counts of its text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_marks``, ``n_lines`` (with a word), ``n_dup_lines``
    and ``n_repeat_words``. A null text counts as empty."""
    rows = docs.select(F.struct("*").alias("doc"), text_or_empty(text_column).alias("text"))
    chars = F.length("text")
    counted = rows.select(
        "doc", (chars - F.length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
        (chars - F.length(_without(F.col("text"), "!?"))).cast("long").alias("n_marks"),
        F.length(_without(F.col("text"), _SPACE_CHARS)).cast("long").alias("word_chars"),
        F.struct(F.array_remove(F.split("text", SPACES), "").alias("words"),
                 F.expr(f"filter(split(text, '\\n', -1), l -> translate(l, '{_SPACE_CHARS}', '') != '')")
                 .alias("lines")).alias("parts"))
    size = F.size("parts.lines").cast("long")
    return counted.select(
        "doc", F.size("parts.words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_marks",
        size.alias("n_lines"), (size - F.size(F.array_distinct("parts.lines"))).alias("n_dup_lines"),
        F.expr(_REPEATED.replace("array(words)", "array(parts.words)")).alias("n_repeat_words"))


def _measures() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [(F.col("n_symbols") / words).alias("symbols_per_word"), (F.col("n_marks") / words).alias("marks_per_word"),
            (F.col("n_repeat_words") / words).alias("repeated_words"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
            (F.col("word_chars") / words).alias("mean_word_length")]


def thresholds(rows: DataFrame) -> DataFrame:
    """The highest usual value of each measure by ``lang`` and ``source``: the median
    and, above it, five times its distance to the lower quartile or the measure's own
    allowance. Junk lies above the median, so its share of a group doesn't widen the
    limit. A source's limit exceeds its language's by the allowance at most, so that a
    source full of junk doesn't make junk usual. Reads sketches, one per group and
    measure, not the documents again."""
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    wide = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_wide") for m in MEASURES])
    joined = sketches.alias("s").join(F.broadcast(wide.alias("w")), F.col("s.lang").eqNullSafe(F.col("w.lang")))

    def highest(sketch: str, allowance: float) -> Column:
        middle = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(0.5))
        lower = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(0.25))
        return middle + F.greatest(F.lit(allowance), 5 * (middle - lower))

    def limit(measure: str, allowance: float) -> Column:
        language = highest(f"{measure}_wide", allowance)
        own = F.least(highest(measure, allowance), language + allowance)
        return F.when(F.col("n") >= OWN_QUANTILES, own).otherwise(language).alias(f"{measure}_limit")

    return joined.select("s.lang", "source", *[limit(m, a) for m, a in MEASURES.items()])


def judged(docs: DataFrame, text_column: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Each document as ``doc`` with its counts, ``base_failed`` (under 50 words, or over
    half of them in repeated windows of three) and ``kept``.

    Null languages and sources form groups of their own; repeated rows are judged alike.
    Writes the documents once with their counts, so that text is measured once."""
    rows = measured(docs, text_column)
    rows = rows.select("*", F.col("doc")[lang].alias("lang"), F.col("doc")[source].alias("source"), *_measures())
    rows = stored(rows, "quality")
    limits = F.broadcast(thresholds(rows.where("n_words >= 50")).alias("t"))
    same = F.col("r.lang").eqNullSafe(F.col("t.lang")) & F.col("r.source").eqNullSafe(F.col("t.source"))
    usual = F.lit(True)
    for measure in MEASURES:
        usual &= F.coalesce(F.col(measure) <= F.col(f"{measure}_limit"), F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (rows.alias("r").join(limits, same, "left")
            .select("doc", *counts, failed.alias("base_failed"), (~failed & usual).alias("kept")))


def accepted(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judged(docs).where("kept").select("doc.*")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = judged(docs)
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")
