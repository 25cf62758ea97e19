"""Compare the vocabularies of the sources of each language.

Two sources differ by the sum, over the language's terms, of how much their shares of each
term differ. Most terms occur in few sources, so this starts from the value that two sources
get for a term that neither has, and corrects it for the terms that they do have. The terms'
rows of nonzero counts, in the order of sources, form a frequent-pattern tree: terms that
begin alike share a path, and a correction is made once for each node and each of its
ancestors, times the number of terms there."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct, stored, text_or_empty, text_slices
from cartwheel.llm.words import NO_LETTERS, Words

#: Documents of a language in which a term must occur.
LEAST_DOCUMENTS = 10

#: Shares count in billionths.
UNIT = 1_000_000_000

#: Terms listed for each source.
LISTED = 10

#: What ``source_divergence`` returns, for DuckDB over ``documents``.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT row_number() OVER () AS doc, lang, source,
                 regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms FROM docs),
found AS (SELECT doc, lang, source, unnest(terms) AS term FROM words),
kept AS (SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n
  FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM found GROUP BY ALL) c USING (lang, source, term)),
shares AS (
  SELECT *, 1 + (1000000000 * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source)
                                          + 2 * count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p
  FROM counts),
whole AS (
  SELECT lang, term, 1 + (1000000000 * (n + 2)) // (sum(n) OVER (PARTITION BY lang)
                                                   + 2 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM counts GROUP BY ALL)),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::BIGINT
  FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10"""


class Sources(NamedTuple):
    """All pairs of language and source, in order, and their numbers of kept terms."""

    names: list[tuple[str, str]]
    #: For each source: its language's number, its first and last source, and (occurrences + 2 * terms).
    lang: np.ndarray
    first: np.ndarray
    last: np.ndarray
    weight: np.ndarray


def _counted(docs: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents with it, by the
    numbers of language and source."""
    number = {name: k for k, name in enumerate(names)}
    lang_number = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column(2), lower=True, between=NO_LETTERS)
            if not len(words):
                continue
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            source = np.array([number[x] for x in keys])
            lang = np.array([lang_number[x] for x, _ in keys])
            _, example, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            in_doc = np.sort(words.texts() * len(example) + term)
            heads = np.flatnonzero(np.append(True, in_doc[1:] != in_doc[:-1]))
            times = np.diff(np.append(heads, len(in_doc)))
            doc, term = np.divmod(in_doc[heads], len(example))
            at = source[doc] * len(example) + term
            order = np.argsort(at, kind="stable")
            heads = np.flatnonzero(np.append(True, np.diff(at[order]) != 0))
            first = order[heads]
            data = words.data.tobytes().lower()
            texts = pa.array([data[a:b] for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())],
                             pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang[doc[first]].astype(np.int32)), pa.array(source[doc[first]].astype(np.int32)),
                 texts.take(pa.array(term[first])), pa.array(np.add.reduceat(times[order], heads)),
                 pa.array(np.diff(np.append(heads, len(order))))],
                names=["lang", "source", "term", "n", "docs"])

    rows = docs.mapInArrow(count, "lang int, source int, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(n: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (n + 2) / weight), exact: long division by three digits at a time."""
    share, rest = np.divmod(n + 2, weight)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, weight)
        share = share * 1000 + digits
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


class Tree(NamedTuple):
    """Nodes of a frequent-pattern tree; ``parent`` is -1 at the top."""

    source: np.ndarray
    n: np.ndarray
    terms: np.ndarray
    parent: np.ndarray


def tree_of(starts: np.ndarray, source: np.ndarray, n: np.ndarray, terms: np.ndarray) -> Tree:
    """The tree of sorted, nonempty rows: row k has the items from ``starts[k]`` on and stands
    for ``terms[k]`` terms."""
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(row)) - starts[row]
    above = starts[np.maximum(row - 1, 0)] + depth  # the item of the row before, at the same depth
    other = (row == 0) | (depth >= sizes[np.maximum(row - 1, 0)])
    above[other] = 0
    other |= (source != source[above]) | (n != n[above])
    differing = np.cumsum(other)
    begin = starts[:-1][row]
    is_new = differing > differing[begin] - other[begin]  # it or an item before it differs
    by_depth = np.argsort(depth, kind="stable")
    new = is_new[by_depth]
    node = np.empty(len(row), np.int64)
    node[by_depth] = np.cumsum(new) - 1
    heads = by_depth[new]
    parent = np.where(depth[heads] > 0, node[heads - 1], -1)
    return Tree(source[heads], n[heads], np.add.reduceat(terms[row[by_depth]], np.flatnonzero(new)), parent)


def corrections(tree: Tree, sources: Sources) -> tuple[np.ndarray, np.ndarray]:
    """What the tree's terms add to the divergence of pairs of sources, over the value for terms
    that neither has: keys (smaller * number of sources + larger) and sums."""
    total = len(sources.names)
    none = shares(np.zeros(total, np.int64), sources.weight)
    share = shares(tree.n, sources.weight[tree.source])
    keys, values = [], []

    def add(a: np.ndarray, b: np.ndarray, value: np.ndarray) -> None:
        pair, place = np.unique(np.minimum(a, b) * total + np.maximum(a, b), return_inverse=True)
        sums = np.zeros(len(pair), np.int64)
        np.add.at(sums, place, value)
        keys.append(pair)
        values.append(sums)

    # Terms of one source, against each other source of the language as if it lacked them.
    for k in distinct(tree.source):
        mine = tree.source == k
        own, place = np.unique(share[mine], return_inverse=True)
        terms = np.zeros(len(own), np.int64)
        np.add.at(terms, place, tree.terms[mine])
        others = np.delete(np.arange(sources.first[k], sources.last[k] + 1), k - sources.first[k])
        for some in np.array_split(others, len(others) * len(own) // 1_000_000 + 1):
            more = gap(own[:, None], none[some]) - gap(none[k], none[some])
            add(np.full(len(some), k), some, (terms[:, None] * more).sum(0))
    # Terms of two sources: each node with each of its ancestors.
    node, up = np.arange(len(tree.parent)), tree.parent
    while len(node := node[up >= 0]):
        up = up[up >= 0]
        a, b = tree.source[node], tree.source[up]
        both = (gap(share[node], share[up]) - gap(share[node], none[b])
                - gap(none[a], share[up]) + gap(none[a], none[b]))
        add(a, b, both * tree.terms[node])
        up = tree.parent[up]
    return np.concatenate(keys), np.concatenate(values)


def _corrected(terms: DataFrame, sources: Sources) -> DataFrame:
    """(a, b, value) for pairs of sources, a before b, from trees over neighbouring rows."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            items = batch.column(0)
            starts = items.offsets.to_numpy().astype(np.int64)
            source, n = (x.to_numpy().astype(np.int64) for x in items.flatten().flatten())
            keys, values = corrections(tree_of(starts - starts[0], source, n, batch.column(1).to_numpy()), sources)
            a, b = np.divmod(keys, len(sources.names))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(values)], names=["a", "b", "value"])

    rows = terms.groupBy("items").agg(F.count(F.lit(1)).alias("terms"))
    rows = rows.repartitionByRange("items").sortWithinPartitions("items")
    return (rows.mapInArrow(correct, "a long, b long, value long")
            .groupBy("a", "b").agg(F.sum("value").alias("value")))


def _share(n: str, weight: str) -> Column:
    """``shares`` of a column."""
    return F.expr(f"1 + cast({n} + 2 as decimal(20, 0)) * {UNIT} div {weight}")


def _gap(p: str, q: str) -> Column:
    """``gap`` of two columns."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """How the vocabularies of the sources of each language differ.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; null counts as empty and other
    columns are ignored. A term is a run of letters A-Z, without regard to case, or characters
    beyond ASCII; only those in ``least_documents`` documents of the language count (repeated
    rows each count). Returns ``lang, source, part, item, value, rank``: in part ``pair``, each
    other source of the language by its divergence; in part ``term``, the ``listed`` terms
    that stand out most against the whole language. Ties go to the item that is smaller in
    UTF-8. Without kept terms all divergences are 0; without documents there are no rows.

    Texts of any length are counted in slices. The list of sources passes through the driver: the
    result has a row for each two of them, so it is far smaller than the result.
    """
    spark = docs.sparkSession
    docs = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"),
                       text_or_empty("text").alias("text"))
    names = sorted((r.lang, r.source) for r in docs.select("lang", "source").distinct().collect())
    langs = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
    terms = stored(_counted(docs, names).groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("items"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_documents).drop("docs"), "terms")
    each = terms.select("lang", "term", F.aggregate("items", F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("whole"),
                        F.inline("items"))

    lang = np.array([langs[x] for x, _ in names], np.int64)
    kept = np.zeros(len(langs), np.int64)
    for r in terms.groupBy("lang").count().collect():
        kept[r.lang] = r["count"]
    found = np.zeros(len(names), np.int64)
    for r in each.groupBy("source").agg(F.sum("n").alias("n")).collect():
        found[r.source] = r.n
    in_lang = np.zeros(len(langs), np.int64)
    np.add.at(in_lang, lang, found)
    sources = Sources(names, lang, np.searchsorted(lang, lang), np.searchsorted(lang, lang, "right") - 1,
                      np.maximum(found + 2 * kept[lang], 1))
    none = shares(np.zeros(len(names), np.int64), sources.weight)
    groups = spark.createDataFrame(
        [(k, int(lang[k]), *names[k], int(sources.weight[k]), int(in_lang[lang[k]] + 2 * kept[lang[k]]),
          int(none[k]), int(kept[lang[k]])) for k in range(len(names))],
        "id int, lang_id int, lang string, source string, weight long, lang_weight long, none long, terms long")

    a, b = groups.alias("a"), groups.alias("b")
    pairs = (a.join(b, (F.col("a.lang_id") == F.col("b.lang_id")) & (F.col("a.id") != F.col("b.id")))
             .select("a.lang", "a.source", F.col("b.source").alias("item"), F.least("a.id", "b.id").alias("a"),
                     F.greatest("a.id", "b.id").alias("b"),
                     (F.col("a.terms") * _gap("a.none", "b.none")).alias("base"))
             .join(_corrected(terms, sources), ["a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("base") + F.coalesce("value", F.lit(0))).alias("value")))

    marked = (each.drop("lang").join(groups, F.col("id") == each.source)
              .select("lang", groups.source, "term", _share("n", "weight").alias("p"),
                      _share("whole", "lang_weight").alias("q")).where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      _gap("p", "q").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` and the terms that mark each of them."""
    return divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
