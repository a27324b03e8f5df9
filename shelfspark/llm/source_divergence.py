"""How far the sources of a corpus differ in the words they use, within each language.

1. Tasks count terms for each language and source; the sums are stored once.
2. The terms of a language are dealt to blocks. In a block, every source's counts become
   the leaves of a segment tree. Equal subtrees are one node, within a source and across
   sources: rare terms give long runs of equal counts.
3. Two sources are compared by walking down both trees at once. A pair of nodes that
   occurs many times is followed and priced once, times its number of occurrences.
4. Sums over blocks give the distance of two sources, and the best terms of the blocks
   the terms that set a source apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, map_arrow, map_groups, read_table
from shelfspark.llm.target_sampling import word_pieces
from shelfspark.session import saved

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE_STEPS = 3  # shares are in units of 1000 ** -3
#: Counts (sources times terms) in a block, and leaves of two trees compared at once.
BLOCK_COUNTS, PAIR_LEAVES = 100_000, 2_000_000
HELD_TERMS = 500_000
#: Lower-cases A-Z; all other ASCII characters but letters separate terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

COUNT_SCHEMA = "lang string, source string, term string, n long, documents long"
PART_SCHEMA = "lang string, source string, part string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts for each language and source; a row without a term says that the pair occurs."""
    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in counts.items():
            terms = pa.array([None, *n], pa.binary()).cast(pa.string())
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": terms,
                "n": pa.array([0, *n.values()], pa.int64()),
                "documents": pa.array([0, *map(documents.__getitem__, n)], pa.int64())})

    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        names = zip(*(pc.fill_null(batch.column(c), "").to_pylist() for c in ("lang", "source")))
        for key, text in zip(names, batch.column("text").cast(pa.binary())):
            n, documents = counts.setdefault(key, (Counter(), Counter()))
            held -= len(n)
            seen: set[bytes] = set()
            for words in word_pieces(text.as_py(), LETTERS):
                n.update(words)
                seen.update(words)
            documents.update(seen)
            held += len(n)
            if held > HELD_TERMS:
                yield from rows(counts)
                counts, held = {}, 0
    yield from rows(counts)


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, n) over whole texts, for terms in enough documents of their language.

    Null lang, source and text count as ''. All counts of a term meet in one shuffle; tasks have
    summed them before, so a frequent term brings few rows.
    """
    parts = map_arrow(documents_of(docs, "lang", "source", "text"), _count_terms, COUNT_SCHEMA)
    counts = (parts.repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    documents = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return counts.withColumn("documents", documents).where(
        F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents")


def shares(counts: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), by long division so that no product overflows."""
    whole = total + SMOOTHING * terms
    quotient, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digit
    return quotient + 1


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees over the rows of ``counts``, with each different subtree stored once.

    Returns the values of the leaf nodes, for each level above them the two children of
    every node, and the root of each row. The width must be a power of two.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    levels = []
    while nodes.shape[1] > 1:
        base = int(nodes.max()) + 1
        keys, above = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(keys, base), axis=1))
        nodes = above.reshape(len(counts), -1)
    return values, levels, nodes[:, 0]


def tree_distances(counts: np.ndarray, totals: np.ndarray, terms: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the differences in share over the columns of ``counts``, for each pair of rows (a, b)."""
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    padded = np.full((len(counts), width), -1, np.int64)  # -1: no term there
    padded[:, :counts.shape[1]] = counts
    values, levels, roots = shared_trees(padded)
    pair, x, y, times = np.arange(len(a)), roots[a], roots[b], np.ones(len(a), np.int64)
    for children in reversed(levels):
        pair, times = np.tile(pair, 2), np.tile(times, 2)
        x, y = children[x].T.ravel(), children[y].T.ravel()
        order = np.lexsort((y, x, pair))
        pair, x, y, times = pair[order], x[order], y[order], times[order]
        new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        pair, x, y, times = pair[new], x[new], y[new], np.add.reduceat(times, new)
    real = values[x] >= 0
    pair, x, y, times = pair[real], x[real], y[real], times[real]
    price = np.abs(shares(values[x], totals[a[pair]], terms) - shares(values[y], totals[b[pair]], terms))
    out = np.zeros(len(a), np.int64)
    np.add.at(out, pair, price * times)
    return out


def _compare_block(top_terms: int):
    def compare(block: pa.Table) -> pa.Table:
        """Distances of all pairs of sources over the terms of one block, and each source's best terms there."""
        heads = block.filter(pc.is_null(block["term"])).sort_by("source")
        rows = block.filter(pc.is_valid(block["term"]))
        lang, sources = heads["lang"][0].as_py(), heads["source"].to_pylist()
        totals = heads["total"].to_numpy()
        lang_total, terms = heads["lang_total"][0].as_py(), heads["terms"][0].as_py()
        names = sorted(set(rows["term"].to_pylist()), key=str.encode)
        counts = np.zeros((len(sources), len(names)), np.int64)
        at_source, at_term = ({v: i for i, v in enumerate(values)} for values in (sources, names))
        counts[[at_source[s] for s in rows["source"].to_pylist()], [at_term[t] for t in rows["term"].to_pylist()]] = \
            rows["n"].to_numpy()
        found: list[tuple[str, str, str, int]] = []
        if names:
            usual = shares(counts.sum(axis=0), lang_total, terms)
            for source, n, total in zip(sources, counts, totals):
                more = np.where(n > 0, shares(n, total, terms) - usual, 0)
                best = np.argsort(-more, kind="stable")[:top_terms]
                found += [(source, "term", names[i], int(more[i])) for i in best if more[i] > 0]
            counts = counts[:, np.argsort(-counts.sum(axis=0), kind="stable")]  # rare terms side by side
        a, b = np.triu_indices(len(sources), 1)
        step = max(PAIR_LEAVES // max(len(names), 1), 1)
        for k in range(0, len(a), step):
            i, j = a[k:k + step], b[k:k + step]
            far = tree_distances(counts, totals, terms, i, j) if names else np.zeros(len(i), np.int64)
            for x, y, value in zip(i, j, far.tolist()):
                found += [(sources[x], "pair", sources[y], value), (sources[y], "pair", sources[x], value)]
        source, part, item, value = zip(*found) if found else ((), (), (), ())
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "source": pa.array(source, pa.string()),
                         "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()),
                         "value": pa.array(value, pa.int64())})
    return compare


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compares the term shares of all sources of a language in ``docs`` (lang, source, text).

    Terms count if they are in at least ``min_documents`` documents of the language. Part
    'pair' has a row for each other source of the language with the summed difference in
    share. Part 'term' has the ``top_terms`` terms that a source uses most beyond the
    language as a whole. Ranks run from 1 within a source and part; ties go to the smaller
    item. Null lang, source and text count as ''. A source without terms still takes part;
    repeated rows count each time; other columns are not read.
    """
    counts = saved(term_counts(docs, min_documents), "term-counts")
    rows = counts.where("term is not null")
    sources = counts.where("term is null").select("lang", "source")
    totals = sources.join(rows.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    langs = rows.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
        F.ceil((F.coalesce("terms", F.lit(0)) * F.col("sources") + 1) / BLOCK_COUNTS).alias("blocks"))
    sizes = saved(sizes, "languages")
    heads = totals.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
        F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "terms")
    none = F.lit(None).cast("long")
    dealt = rows.join(sizes.select("lang", "blocks"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n", none, none, none)
    parts = saved(map_groups(heads.union(dealt), ["lang", "block"], _compare_block(top_terms), PART_SCHEMA), "parts")

    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The distances between the sources of each language, and the terms that set each source apart."""
    return divergence(read_table(spark, folder, "documents"))


# Reference SQL (DuckDB) of the same report over the documents table.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source,
                  COALESCE(text, '') AS text FROM documents),
w AS (SELECT doc, lang, source, UNNEST(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
c AS (SELECT lang, source, term, COUNT(*) AS n, COUNT(DISTINCT doc) AS docs FROM w GROUP BY ALL),
k AS (SELECT lang, term, SUM(n) AS n FROM c GROUP BY ALL HAVING SUM(docs) >= 30),
l AS (SELECT lang, COUNT(*) AS v, SUM(n) AS total FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT g.lang, g.source, COALESCE(SUM(c.n), 0) AS total
      FROM g LEFT JOIN (SELECT c.* FROM c JOIN k ON k.lang = c.lang AND k.term = c.term) c
        ON c.lang = g.lang AND c.source = g.source GROUP BY ALL),
p AS (SELECT t.lang, t.source, k.term, COALESCE(c.n, 0) AS n,
             1 + (1000000000::HUGEINT * (COALESCE(c.n, 0) + 5)) // (t.total + 5 * l.v) AS p,
             1 + (1000000000::HUGEINT * (k.n + 5)) // (l.total + 5 * l.v) AS q
      FROM t JOIN l ON l.lang = t.lang JOIN k ON k.lang = t.lang
      LEFT JOIN c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, COALESCE(s.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN (SELECT x.lang, x.source, y.source AS item, SUM(ABS(x.p - y.p)) AS value
                 FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) s
        ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
      UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q),
o AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM r)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM o WHERE part = 'pair' OR rank <= 50
"""
