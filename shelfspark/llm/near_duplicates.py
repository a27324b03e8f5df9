"""Near-duplicate documents by MinHash, and the groups they form.

Two documents are linked if their sets of five-word shingles overlap by at
least the threshold (intersection over union). The steps:

1. Documents with equal shingle sets form a class, represented by its smallest
   id. Copies, however many, go no further.
2. A representative's signature holds the minima of many universal hashes.
   Runs of them (bands) are bucket keys; documents at the threshold miss each
   other in all buckets with a chance of about two in a million.
3. In every bucket, each member is compared with one leader: the member that shares
   its buckets with the most others, as the common source of many copies does. Their
   signatures are compared first, then the full shingle sets. Connected
   components of those links come from alternating large-star and small-star steps.
4. Buckets whose members are still in different components need a closer look. In
   small ones, those members are paired and compared in the same way. Members of
   large ones are dealt to blocks by leader, and a task counts all overlaps between two
   blocks at once, so that only true links leave it. Where a leader has more members than
   a block, only those that share a rare shingle meet, so a passage that very many unlike
   documents hold costs no comparisons. The components are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, free_name, map_arrow, map_groups, read_table
from shelfspark.session import saved

SHINGLE_WORDS = 5
THRESHOLD = 75
BANDS, ROWS = 48, 5
#: Share of equal minima under which two documents can't reach the threshold: six deviations below it.
SIGNATURE_SHARE = 0.58
#: Buckets with more members are compared in blocks, of so many documents and shingles.
SMALL_BUCKET, BLOCK_DOCS, BLOCK_SHINGLES = 16, 256, 400_000
SIGNED_SCHEMA = "doc_id long, text_hash long, n_shingles long, class string, signature binary, bands array<long>"


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words.

    Words are maximal runs without ASCII white space, with A-Z in lower case. A text
    with fewer words is one shingle as a whole; without words it has none.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return np.array([], np.uint64)
    h = np.fromiter(map(_word_hashes().__getitem__, split), np.uint64, len(split))
    n = min(words, len(h))
    mixed = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def _universal(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, n, np.uint64))


def signature(shingles: np.ndarray, n: int = BANDS * ROWS) -> np.ndarray:
    """Minima of ``n`` universal hashes (multiply, add, shift) over a set of shingles."""
    a, b = _universal(n)
    least = np.full(n, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 1000):
        part = (shingles[at:at + 1000, None] * a + b) >> np.uint64(32)
        np.minimum(least, part.min(axis=0).astype(np.uint32), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mixer = np.random.default_rng(6).integers(0, 1 << 63, (BANDS, ROWS + 1), np.uint64) | np.uint64(1)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            n, classes, signatures, bands = [], [], [], []
            last: dict[str, tuple] = {}
            for text in part.column(1).to_pylist():
                s = shingle_hashes(text)
                n.append(len(s))
                if not len(s):
                    classes.append(None), signatures.append(None), bands.append(None)
                    continue
                name = xxhash.xxh128_hexdigest(s.tobytes())
                if name not in last:
                    least = signature(s)
                    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * mixer[:, :ROWS]
                    keys = np.bitwise_xor.reduce(keys ^ (keys >> np.uint64(31)), axis=1) * mixer[:, ROWS]
                    last[name] = (least.astype(np.uint8).tobytes(), keys.view(np.int64))
                classes.append(name), signatures.append(last[name][0]), bands.append(last[name][1])
            yield pa.record_batch({
                "doc_id": part.column(0), "text_hash": part.column(2), "n_shingles": pa.array(n, pa.int64()),
                "class": pa.array(classes, pa.string()), "signature": pa.array(signatures, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})


def _similar_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("sig_a", "sig_b"))
            near = pa.array((a == b).mean(axis=1) >= SIGNATURE_SHARE)
            yield batch.select(["a", "b"]).filter(near)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.record_batch({
                "id": part.column(0), "shingles": pa.array([shingle_hashes(t).tobytes()
                                                            for t in part.column(1).to_pylist()], pa.binary())})


def _linked(threshold: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return check


def _block_links(threshold: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links between documents of different components in one group of sets."""
        ids, component = (table.column(c).to_numpy() for c in ("node", "component"))
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("shingles")]
        sizes = np.array([len(x) for x in sets], np.int64)
        doc = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        doc, shingle = doc[uses[shingle] > 1], shingle[uses[shingle] > 1]
        _, shingle = np.unique(shingle, return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        doc, shingle = doc[order], shingle[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            a, b = np.searchsorted(shingle, (low, low + 4096))
            part = np.zeros((len(sets), 4096), np.float32)
            part[doc[a:b], shingle[a:b] - low] = 1
            both += part @ part.T
        near = 100 * both >= threshold * (sizes[:, None] + sizes - both)
        a, b = np.nonzero(near & (component[:, None] != component) & (ids[:, None] > ids))
        return pa.table({"a": ids[a], "b": ids[b]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return compare


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [np.frombuffer(v.as_buffer(), np.int64) for v in part.column("shingles")]
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch({"node": np.repeat(part.column("id").to_numpy(), sizes), "n": np.repeat(sizes, sizes),
                                   "shingle": np.concatenate(sets)})


def groups_by_rare_shingles(sets: DataFrame, threshold: int) -> DataFrame:
    """(node, unit): sets (id, shingles) that reach the threshold are in one unit.

    Two such sets share one of their rarest shingles, so a passage that many unlike documents
    hold does not bring them together. Sets that share none of theirs are left out.
    """
    rows = map_arrow(sets, _each_shingle, "node long, n long, shingle long")
    uses = rows.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    of = Window.partitionBy("node")
    shared = rows.join(uses, "shingle").select(
        "node", "shingle", "n", F.count("*").over(of).alias("known"), F.row_number().over(of.orderBy("uses", "shingle")).alias("at"))
    places = F.col("n") - F.ceil(F.col("n") * threshold / 100) + 1
    rare = saved(shared.where(F.col("at") + F.col("n") - F.col("known") <= places).select("node", "shingle"), "rare-shingles")
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("b"))
    found = connected_components(rare.join(hubs, "shingle").select(F.col("node").alias("a"), "b").distinct())
    return found.union(found.select("component", "component").distinct()).toDF("node", "unit")


def links_between_blocks(members: DataFrame, signed: DataFrame, docs: DataFrame, threshold: int,
                         block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Links of ``members`` (leader b, node, component) with the same leader but different components.

    Leaders with more members than a block first have them grouped by rare shingles. In each group,
    the members outside its main component are compared with all others, block by block.
    """
    sets = shingle_sets(members.select("node").distinct(), signed, docs)
    crowded = members.groupBy("b").agg(F.count("*").alias("n")).where(F.col("n") > block_docs).select("b")
    units = members.withColumnRenamed("b", "unit")
    if crowded.limit(1).count():
        # Units by rare shingles get negative numbers, which no leader has.
        many = members.join(crowded, "b", "left_semi").select("node", "component").distinct()
        grouped = groups_by_rare_shingles(sets.join(many.select(F.col("node").alias("id")), "id", "left_semi"), threshold)
        units = (members.join(crowded, "b", "left_anti").select(F.col("b").alias("unit"), "node", "component")
                 .union(many.join(grouped, "node").select(-1 - F.col("unit"), "node", "component")))
    sized = saved(units.join(signed.select("node", "n_shingles"), "node"), "compared-units")

    parts = sized.groupBy("unit", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    blocks = lambda n, size: F.greatest(F.lit(1), F.ceil(n / block_docs), F.ceil(size / BLOCK_SHINGLES))
    largest = F.max(F.struct("n", "component", "size"))
    parts = parts.groupBy("unit").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                      largest.alias("main")).where("components > 1")
    parts = parts.select("unit", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("size")).alias("all_blocks"),
                         blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("apart_blocks"))
    dealt, spread = sized.join(parts, "unit"), F.xxhash64("node")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    tasks = dealt.select("unit", "node", "component", every("apart_blocks").alias("apart"), F.pmod(spread, "all_blocks").alias("other"))
    tasks = tasks.union(dealt.where("component != main").select(
        "unit", "node", "component", F.pmod(spread, "apart_blocks"), every("all_blocks"))).distinct()
    return map_groups(tasks.join(sets.withColumnRenamed("id", "node"), "node"), ["unit", "apart", "other"],
                      _block_links(threshold), "a long, b long").distinct()


def shingle_sets(ids: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in ``ids`` (node), from their whole texts."""
    wanted = signed.join(ids, "node", "left_semi").select("node", "doc_id", "text_hash")
    texts = documents_of(docs, "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    sets = map_arrow(texts.join(wanted, ["doc_id", "text_hash"]).select("node", "text"), _shingle_rows,
                     "id long, shingles binary")
    return saved(sets, "shingle-sets").dropDuplicates(["id"])


def verified_links(pairs: DataFrame, signed: DataFrame, docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The pairs (a, b) whose documents reach the threshold on their full shingle sets."""
    s = signed.select("node", "signature")
    near = (pairs.join(s.select(F.col("node").alias("a"), F.col("signature").alias("sig_a")), "a")
            .join(s.select(F.col("node").alias("b"), F.col("signature").alias("sig_b")), "b"))
    near = saved(map_arrow(near, _similar_signatures, "a long, b long"), "similar-signatures")
    ids = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = shingle_sets(ids, signed, docs)
    full = (near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return saved(map_arrow(full, _linked(threshold), "a long, b long"), "near-links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b): the smallest node that it reaches.

    Alternates two steps until nothing changes. Large-star: each node links its
    larger neighbours to its smallest one. Small-star: each node links its
    smaller neighbours, and itself, to the smallest of them. Minima are combined
    before the shuffle, so a node with many neighbours is no burden.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where("a != b").distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        edges = saved(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "components")
        ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        ends = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("low"))
        if not ends.where("up > 1 or up = 1 and low = 0").limit(1).count():  # every node links straight to its root
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text), by whole texts.

    Columns: doc_id, n_shingles, component_id (smallest id reachable over links, its
    own included), kept (true for that smallest id), text_hash. A null, empty or blank
    text has no shingles and is linked with nothing. A row without an id keeps a null
    component and is kept. Rows that repeat an id are judged each by its own text: links
    are between nodes, one for each class, numbered in the order of id and text hash. If a
    group has its smallest id on several texts, the one with the smallest hash is kept.
    """
    rows = documents_of(docs, "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    signed = saved(map_arrow(rows, _sign, SIGNED_SCHEMA), "signatures")
    classes = (signed.where("class is not null and doc_id is not null").groupBy("class")
               .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")))
    classes = saved(classes.select("class", "first.*").orderBy("doc_id", "text_hash")
                    .withColumn("node", F.monotonically_increasing_id()), "classes")
    first = signed.join(classes, ["class", "doc_id", "text_hash"]).dropDuplicates(["node"])

    buckets = first.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(buckets.join(shared, "bucket"), "bucket-members")
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    leaders = members.join(company, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("company", -F.col("node"))).alias("b"))
    members = saved(members.join(leaders, "bucket").select("bucket", "node", "b"), "bucket-leaders")
    pairs = members.where("node != b").select(F.col("node").alias("a"), "b").distinct()
    links = verified_links(pairs, first, docs, threshold)
    found = connected_components(links)

    named = members.join(found, "node", "left").select(
        "bucket", "b", "node", F.coalesce("component", "node").alias("component"))
    split = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("members"))
    left = saved(named.join(split.where("low < high").select("bucket", "members"), "bucket"), "open-members")
    small = left.where((F.col("members") <= SMALL_BUCKET) & (F.col("node") != F.col("b")))
    x, y = small.alias("x"), small.alias("y")
    across = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.node") > F.col("y.node"))
                    & (F.col("x.component") != F.col("y.component")))
    across = across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    large = saved(left.where(F.col("members") > SMALL_BUCKET).select("b", "node", "component").distinct(), "led")
    more = verified_links(across, first, docs, threshold)
    more = more.union(links_between_blocks(large, first, docs, threshold))
    found = connected_components(links.union(more))

    roots = classes.select(F.col("node").alias("component"), F.col("doc_id").alias("root_id"),
                           F.col("text_hash").alias("root_hash"))
    c = classes.join(found.join(roots, "component"), "node", "left").select(
        "class", F.coalesce("root_id", "doc_id").alias("root_id"), F.coalesce("root_hash", "text_hash").alias("root_hash"))
    is_root = (F.col("doc_id") == F.col("root_id")) & (F.col("text_hash") == F.col("root_hash"))
    return signed.select("doc_id", "n_shingles", "class", "text_hash").join(c, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNotNull() & F.col("root_id").isNotNull(), is_root).otherwise(True).alias("kept"),
        "text_hash")


def without_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns unchanged."""
    groups = saved(near_duplicates(docs, threshold), "near-groups")
    hashed, rows = free_name(docs, "hashed"), free_name(docs, "rows")
    stays = groups.where("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias(rows))
    stays = stays.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), rows)
    d = docs.withColumn(hashed, F.xxhash64(docs["text"]))
    d = d.join(stays, d["doc_id"].eqNullSafe(stays["kept_id"]) & (d[hashed] == stays["kept_hash"]))
    once = d.where(F.col(rows) == 1)
    if stays.where(F.col(rows) > 1).limit(1).count():
        once = once.union(d.where(F.col(rows) > 1).dropDuplicates(["kept_id", hashed]))
    return once.select(*(once[f"`{c}`"] for c in docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")
