"""Mixes sources to target weights, counted in words.

1. Each source has a weight. All sources together give as many words as they
   hold; a source's target is its share by weight, but at most ``max_repeats``
   times its own words. What that cuts off is shared again by weight.
2. A source's documents are dealt by hash into blocks, in a random but
   repeatable order. A target of, say, 1.4 times the source takes every block
   once and then the first blocks again until 0.4 of the words are reached. The
   document at that cut is taken whole if that comes nearer to the target.
3. A splitting tree deals the blocks to output shards. At each node, the
   blocks of all sources are split between the two halves by drawing without
   replacement, so that each half gets its exact number of blocks and a
   source's share of them follows the multivariate hypergeometric law. A source's
   blocks go to the shards in order, so no block is dealt twice.
4. Within a shard, rows are ordered by hash.

Everything is DataFrame expressions; only sizes and ids are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import documents_of, free_name, read_table
from shelfspark.session import saved

WORD = r"[^\x20\x09-\x0D]+"
SHARD_WORDS = 2_500_000
BLOCKS_PER_SHARD = 16
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its words (source_size) and the words the mix should take (target).

    ``weights`` are dealt to the sources by code point, null last, and repeat.
    The sources at their limit are those whose limit for each unit of weight is
    below the common level, which running sums in that order give at once. The
    windows are over one row for each source.
    """
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("key", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("key") % len(weights) + 1))
    limit = F.col("source_size") * max_repeats
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    s = (s.withColumn("words", F.sum("source_size").over(everything))
         .withColumn("limits_before", F.sum(limit).over(by_level) - limit)
         .withColumn("weights_from", F.sum("weight").over(everything)
                     - F.sum("weight").over(by_level) + F.col("weight")))
    level = (F.col("words") - F.col("limits_before")) / F.col("weights_from")
    s = s.withColumn("level", F.when(level * F.col("weight") < limit, level))
    common = F.max("level").over(everything)
    target = F.when(F.col("level").isNull(), limit.cast("double")).otherwise(common * F.col("weight"))
    return s.select("key", "source", "source_size", target.alias("target"))


def _log_factorial(n: Column) -> Column:
    """Logarithm of n!, from Stirling's series at n + 7."""
    z = n + F.lit(8.0)
    product = reduce(lambda p, k: p * (n + F.lit(float(k))), range(2, 8), n + F.lit(1.0))
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) - F.log(product)


def hypergeometric(rest: Column, left: Column, n: Column, u: Column) -> Column:
    """How many of ``n`` blocks are among the ``left`` ones drawn from ``rest``, for a uniform ``u`` in [0, 1).

    Outcomes are tried from the likeliest one outwards, up to ten deviations away, so the
    work grows with the root of the number of blocks.
    """
    outside = rest - n - left
    low, high = F.greatest(F.lit(0), -outside), F.least(n, left)
    mode = F.floor((n + 1).cast("double") * (left + 1) / (rest + 2)).cast("long")
    first = F.struct(F.greatest(low, F.least(high, mode)).cast("long").alias("mode"))

    def start(m: Column) -> Column:
        logs = [_log_factorial(x) for x in (n, rest - n, left, rest - left)]
        less = [_log_factorial(x) for x in (rest, m, n - m, left - m, outside + m)]
        p = F.exp(sum(logs[1:], logs[0]) - sum(less[1:], less[0]))
        return F.struct(m.alias("mode"), m.alias("got"), (u - p).alias("open"), p.alias("up"), p.alias("down"))

    def step(state: Column, i: Column) -> Column:
        m = state["mode"]
        x, y = (m + i - 1).cast("double"), (m - i + 1).cast("double")
        up = state["up"] * (n - x) * (left - x) / ((x + 1) * (outside + x + 1))
        down = state["down"] * y * (outside + y) / ((n - y + 1) * (left - y + 1))
        return F.when(state["open"] < 0, state).otherwise(F.struct(
            m.alias("mode"), F.when(state["open"] < up, m + i).when(state["open"] < up + down, m - i).otherwise(m).alias("got"),
            (state["open"] - up - down).alias("open"), up.alias("up"), down.alias("down")))

    reach = F.greatest(F.lit(1), F.least(high - low, F.ceil(5 * F.sqrt(high)) + 10)).cast("long")
    started = F.transform(F.array(first), lambda f: start(f["mode"]))
    return F.transform(started, lambda s: F.aggregate(F.sequence(F.lit(1).cast("long"), reach), s, step)["got"])[0]


def _left_share(blocks: Column, all_blocks: Column, left: Column, seed: Column) -> Column:
    """Of each source's blocks in a node, how many go left: one draw for each source, without replacement."""
    def one(state: Column, b: Column) -> Column:
        u = F.pmod(F.xxhash64(seed, b["key"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
        goes = hypergeometric(state["rest"], state["open"], b["n"], u)
        return F.transform(F.array(goes), lambda g: F.struct(
            (state["rest"] - b["n"]).alias("rest"), (state["open"] - g).alias("open"),
            F.concat(state["got"], F.array(g)).alias("got")))[0]

    first = F.struct(all_blocks.alias("rest"), left.alias("open"), F.array().cast("array<long>").alias("got"))
    return F.aggregate(blocks, first, one)["got"]


def split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deals ``quotas`` (key, n blocks) to shards: rows (key, shard, from_block, to_block).

    The shards' totals differ by one at most, and each source's blocks are all dealt.
    """
    node = quotas.where("n > 0").agg(F.sort_array(F.collect_list(F.struct("key", "n"))).alias("blocks"))
    node = node.select("blocks", F.lit(0).alias("low"), F.lit(shards).alias("high"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda s, b: s + b["n"])
        width = F.col("high") - F.col("low")
        middle = F.col("low") + (width / 2).cast("int")
        node = node.select("*", total.alias("total"), middle.alias("middle"))
        left = F.round(F.col("total") * (F.col("middle") - F.col("low")) / F.greatest(width, F.lit(1))).cast("long")
        node = node.withColumn("got", _left_share(F.col("blocks"), F.col("total"), left,
                                                  F.hash(F.lit(seed), "low", "high")))
        goes_left = F.transform("blocks", lambda b, i: F.struct(b["key"].alias("key"), F.get("got", i).alias("n")))
        goes_right = F.transform("blocks", lambda b, i: F.struct(b["key"].alias("key"),
                                                                 (b["n"] - F.get("got", i)).alias("n")))
        halves = F.when(width > 1, F.array(
            F.struct(goes_left.alias("blocks"), F.col("low"), F.col("middle").alias("high")),
            F.struct(goes_right.alias("blocks"), F.col("middle").alias("low"), F.col("high")))).otherwise(
            F.array(F.struct("blocks", "low", "high")))
        node = node.select(F.explode(halves).alias("h")).select(
            F.filter("h.blocks", lambda b: b["n"] > 0).alias("blocks"), "h.low", "h.high")
    dealt = node.select(F.explode("blocks").alias("b"), F.col("low").alias("shard")).select("b.key", "b.n", "shard")
    upto = F.sum("n").over(Window.partitionBy("key").orderBy("shard"))
    return dealt.select("key", "shard", (upto - F.col("n")).alias("from_block"), upto.alias("to_block"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    Columns: doc_id, row_hash (of source and text), size (words), source_size, target,
    draws: for each copy taken, its epoch, its output shard and its words. Documents
    are taken whole: the one at a source's cut goes in if at least half of it fits, so a
    source misses its target by half a document at most. A null text
    has no words, and rows without words are never drawn; a null source is a
    source like any other, the last in order. Repeated rows count each for itself.
    """
    sizes = saved(documents_of(docs, "doc_id", "source", "text").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("source", "text").alias("row_hash")), "mix-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_words))
    block_words = max(1, total // (shards * BLOCKS_PER_SHARD))

    wanted = F.round("target").cast("long")
    sources = source_targets(sizes, weights, max_repeats).select(
        "*", F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)).alias("blocks"),
        F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).alias("epochs"))
    sources = saved(sources.withColumn("rest", wanted - F.col("epochs") * F.col("source_size")), "mix-sources")

    order = F.xxhash64(F.lit(seed), "doc_id", "row_hash")
    s, t = sizes.alias("s"), sources.alias("t")
    placed = (s.join(t, F.expr("s.source <=> t.source"))
              .select("s.doc_id", "s.row_hash", "s.size", "t.key", "t.source_size", "t.target", "t.epochs", "t.rest",
                      order.alias("order"), F.pmod(order, F.col("t.blocks")).alias("block")))

    blocks = placed.groupBy("key", "block").agg(F.sum("size").alias("words"), F.first("epochs").alias("epochs"),
                                                F.first("rest").alias("rest"))
    blocks = blocks.where("words > 0")
    in_order = Window.partitionBy("key").orderBy("block")
    blocks = saved(blocks.select("key", "block", "epochs", (F.row_number().over(in_order) - 1).alias("at"), "rest",
                                 (F.sum("words").over(in_order) - F.col("words")).alias("before")), "mix-blocks")
    quotas = blocks.groupBy("key").agg(
        F.count("*").alias("there"), (F.first("epochs") * F.count("*") + F.count_if(F.col("before") < F.col("rest")))
        .alias("n"))
    dealt = (split_blocks(quotas.select("key", "n"), shards, seed).join(quotas.select("key", "there"), "key")
             .select("key", "there", "shard", F.explode(F.sequence(F.col("from_block"), F.col("to_block") - 1))
                     .alias("draw"))
             .groupBy("key", F.expr("draw % there").alias("at"))
             .agg(F.array_sort(F.collect_list(F.struct(F.expr("int(draw div there)").alias("epoch"), "shard")))
                  .alias("copies")))
    dealt = blocks.join(dealt, ["key", "at"], "left").select("key", "block", "before", "copies")

    inside = Window.partitionBy("key", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    still = F.col("rest") - F.col("before") - F.col("inside")
    words = lambda c: F.when(c["epoch"] < F.col("epochs"), F.col("size")).otherwise(
        F.when(2 * still >= F.col("size"), F.col("size")).otherwise(0))
    draws = F.filter(F.transform("copies", lambda c: F.struct(
        c["epoch"].alias("epoch"), c["shard"].alias("shard"), words(c).alias("words"))), lambda d: d["words"] > 0)
    return placed.join(dealt, ["key", "block"], "left").select(
        "doc_id", "row_hash", "size", "source_size", "target",
        F.coalesce(draws, F.array().cast("array<struct<epoch:int,shard:int,words:bigint>>")).alias("draws"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, by shard and shuffled within it.

    All columns are kept as they are.
    """
    taken = saved(mix_sources(docs, **options).where(F.size("draws") > 0), "mix-draws")
    once = taken.groupBy("doc_id", "row_hash").agg(F.flatten(F.collect_list("draws")).alias("draws"),
                                                   F.count("*").alias("rows"))
    row, held, hashed = (free_name(docs, c) for c in ("row", "held", "hashed"))
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias(row))
    whole = whole.withColumn(hashed, F.xxhash64(f"{row}.source", f"{row}.text"))
    if once.where("rows > 1").limit(1).count():
        whole = whole.dropDuplicates([row])
    d, o = whole.alias("d"), once.alias("o")
    copies = d.join(o, (F.col(f"d.{row}.doc_id").eqNullSafe(F.col("o.doc_id")))
                    & (F.col(f"d.{hashed}") == F.col("o.row_hash"))).select(
        F.col(f"d.{row}").alias(row), F.explode("o.draws").alias(held))
    columns = [F.col(row)[c].alias(c) for c in docs.columns]
    return (copies.repartition(F.col(f"{held}.shard"))
            .sortWithinPartitions(f"{held}.shard", F.xxhash64(f"{row}.doc_id", f"{held}.epoch", F.lit(1)))
            .select(*columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix of all sources takes from it."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      F.aggregate("draws", F.lit(0).cast("long"), lambda s, d: s + d["words"]).alias("taken"),
                      F.transform("draws", lambda d: d["shard"]).alias("shards"))
