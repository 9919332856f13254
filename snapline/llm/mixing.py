"""Mixing of sources to target weights in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of ``block_words`` words. The mix
is a row of slots, grouped into output shards. A pseudorandom permutation deals the sources' slots
to the shards, so a shard's counts are a multinomial draw given the totals, which meet the targets.
The slots of a source then walk through a permutation of its block numbers, and blocks are joined to
slots by number. Everything is a function of slot and block numbers: no shuffle of the corpus
decides the order, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.common import WORD, read_table, stage

BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
WEIGHTS = (3, 1, 2)
#: Documents that one task lays end to end.
RUN_DOCS = 10_000
#: Rounds of an index permutation; each moves about half of all places.
ROUNDS = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(i: Column, n: Column, key: Column) -> Column:
    """The place of ``i`` in a pseudorandom permutation of 0..n-1, one for each ``key``, for any length.

    A round pairs every place with the one that makes up a hashed sum, modulo n. Whether the two
    swap is a hash of the pair, the same seen from either, so no two places ever collide.
    """

    def swapped(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, key), n) - place, n)
        swap = F.xxhash64(turn, key, F.greatest(place, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.pmod(i, n).cast("long"), swapped)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target): the words to take from each source.

    ``share`` times all words are dealt by weight; the weights repeat over the sources in code-point
    order, null last. A target stops at ``most`` times its source's size, and the excess goes to
    the others by weight until none is above. One row per source passes through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # In order of cap per weight, the sources before the first one below its cap are full.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rate = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    rated = weighed.withColumn("rate", rate)
    # The rate rises up to the first such source and falls after it.
    final = F.max(F.when(F.col("cap") > F.col("rate") * F.col("weight"), F.col("rate"))).over(everything)
    target = F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))
    return rated.select("source", "source_size", target.alias("target"))


def _laid_out(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size, and more) with ``start``, the words of the source before them.

    Running sums are taken within runs of documents, then over the runs' totals, so that no task
    gets a whole source.
    """
    runs = max(1, docs.count() // RUN_DOCS)
    placed = docs.withColumn("run", F.pmod(F.xxhash64(F.lit(7), "doc_id", "version"), F.lit(runs)))
    before = Window.partitionBy("source", "run").orderBy("doc_id", "version").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source", "run").agg(F.sum("size").alias("run_size")).select(
        F.col("source").alias("of"), F.col("run").alias("nth"), F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("offset")
    )
    joined = within.join(offsets, within["source"].eqNullSafe(F.col("of")) & (within["run"] == F.col("nth")))
    return joined.select(*docs.columns, (F.col("within") + F.col("offset")).alias("start"))


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(source, block, shard, slot): the block that fills each slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    sized = targets.where("source_size > 0").withColumn("blocks", blocks)
    # A source's last block may be short: the slots are in proportion to blocks, not to words.
    sized = sized.withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
    order = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    sized = stage(sized.withColumn("first", F.coalesce(F.sum("slots").over(order), F.lit(0))), "mix-sources")
    total = sized.agg(F.sum("slots")).first()[0] or 0
    # Slots find their source in an index of equal ranges: each range lists the sources in it.
    width = max(1, -(-total // 4096))
    listed = sized.where("slots > 0").select(
        "*", F.explode(F.expr(f"sequence(first div {width}, (first + slots - 1) div {width})")).alias("range")
    )
    drawn = sized.sparkSession.range(total).select(
        F.col("id").alias("slot"), permuted(F.col("id"), F.lit(max(total, 1)).cast("long"), F.lit(0)).alias("ticket")
    )
    found = drawn.withColumn("range", F.expr(f"ticket div {width}")).join(listed, "range").where(
        (F.col("ticket") >= F.col("first")) & (F.col("ticket") < F.col("first") + F.col("slots"))
    )
    # The same permutation serves each pass over a source: a second pass repeats blocks once.
    return found.select(
        "source", permuted(F.col("ticket") - F.col("first"), F.col("blocks"), F.xxhash64("source")).alias("block"),
        F.expr(f"slot div {shard_blocks}").alias("shard"), F.expr(f"slot % {shard_blocks}").alias("slot"),
    )


def _pieces(laid: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block it reaches into: ``block``, and ``skip`` and ``words`` in the document."""
    block = F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    cut = laid.where("size > 0").select("*", block.alias("block"))
    first = F.greatest(F.col("block") * block_words, F.col("start"))
    last = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    return cut.select("*", (first - F.col("start")).alias("skip"), (last - first).alias("words"))


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select("doc_id", "source", F.xxhash64("text").alias("version"), word_count(F.col("text")).alias("size"), *more)


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: ``size``, ``source_size``, its source's ``target``, and the words the mix takes of it.

    A document without words, or with a null text, has size 0 and nothing is taken. A null source
    is a source of its own. Rows that repeat a document count as documents of their own. An empty
    table gives an empty result.
    """
    laid = stage(_laid_out(stage(_sized(docs), "mix-sizes")), "mix-layout")
    targets = stage(source_targets(laid), "mix-targets")
    takes = draw_slots(targets, block_words).groupBy("source", "block").agg(F.count(F.lit(1)).alias("takes"))
    takes = takes.select(F.col("source").alias("of"), F.col("block").alias("nth"), "takes")
    pieces = _pieces(laid.select("source", "doc_id", "start", "size"), block_words)
    joined = pieces.join(takes, pieces["source"].eqNullSafe(F.col("of")) & (pieces["block"] == F.col("nth")), "left")
    taken = joined.groupBy("source", "doc_id", "start", "size").agg(F.coalesce(F.sum(F.col("words") * F.col("takes")), F.lit(0)).alias("taken"))
    idle = laid.where("size = 0").select("source", "doc_id", "start", "size", F.lit(0).cast("long").alias("taken"))
    by_source = targets.withColumnRenamed("source", "of")
    return taken.unionByName(idle).join(by_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``source``, ``doc_ids`` and the block's words as ``text``.

    Words are joined by single spaces. Nulls, empty texts and repeated rows are treated as in
    ``words_taken``; an empty table gives an empty mix.
    """
    # Only sizes are laid out; the texts join their places once, by the number of their row.
    texts = stage(_sized(docs, "text").withColumn("row", F.monotonically_increasing_id()), "mix-texts")
    laid = stage(_laid_out(texts.drop("text")), "mix-layout")
    targets = stage(source_targets(laid), "mix-targets")
    slots = draw_slots(targets, block_words, shard_blocks).groupBy("source", "block").agg(
        F.collect_list(F.struct("shard", "slot")).alias("slots")
    )
    slots = slots.select(F.col("source").alias("of"), F.col("block").alias("nth"), "slots")
    split = texts.select("row", "text").join(laid, "row").withColumn("all_words", F.expr("filter(split(text, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')"))
    pieces = _pieces(split.select("source", "doc_id", "start", "size", "all_words"), block_words).select(
        "source", "block", "start", "doc_id", F.expr("array_join(slice(all_words, cast(skip + 1 as int), cast(words as int)), ' ')").alias("piece")
    )
    blocks = pieces.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("start", "doc_id", "piece"))).alias("parts"))
    return (
        blocks.join(slots, blocks["source"].eqNullSafe(F.col("of")) & (blocks["block"] == F.col("nth")))
        .select(F.explode("slots").alias("at"), "source", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.piece", " ").alias("text"))
        .select("at.shard", "at.slot", "source", "doc_ids", "text")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes of it."""
    taken = words_taken(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
