"""Mixing sources towards even weights without losing a document.

A source's weight is its share of all words raised to an exponent (temperature
mixing). The exponent is narrowed down until the weights are as even as asked,
or until the smallest source would be repeated too often. Weights become whole
documents by permuting blocks: a source's documents are dealt into blocks, every
full pass takes all blocks, and the last pass takes blocks in random order until
the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.workspace import materialize

#: Words that one block holds on average.
BLOCK_WORDS = 1 << 20


def mixing_exponent(shares: DataFrame, evenness: float, most_repeats: float, sections: int = 16, rounds: int = 5) -> float:
    """The smallest exponent in [0, 1] that keeps both limits.

    `shares` has one `share` per source. The entropy of the weights, as a part of
    the largest possible, must not exceed `evenness`, and no source may be passed
    more than `most_repeats` times for one pass of the largest. Both fall as the
    exponent rises, so the interval that holds the answer is cut into sections
    again and again, each time by one aggregation over the sources.
    """
    largest, smallest, sources = shares.agg(F.max("share"), F.min("share"), F.count(F.lit(1))).first()
    if sources < 2 or largest == smallest:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * k / sections for k in range(sections)]
        sums = shares.agg(*[f for a in tried for f in (
            F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")))]).first()
        fits = [a for k, a in enumerate(tried)
                if (math.log(sums[2 * k]) - a * sums[2 * k + 1] / sums[2 * k]) / math.log(sources) <= evenness
                and (largest / smallest) ** (1 - a) <= most_repeats]
        step = (high - low) / sections
        high = fits[0] if fits else high
        low = max(low, high - step)
    return high


def _key(name: str, *parts: Column | str) -> Column:
    return F.xxhash64(F.lit(name), *parts)


def mix_sources(docs: DataFrame, evenness: float = 0.95, most_repeats: float = 2.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` repeated so that sources reach their weights, with `epoch`, `block` and `place`.

    Every document is used at least once: the largest source is passed once, each
    other one (largest / own share) ^ (1 - exponent) times. `epoch` counts the
    passes from 1; sorting by epoch, block and place gives the training order.
    Needs doc_id, source and text. Shares count words; a document without any
    counts as one word. Null is a source of its own. Rows with the same doc_id
    share their fate, and an empty table gives an empty one. Columns named epoch,
    block or place are replaced.
    """
    docs = docs.drop("epoch", "block", "place")
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")
    sized = materialize(docs.select(source.alias("_source"), _key("deal", "doc_id").alias("_deal"),
                                    _key("place", "doc_id").alias("_place"), words.alias("words")), "source_words")
    sizes = sized.groupBy("_source").agg(F.sum("words").alias("words")).transform(materialize, "source_sizes")
    total, largest = sizes.agg(F.sum("words"), F.max("words")).first()
    if not total:
        return docs.select("*", F.lit(1).alias("epoch"), F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("place"))
    exponent = mixing_exponent(sizes.select((F.col("words") / total).alias("share")), evenness, most_repeats)
    passes = F.pow(F.lit(float(largest)) / F.col("words"), F.lit(1.0 - exponent))
    plan = sizes.select("_source", F.ceil(F.col("words") / block_words).alias("_blocks"),
                        F.floor(passes).cast("int").alias("_full"),
                        ((passes - F.floor(passes)) * F.col("words")).alias("_budget"))
    plan = materialize(plan, "source_plan")
    block = F.pmod("_deal", F.col("_blocks"))
    dealt = sized.join(plan, "_source").withColumn("_block", block)
    order = Window.partitionBy("_source").orderBy(_key("last pass", "_block"), "_block")
    blocks = (dealt.groupBy("_source", "_block", "_full", "_budget").agg(F.sum("words").alias("words"))
              .withColumn("_left", F.col("_budget") - F.sum("words").over(order) + F.col("words")))
    blocks = materialize(blocks.select("_source", "_block", "_full", "words", "_left"), "source_blocks")
    # The budget runs out inside one block of each source: there, documents count up to a last place.
    within = Window.partitionBy("_source", "_block").orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    last = (dealt.select("_source", "_block", "_place", F.col("words").alias("own"))
            .join(blocks.where("_left > 0 and _left < words").select("_source", "_block", "_left"), ["_source", "_block"])
            .withColumn("_sum", F.sum("own").over(within)).where("_sum <= _left")
            .groupBy("_source", "_block").agg(F.max("_place").alias("_last")))
    ends = blocks.join(last, ["_source", "_block"], "left").select(
        "_source", "_block", "_full",
        F.when(F.col("_left") >= F.col("words"), F.lit(2**63 - 1)).otherwise(F.col("_last")).alias("_last"))
    chosen = (docs.withColumn("_source", source).join(plan.select("_source", "_blocks"), "_source")
              .withColumn("_block", F.pmod(_key("deal", "doc_id"), F.col("_blocks")))
              .join(materialize(ends, "source_ends"), ["_source", "_block"]))
    copies = F.col("_full") + F.coalesce(_key("place", "doc_id") <= F.col("_last"), F.lit(False)).cast("int")
    return (chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), copies)))
            .select(*docs.columns, "epoch", _key("order", "epoch", "_source", "_block").alias("block"),
                    _key("order", "epoch", "doc_id").alias("place")))
