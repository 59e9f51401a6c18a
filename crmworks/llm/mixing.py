"""Mixing sources to target weights by an exact token budget per source.

Every document gets a hash-random key. Inside a source, documents are ordered
by that key in key ranges of similar size; a prefix sum over the ranges and one
inside each range give the words that come before a document. A source takes
its whole order as often as its budget holds it, then the start of the order
up to the exact word. Keys depend on the document's id and text alone, so reruns
agree and documents without an id of their own are ordered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmworks.llm.text import read_documents, word_count
from crmworks.session import cut_lineage

#: Largest number of source rows that is broadcast to all executors.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    `sizes` has source and source_size, one row per source. Sources in code
    point order, NULL last, weigh `weights` in turn and share the sum of all
    sizes. A target stops at `most_repeats` times its source's size; what it
    gives up is shared by weight among the others. With `level` words per unit
    of weight, a target is therefore min(most_repeats * size, level * weight),
    and `level` is the one at which the targets add up to all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    first_capped = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(first_capped.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(first_capped.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", share)
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _order_key(seed: int):
    """Hash-random position of a document in its source's order, 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3,
                seed: int = 17, range_rows: int = 2_000) -> DataFrame:
    """Words that the mix takes of every document.

    `docs` has doc_id, text and source; other columns are ignored. Returns
    doc_id, source, size (words of the text), source_size, target, epochs (whole
    passes over the source), order_key and taken (words taken, repeats
    counted), one row per input row. The words taken of a source add up to its
    target, rounded. NULL and empty texts have size 0 and nothing is taken of
    them; a NULL source is a source of its own.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    _order_key(seed).alias("order_key")))
    counts = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                     F.count(F.lit(1)).alias("n_docs")))
    largest = counts.agg(F.max("n_docs")).first()[0] or 0
    bits = max(0, (largest // range_rows).bit_length())
    key_range = F.shiftright("order_key", 63 - bits).alias("key_range")
    budgets = (source_targets(counts.drop("n_docs"), weights, most_repeats)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size")))
                           .otherwise(0).cast("long"))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sized.groupBy("source", key_range).agg(F.sum("size").alias("range_size"))
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))))
    ranges = ranges.alias("r").join(budgets.alias("b"), F.expr("r.source <=> b.source")).select(
        F.col("r.source").alias("r_source"), F.col("key_range").alias("r_range"), "range_start",
        "source_size", "target", "epochs", "rest")
    inside = Window.partitionBy("source", "key_range").orderBy("order_key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("key_range", key_range) \
        .withColumn("words_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    last_pass = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("range_start") - F.col("words_before")))
    return (placed.join(ranges, F.expr("source <=> r_source AND key_range = r_range"))
            .select("doc_id", "source", "size", "source_size", "target", "epochs", "order_key",
                    (F.col("epochs") * F.col("size") + last_pass).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with the columns of `docs`.

    The order key at which a source's budget ends decides its documents, so
    texts are neither sorted nor shuffled. The one document per source on which
    the budget ends stays whole. Documents without words are left out.
    """
    mix = mix_sources(docs, seed=seed, **options)
    cuts = cut_lineage(mix.groupBy("source").agg(
        F.max("epochs").alias("cut_epochs"),
        F.max(F.when(F.col("taken") > F.col("epochs") * F.col("size"), F.col("order_key"))).alias("cut_key")))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    copies = F.col("cut_epochs") + F.coalesce((F.col("order_key") <= F.col("cut_key")).cast("long"), F.lit(0))
    whole = docs.select(F.struct("*").alias("whole"), "source", _order_key(seed).alias("order_key"),
                        F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("has_words"))
    return (whole.join(cuts, F.expr("source <=> cut_source")).where("has_words").withColumn("copies", copies)
            .where("copies > 0")
            .select("whole", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("whole.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken of every document when the corpus sources are mixed 1 : 2 : 3."""
    return mix_sources(read_documents(spark, base, "doc_id", "text", "source")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
