"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; texts with many shared word runs differ in few of
them. Fingerprints at most `max_bits` apart are linked. They are cut into so
many segments that linked ones agree, but for one bit at most, in one of them.
Every fingerprint is filed under each segment's value and looks up the values
in the one-bit Hamming ball around it; of two values one bit apart, only the
one without that bit looks up the other. Each hit is verified on all 64 bits.
Equal fingerprints are folded before the search, so a text copied a million
times is looked up once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmworks.llm.components import connected_components
from crmworks.llm.text import read_documents
from crmworks.session import cut_lineage


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Bit i is set if it is set in more than half of the XXH64 hashes (seed 42) of
    the text's word shingles, repeats included. A text of fewer words is one
    shingle.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, simhash) for every row of `docs`, over the whole text. Ids are numbers, or else text."""
    kind = "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "long"

    def of_batches(batches):
        import pyarrow as pa

        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast(kind), F.col("text").cast("binary")) \
        .mapInArrow(of_batches, f"doc_id {kind}, simhash long")


def _file(marks: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under the value of each of its segments: (simhash, segment, low, width, value)."""
    segments = max_bits // 2 + 1
    ends = [64 * i // segments for i in range(segments + 1)]
    value = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(low).alias("low"), F.lit(high - low).alias("width"),
                 F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("value"))
        for i, (low, high) in enumerate(zip(ends, ends[1:]))])
    return marks.select("simhash", F.explode(value).alias("s")).select("simhash", "s.*")


def _ball(filed: DataFrame) -> DataFrame:
    """Every value that a fingerprint looks up: its own (flip -1), and those with one more bit set."""
    return (filed.withColumn("flip", F.explode(F.sequence(F.lit(-1), F.col("width") - 1)))
            .where("flip < 0 OR (shiftright(value, flip) & 1) = 0")
            .withColumn("value", F.expr("IF(flip < 0, value, value | shiftleft(1L, flip))")))


def close_pairs(marks: DataFrame, max_bits: int = 3, crowded: DataFrame | None = None) -> DataFrame:
    """Every pair of different fingerprints at most `max_bits` apart: (a, b).

    `marks` has one column of distinct fingerprints. Pairs that only meet under
    the (segment, value) rows of `crowded` are left out.
    """
    filed = _file(marks, max_bits)
    table = filed.select(F.col("simhash").alias("b"), "segment", "value")
    if crowded is not None:
        table = table.join(crowded, ["segment", "value"], "left_anti")
    return (_ball(filed).withColumnRenamed("simhash", "a").join(table, ["segment", "value"])
            .where((F.col("flip") >= 0) | (F.col("a") < F.col("b")))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def crowd_links(marks: DataFrame, max_bits: int, crowded: DataFrame) -> DataFrame:
    """Links that connect whatever is at most `max_bits` apart under the crowded values: (a, b).

    Instead of comparing all pairs, every fingerprint marks the points around it
    in the bits outside the segment. All that mark a point are linked to one
    that is nearest to it. Two fingerprints within `max_bits` share such a point,
    and no link is longer than that. A point has a bounded number of marks.
    """
    spark = marks.sparkSession
    filed = _file(marks, max_bits)
    near = max_bits // 2
    spots = []
    for segment, low, width in filed.select("segment", "low", "width").distinct().collect():  # one row for each segment
        outside = [1 << i for i in range(64) if not low <= i < low + width]
        for radius in range(max_bits - near + 1):
            for bits in itertools.combinations(outside, radius):
                point = sum(bits)
                spots.append((segment, radius, point - (1 << 64) if point >> 63 else point))
    around = F.broadcast(spark.createDataFrame(spots, "segment int, radius int, point long"))
    marked = (_ball(filed).join(crowded, ["segment", "value"], "left_semi").join(around, "segment")
              .where((F.col("flip") < 0) | (F.col("radius") <= max_bits - 1 - near))
              .withColumn("point", F.expr("simhash ^ point ^ IF(flip < 0, 0L, shiftleft(1L, low + flip))")))
    nearest = F.min(F.when((F.col("flip") < 0) & (F.col("radius") <= near), F.col("simhash"))) \
        .over(Window.partitionBy("segment", "point"))
    return marked.select(F.col("simhash").alias("a"), nearest.alias("b")).where("a != b").distinct()


def close_links(marks: DataFrame, max_bits: int = 3, crowd: int = 1_000) -> DataFrame:
    """Links (a, b) whose connected groups are those of all pairs at most `max_bits` apart.

    Pairs are compared under values that up to `crowd` fingerprints share;
    larger crowds, such as those of a page template with many variants, are
    linked through points. Above 4 bits the points are too many, and all pairs
    are compared.
    """
    if max_bits > 4:
        return close_pairs(marks, max_bits)
    crowded = cut_lineage(_file(marks, max_bits).groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n"))
                          .where(F.col("n") > crowd).select("segment", "value"))
    if crowded.isEmpty():
        return close_pairs(marks, max_bits)
    return close_pairs(marks, max_bits, crowded).unionByName(crowd_links(marks, max_bits, crowded))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    `docs` has doc_id and text; other columns are ignored. Returns doc_id,
    simhash and component_id, the smallest doc_id of the group, one row per
    input row. NULL, empty and blank texts have fingerprint 0 and are linked like
    any other. A group without any doc_id has a NULL component_id.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(distinct.select("simhash"), max_bits)) \
        .withColumnRenamed("node", "simhash")
    linked = cut_lineage(distinct.join(roots, "simhash"))
    groups = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (marked.join(distinct, "simhash")
            .join(groups.select("simhash", "component_id"), "simhash", "left")
            .select("doc_id", "simhash", F.coalesce("component_id", "first_id").alias("component_id")))


def _row_key() -> Column:
    """Text that tells rows apart by doc_id and text, in the order of doc_id, NULL last."""
    number = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("none")), F.lit("-"), F.hex(F.xxhash64("text")))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, then by a hash of its text.

    Keeps the columns of `docs`. Rows may share a doc_id or have none: their texts
    are judged apart. Of rows equal in both, one stays. Which rows stay is decided
    on short keys, so texts are only moved once.
    """
    groups = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"), **options)
    kept = cut_lineage(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row_key")).agg(F.count(F.lit(1)).alias("rows")))
    keyed = docs.select(F.struct("*").alias("whole"), _row_key().alias("row_key"))
    single = keyed.join(kept.where("rows = 1"), "row_key", "left_semi")
    repeated = kept.where("rows > 1")
    if not repeated.isEmpty():
        again = keyed.join(repeated, "row_key", "left_semi").groupBy("row_key").agg(F.first("whole").alias("whole"))
        single = single.unionByName(again)
    return single.select("whole.*")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    groups = near_duplicates(read_documents(spark, base, "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
