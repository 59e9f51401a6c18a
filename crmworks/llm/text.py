"""Text expressions and reading helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.sources.tables import read_table

#: A run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in `text`; NULL counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold 0..folds-1 of a document, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def read_documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "documents", columns)
