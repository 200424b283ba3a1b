"""Corpus table schemas and readers, and the keys used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 encoded text as a column named ``bytes``."""
    return text().cast("binary").alias("bytes")


def word_count() -> Column:
    """Count the words in each document."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")


def key_columns() -> list[Column]:
    """Return the expressions for a document's join key (``KEY_COLUMNS``), which is never null.

    Distinct IDs always produce distinct keys. Rows with duplicate or null IDs are distinguished by a hash of their
    text, which also avoids partition skew. Rows with the same ID and text share a key.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        F.xxhash64(doc_id, text()).alias("key_hash"),
    ]


def materialize_with_empty_check(findings: DataFrame) -> DataFrame:
    """Apply ``limit(0)`` to already materialized findings if they are empty, so the join to documents is pruned.

    Otherwise Spark eliminates the join only after shuffling the documents, and then no longer splits partitions
    skewed by duplicates.
    """
    return findings.limit(0) if findings.isEmpty() else findings


def packed(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest each row in a ``record`` struct to avoid name clashes with temporary columns."""
    return docs.select(*key_columns(), F.struct("*").alias("record"))
