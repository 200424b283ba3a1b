"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm import corpus, credentials, decontamination, spans
from odograph.llm.chunk_dedup import remove_repeated_chunks
from odograph.llm.corpus import read_documents, read_table
from odograph.llm.html_extraction import extract_main_text
from odograph.llm.mixing import cyclic_weights, plan_mix
from odograph.llm.near_duplicates import find_near_duplicate_groups
from odograph.llm.quality import QualityModel, train_quality_model
from odograph.llm.sharding import write_shards
from odograph.llm.suffix_dedup import remove_repeated_windows
from odograph.storage.scratch import new_scratch_path

NUM_SHARDS = 24
MIN_QUALITY = 0.7


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 24 shuffled shards balanced by row count, and return a manifest of the written rows."""
    written = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    return written.select(
        "doc_id",
        (F.octet_length(corpus.text()).cast("long") + 8).alias("size"),
        F.crc32(corpus.text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, including weak matches found near the other part of their credential.

    A strong finding spans its full match, so an assignment starts at the variable name. A weak finding spans only
    its value.
    """
    strong_kinds = [pattern.kind for pattern in credentials.STRONG_PATTERNS]
    all_kinds = strong_kinds + [pattern.kind for pattern in credentials.WEAK_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_entry(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*strong_kinds), finding.match_start).otherwise(
            finding.start
        )
        text = F.concat_ws(":", finding.kind, start, finding.stop)
        return F.struct(
            start, F.array_position(F.lit(all_kinds), finding.kind), text.alias("text")
        )

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_entry))["text"], ","
        )

    return credentials.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized data mix, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs)).usage()


def chunk_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and report how much was removed."""
    return remove_repeated_chunks(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", *_removal_metrics(), "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. A quarter of the documents are held out as a test set."""
    score = _fit_quality_model(spark, data_dir).score().alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def window_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is repeated in the corpus, and summarise the result per document."""
    cleaned = remove_repeated_windows(read_documents(spark, data_dir), length=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        *_removal_metrics(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, allowing up to 10% of their characters to differ."""
    docs = read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination(docs, leaks)


def _fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_quality_model(read_documents(spark, data_dir), labels)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _removal_metrics() -> list[Column]:
    return [
        spans.total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
