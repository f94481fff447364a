"""Predefined corpus queries taking `(spark, data_dir)`. Each reports on every document, with hashes instead of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busbar.llm import (
    decontamination,
    lines,
    passages,
    quality,
    simhash,
    subwords,
    suffix_array,
    toxicity,
)
from busbar.llm.documents import document_text

# DuckDB reference implementation of `benchmark_overlap`; the tests compare the two.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes FROM words WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)], (SELECT sizes FROM sizes))) AS size FROM words
), windows AS (
    SELECT is_item, id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda first: {first: first, phrase: array_to_string(words[first:first + size - 1], ' ')}), recursive := true)
    FROM sized WHERE size > 0
), hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item, unnest(range(document.first, document.first + document.size)) AS word
    FROM windows document JOIN windows item USING (phrase) WHERE item.is_item AND NOT document.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read `doc_id` and the given column, aliased to `label`, from the `labels` table."""
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document when every repeated 400-byte substring is dropped."""
    return suffix_array.remove_repeated_bytes(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.octet_length(document_text()).cast("long").alias("n_bytes"),
        _total_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document as near duplicates of earlier passages, and the source documents."""
    return passages.remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("word_spans").alias("n_removed"),
        _array_size("word_spans").alias("n_spans"),
        (F.col("is_source") | (F.size("word_spans") > 0)).alias("has_duplicate"),
        F.col("source_ids").alias("source_doc_ids"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which benchmark items they match."""
    overlap = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines removed from each document as exact or near duplicates, and the documents that retain them."""
    return lines.remove_repeated_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        _array_size(lines.text_lines()).alias("n_lines"),
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def subword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with BPE-dropout, and whether they decode to the original text."""
    encoded = subwords.encode(read(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", _array_size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are `held_out`, with their labels excluded from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = quality.fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are `held_out`, with their labels excluded from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity_model(
        documents, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
