"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

`sf_dir` contains the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, regardless of name, and updates `n_chars` when it edits the text. Null text is treated as empty but stays
null, null IDs sort last, and duplicate rows are retained until the near-duplicate stage deduplicates them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busbar.llm import decontamination, lines, simhash, subwords, toxicity
from busbar.llm.queries import read, read_labels
from busbar.runtime import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `docs` and all their labels, then drop the documents it predicts as toxic."""
    model = toxicity.fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    return (
        toxicity.score_toxicity(_pack_rows(docs), model)
        .where("predicted = 0")
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    A document consisting of one short line may match another line by coincidence, so it is kept unchanged. If it
    duplicates an entire document, the near-duplicate stage drops it.
    """
    n_removed = F.size("removed_lines")
    has_text = F.col("kept_text").rlike(r"\S")
    one_short_line = (n_removed == 1) & ~lines.is_long_line(
        F.get(lines.text_lines(), F.get("removed_lines.number", 0))
    )
    deduped_df = lines.remove_repeated_lines(_pack_rows(docs)).where(
        (n_removed == 0) | has_text | one_short_line
    )
    return _unpack_rows(deduped_df, (n_removed > 0) & has_text, F.col("kept_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip any overlapping benchmark text from the rest."""
    flagged_df = decontamination.find_contamination(
        _pack_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(
        flagged_df.where("NOT contaminated"), F.col("n_hit") > 0, F.col("clean_text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token count, SentencePiece `token_ids`, and whether they decode to its text."""
    return subwords.encode(docs).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to the shared directory and read by the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in a `row` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unpack_rows(
    packed_df: DataFrame, is_edited: Column, new_text: Column
) -> DataFrame:
    """Flatten the `row` struct, updating `text` and any `n_chars` column where `is_edited` is true."""
    row_schema = packed_df.schema["row"].dataType
    updated_row = F.col("row").withField("text", new_text)
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(new_text).cast(row_schema["n_chars"].dataType)
        )
    return packed_df.select(
        F.when(is_edited, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")
