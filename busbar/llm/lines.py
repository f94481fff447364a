"""Exact and near-duplicate line removal across a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busbar.llm.components import connected_components
from busbar.llm.documents import digest, document_text, with_lookup
from busbar.llm.edit_join import BUCKET_BYTES, bucket_keys, find_edit_distance_edges
from busbar.llm.scratch import store
from busbar.llm.spans import array_or_empty

MAX_EDITS = 2
MIN_CHARS = 20

_POSITION_COLUMNS = ("rank", "variant", "number")


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first of each cluster by `doc_id` and then line number.

    Texts are split on line feeds. Two lines match if they differ by at most `max_edits` code point insertions,
    deletions or substitutions, and clusters are the connected components of those matches. Lines shorter than
    `min_chars` after trimming spaces are often similar by chance, so they must match exactly. Blank lines are kept.

    Adds the following columns:

    - `removed_lines`: the zero-based `number` of each removed line, with the `source_id` and `source_number` of the
      occurrence that was kept.
    - `kept_text`: the remaining lines, or null if the text is null.

    Null ids sort last. Duplicate rows count as one document and keep the same lines. Different texts with the same id
    are ordered by their hash.
    """
    doc_keys = {
        "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "variant": F.xxhash64(document_text()),
    }
    lines = (
        documents.select(
            *(key.alias(name) for name, key in doc_keys.items()),
            text_lines().alias("lines"),
        )
        .select(*doc_keys, F.posexplode("lines").alias("number", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("digest", digest(F.col("line")))
    )
    is_long = is_long_line(F.col("line"), min_chars)
    # The generated ids are nondeterministic, so materialize them to keep them stable.
    distinct_lines = store(
        lines.withColumn("keys", F.when(is_long, bucket_keys(F.col("line"), max_edits)))
        .groupBy("digest")
        .agg(
            F.first("keys").alias("keys"),
            F.count("*").alias("copies"),
            F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
        )
        .withColumn("line_id", F.monotonically_increasing_id()),
        "distinct-lines",
    )
    edges = find_edit_distance_edges(
        distinct_lines.where("keys IS NOT NULL"),
        lines.where(is_long),
        max_edits,
        bucket_bytes,
    )
    components = connected_components(edges)
    removal_record = F.expr(
        f"struct(number, nullif(kept.rank, {2**63 - 1}) AS source_id, kept.number AS source_number)"
    )
    removed_lines = (
        lines.join(_first_occurrences(distinct_lines, components), "digest")
        .where(F.struct(*_POSITION_COLUMNS) != F.col("kept"))
        .groupBy(*doc_keys)
        .agg(F.sort_array(F.collect_set(removal_record)).alias("removed_lines"))
    )
    return (
        with_lookup(documents, store(removed_lines, "removed-lines"), **doc_keys)
        .withColumn("removed_lines", array_or_empty("removed_lines"))
        .withColumn(
            "kept_text",
            F.when(F.size("removed_lines") > 0, _remaining_lines()).otherwise(
                F.col("text")
            ),
        )
    )


def text_lines() -> Column:
    """Split the document text into lines. An empty or null text gives a single empty line."""
    return F.split(document_text(), "\n")


def is_long_line(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """Return whether the trimmed line is long enough to avoid accidental near-duplicate matches."""
    return F.length(F.trim(line)) >= min_chars


def _first_occurrences(distinct_lines: DataFrame, components: DataFrame) -> DataFrame:
    """Map the `digest` of each line with an exact or near duplicate to the first position in its cluster (`kept`)."""
    clusters = components.unionByName(
        components.selectExpr("root AS node", "root").distinct()
    ).toDF("line_id", "root")
    members = store(
        distinct_lines.join(clusters, "line_id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr("digest", "first", "coalesce(root, line_id) AS root"),
        "repeated-lines",
    )
    first_positions = store(
        members.groupBy("root").agg(F.min("first").alias("kept")), "first-lines"
    )
    return members.join(first_positions, "root").select("digest", "kept")


def _remaining_lines() -> Column:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines.number")
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return F.transform(F.array(text_lines()), join_kept_lines)[0]
