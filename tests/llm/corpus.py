"""Synthetic documents and helpers shared by the brute-force reference implementations."""

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally but never add to their output.
CONFLICTING_COLUMNS = (
    "digest",
    "root",
    "row",
    "rank",
    "variant",
    "key",
    "data",
    "line",
    "first",
    "count",
    "label",
    "a.b",
)
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_text(seed: Hashable, num_words: int) -> str:
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, very long text, duplicate rows and ids, and multi-byte characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n "),
        (None, make_text("no id", 90)),
        (None, None),
        (9004, make_text("twice", 90)),
        (9004, make_text("twice", 90)),
        (9005, make_text("one", 70)),
        (9005, make_text("other", 70)),
        (-9006, "Ünï çödé \x00 漢字かな 🙂🙂 a b c"),
        (
            9007,
            "\n".join(
                make_text(("long", line_number), 30) for line_number in range(2_000)
            ),
        ),
    ]


def make_documents_df(
    spark: SparkSession, documents: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that could collide with an operator's internal columns."""
    ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    texts = pa.array([text for _, text in documents], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_rows(
    output_df: DataFrame, documents: Sequence[Document]
) -> list[Row]:
    """Collect an operator's output and assert that it preserves the input rows and columns."""
    rows = output_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert len(set(output_df.columns)) == len(output_df.columns)
    return rows


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokenize(text: str | None) -> list[str]:
    """Split text into tokens of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(components, 2):
        if b not in components[a] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
