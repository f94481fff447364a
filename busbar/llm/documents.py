"""Helpers for reading text from and adding result columns to document DataFrames with arbitrary extra columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 16


def document_text() -> Column:
    """Return the `text` column, converting nulls to empty strings and malformed UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def digest(data: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, used in place of the full text as a grouping or join key."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, DIGEST_BYTES)


def with_struct_fields(
    documents: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct once."""
    struct_name = _temp_column_name()
    return _unpack_struct(
        documents.withColumn(struct_name, struct_col), struct_name, field_names
    )


def with_lookup(
    documents: DataFrame, lookup: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join `lookup` to add its non-key columns, with nulls for unmatched rows. Its join keys must be unique."""
    struct_name = _temp_column_name()
    aliases = {name: _temp_column_name() for name in join_keys}
    value_columns = [name for name in lookup.columns if name not in join_keys]
    packed_lookup = lookup.select(
        *(F.col(name).alias(aliases[name]) for name in join_keys),
        F.struct(*value_columns).alias(struct_name),
    )
    keyed_documents = documents.withColumns(
        {aliases[name]: key for name, key in join_keys.items()}
    )
    return _unpack_struct(
        keyed_documents.join(packed_lookup, list(aliases.values()), "left").drop(
            *aliases.values()
        ),
        struct_name,
        value_columns,
    )


def _unpack_struct(
    df: DataFrame, struct_name: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_name)[name] for name in field_names}
    ).drop(struct_name)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int % 10**12}"
