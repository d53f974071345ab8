"""Corpus table schemas, and helpers for materializing results and joining them back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.sources.storage import (
    generate_scratch_path,
    scratch_folder,
    materialize_as_parquet,
)

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# IDs can be null or duplicated, so documents are keyed on both the ID and a hash of the text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

Materializer = Callable[[DataFrame], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` made safe to decode: invalid UTF-8, which Spark allows in strings, becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns from a document row."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a narrow result DataFrame once and persist it as Parquet in the shared scratch directory.

    The table survives executor loss. It also makes a better join input: Spark knows its size and can split skewed
    partitions, which it does not do when the input comes directly from an aggregation.
    """
    return materialize_as_parquet(df, generate_scratch_path(df.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for intermediate results, whose tables are deleted on exit."""
    step_counter = count()
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: materialize_as_parquet(
            df, f"{scratch_dir}/step-{next(step_counter)}"
        )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to the documents and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. ``findings`` must have at
    most one row per ``DOCUMENT_KEY``.
    """
    finding_col = make_unique_column_name(docs, "_finding")
    joined = docs.join(
        findings.select(F.struct("*").alias(finding_col)),
        _document_join_condition(F.col(finding_col)),
        "left",
    )
    return joined.withColumns(dict(build_columns(F.col(finding_col)))).drop(finding_col)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``keys``."""
    key_col = make_unique_column_name(docs, "_key")
    return docs.join(
        keys.select(F.struct(*DOCUMENT_KEY).alias(key_col)),
        _document_join_condition(F.col(key_col)),
        "left_anti",
    )


def _document_join_condition(key: Column) -> Column:
    return F.col("doc_id").eqNullSafe(key["doc_id"]) & (
        F.xxhash64(text_or_empty()) == key["text_hash"]
    )
