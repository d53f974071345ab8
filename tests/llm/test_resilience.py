"""Test every operator with task retries and invalid UTF-8 input. All texts are synthetic."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gradecast.llm.packing import chunk_documents, pack_chunks
from gradecast.llm.reports import END_ID, PACKING_TOKENIZER
from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.llm.tokenizing import resolve_tokenizer_path
from gradecast.llm.warc import index_warc, read_warc, write_warc
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.storage import generate_scratch_path
from tests.llm.corpora import frame, make_prose
from tests.llm.test_conventions import OPERATORS


def packed(docs: DataFrame) -> DataFrame:
    return pack_chunks(
        chunk_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, 64), 64
    )


def through_token_files(docs: DataFrame) -> DataFrame:
    output_dir = generate_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    return read_token_files(docs.sparkSession, output_dir)


def through_warc_files(docs: DataFrame) -> DataFrame:
    output_dir = generate_scratch_path(docs.sparkSession, "archive")
    write_warc(
        docs.selectExpr("string(doc_id) AS url", "text AS html"),
        output_dir,
        datetime(2025, 1, 6, tzinfo=UTC),
    )
    return read_warc(index_warc(docs.sparkSession, output_dir), output_dir)


JOBS = OPERATORS | {
    "packing": packed,
    "token files": through_token_files,
    "archive": through_warc_files,
}


def inject_first_attempt_failure(docs: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of each task that reads them after it yields its batches."""

    def fail_first_attempt(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this attempt is meant to fail")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def collect_sorted(df: DataFrame) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(spark, name):
    rows = [
        (
            doc_id,
            f"{make_prose(20 + doc_id % 9, 95 + doc_id % 9)}\na@b.org token={'0f' * 12}",
        )
        for doc_id in range(30)
    ]
    docs = frame(spark, [*rows, rows[0], (None, None)])
    assert collect_sorted(
        JOBS[name](inject_first_attempt_failure(docs))
    ) == collect_sorted(JOBS[name](docs))


def make_invalid_utf8_docs(spark) -> DataFrame:
    invalid_utf8 = b"caf\xe9 \x80\x80 a@b.org token=abcdef1 \xf0\x9f"
    return create_local_dataframe(
        spark, [(1, invalid_utf8)], "doc_id bigint, text binary"
    ).selectExpr("doc_id", "string(text) AS text")


@pytest.mark.parametrize("name", JOBS)
def test_jobs_tolerate_invalid_utf8(spark, name):
    assert (
        JOBS[name](make_invalid_utf8_docs(spark))
        .selectExpr("xxhash64(*)")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize(
    ("name", "column", "masked"),
    [
        ("secrets", "redacted_text", "a@b.org <ASSIGN>"),
        ("personal data", "sanitised_text", "<EMAIL> token=abcdef1"),
    ],
)
def test_masks_spans_at_correct_offsets_after_invalid_utf8(spark, name, column, masked):
    assert (
        JOBS[name](make_invalid_utf8_docs(spark)).first()[column]
        == f"caf\ufffd \ufffd\ufffd {masked} \ufffd"
    )
