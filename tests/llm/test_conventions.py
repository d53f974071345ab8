"""Contract tests for all operators: empty input, column passthrough and query plan shape."""

import re

import pytest

from gradecast.llm import reports
from gradecast.llm.decontamination import drop_contaminated
from gradecast.llm.line_dedup import remove_common_blocks
from gradecast.llm.packing import chunk_documents, pack_chunks
from gradecast.llm.pii import sanitise
from gradecast.llm.quality import assess_quality
from gradecast.llm.secret_scan import find_secrets
from gradecast.llm.simhash import drop_near_duplicates
from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.llm.tokenizing import resolve_tokenizer_path
from gradecast.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    frame,
    make_prose,
    with_conflicting_columns,
)

OPERATORS = {
    "quality": assess_quality,
    "personal data": sanitise,
    "secrets": find_secrets,
    "lines": remove_common_blocks,
    "near duplicates": drop_near_duplicates,
    "benchmark": lambda docs_df: drop_contaminated(
        docs_df, frame(docs_df.sparkSession, [(1, make_prose(20, 99))], "item_id")
    ),
    "toxicity": lambda docs_df: drop_toxic(
        docs_df, fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_returns_same_schema_for_empty_input(spark, name):
    docs_df = with_conflicting_columns(
        frame(spark, [(1, make_prose(30, 1) + " 42"), (2, make_prose(30, 2))])
    )
    result_df = OPERATORS[name](docs_df)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [
        [row[column] for column in CONFLICTING_COLUMN_NAMES]
        for row in result_df.collect()
    ] == [["mine"] * 9] * 2
    empty_result_df = OPERATORS[name](with_conflicting_columns(frame(spark, [])))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", ["quality", "personal data", "secrets", "lines"])
def test_overwrites_existing_output_columns(spark, name):
    docs_df = frame(spark, [(1, make_prose(60, 1) + " 42"), (2, None)])
    result_df = OPERATORS[name](docs_df)
    stale_df = docs_df.selectExpr(
        "*", *(f"'stale' AS {column}" for column in result_df.columns[2:])
    )
    assert (
        OPERATORS[name](stale_df).orderBy("doc_id").collect()
        == result_df.orderBy("doc_id").collect()
    )


def test_empty_input_produces_no_chunks_or_token_files(spark, tmp_path):
    docs_df = frame(spark, [])
    tokenizer_path = resolve_tokenizer_path(reports.PACKING_TOKENIZER)
    assert (
        pack_chunks(
            chunk_documents(docs_df, tokenizer_path, reports.END_ID, 16), 16
        ).collect()
        == []
    )
    assert (
        write_token_files(
            docs_df, f"{tmp_path}/out", tokenizer_path, reports.END_ID
        ).collect()
        == []
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    ("report", "absent"),
    [
        (reports.quality_report, "Python|Arrow|Exchange"),
        (reports.secret_report, "Exchange"),
        (reports.toxicity_scores, "Exchange"),
        (reports.personal_data_report, "Python|Arrow"),
        (reports.contamination_report, "Python|Arrow"),
    ],
)
def test_query_plans_prune_unused_columns_and_avoid_unnecessary_operators(
    spark, sample_tables, capsys, report, absent
):
    report(spark, sample_tables.dir).explain("formatted")
    assert not re.search(
        f"{absent}|Cartesian|NestedLoop|n_chars", capsys.readouterr().out
    )
