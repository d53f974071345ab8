"""Test the end-to-end pipeline and report digests on a corpus with injected synthetic cases."""

import hashlib
import zlib

import pytest

from corpus_pipeline import STAGES, run
from gradecast.llm import reports
from gradecast.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.storage import materialize_as_parquet
from tests.llm.corpora import make_prose, with_conflicting_columns

ITEM = make_prose(30, 5000, per_line=99)
FOOTER = make_prose(10, 5001)
CLEAN_DOCS = {doc_id: make_prose(80, doc_id) for doc_id in range(100, 160)}
TOXIC_DOCS = {
    doc_id: f"{make_prose(40, doc_id)} you idiot" for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: f"{make_prose(40, 300)} you 1d10t",
    301: f"{make_prose(40, 301)}\n{FOOTER}",
    302: f"{make_prose(40, 302)}\n{FOOTER}",
    303: CLEAN_DOCS[100],
    304: CLEAN_DOCS[101].replace("\n", " "),
    305: f"{make_prose(200, 305)} {ITEM}",
    306: "Write to a@b.org or c@d.org from 10.0.0.1 with token=" + "0f" * 12,
}


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        "labels": [
            (doc_id, None, int(doc_id in TOXIC_DOCS))
            for doc_id in (*CLEAN_DOCS, *TOXIC_DOCS)
            if rows
        ],
        "benchmark": [(1, ITEM), (None, None)] if rows else [],
    }
    for name, records in tables.items():
        create_local_dataframe(spark, records, TABLE_SCHEMAS[name]).coalesce(
            2
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, odd_rows, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *odd_rows],
    )


def test_each_stage_removes_its_injected_cases(spark, corpus, tmp_path):
    docs_df = with_conflicting_columns(read_corpus_table(spark, corpus, "documents"))
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for name, stage in STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, corpus), f"{tmp_path}/{name}"
        )
        dropped_df = (
            input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .filter("doc_id BETWEEN 100 AND 999")
        )
        dropped_ids_by_stage[name] = {row.doc_id for row in dropped_df.collect()}
        assert docs_df.dtypes == expected_dtypes
    assert list(dropped_ids_by_stage.values()) == [
        {*TOXIC_DOCS, 300},
        set(),
        {303, 304},
        {305},
    ]
    retained_docs = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert (retained_docs[301][0], retained_docs[302]) == (
        INJECTED_DOCS[301],
        (make_prose(40, 302), len(make_prose(40, 302))),
    )

    chunks = run(spark, corpus).collect()
    assert {chunk.doc_id for chunk in chunks} == set(retained_docs)
    assert all(
        chunk.ids_crc32 == zlib.crc32(chunk.ids) and len(chunk.ids) == 4 * chunk.length
        for chunk in chunks
    )


def test_shared_storage_retains_only_latest_stage_output(
    spark, corpus, monkeypatch, tmp_path
):
    def list_tables() -> list[str]:
        return [path.name.split("-")[0] for path in tmp_path.glob("*/*")]

    def spy_stage(spark, docs, sf_dir):
        snapshots.append(list_tables())
        return docs

    snapshots = []
    monkeypatch.setattr(
        "gradecast.sources.storage.shared_root", lambda spark: str(tmp_path)
    )
    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [(f"copy_{i}", spy_stage) for i in range(4)]
    )
    assert (
        run(spark, corpus).count()
        == read_corpus_table(spark, corpus, "documents").count()
    )
    assert [*snapshots, list_tables()] == [
        [],
        ["copy_0"],
        ["copy_1"],
        ["copy_2"],
        ["copy_3"],
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("report", "counts", "spans", "added"),
    [
        (
            reports.personal_data_report,
            (2, 1, 0, 0),
            "email:9:16,email:20:27,ip:33:41",
            ",removed:0:5,removed:6:8,removed:17:19,removed:28:32,removed:42:46,removed:47:52,removed:53:77",
        ),
        (reports.secret_report, (1, 0, 1), "assign:47:77,hex:53:77", ""),
    ],
)
def test_span_reports_include_counts_digest_and_spans(
    spark, corpus, report, counts, spans, added
):
    actual = {row.doc_id: row[1:] for row in report(spark, corpus).collect()}
    assert actual[306] == (
        *counts,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans + added,
    )
    assert actual[30] == (*[0] * len(counts), hashlib.sha256().hexdigest(), "")


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, corpus):
    groups_df = reports.simhash_groups(spark, corpus)
    assert groups_df.filter("fingerprint NOT RLIKE '^[0-9a-f]{16}$'").isEmpty()
    assert groups_df.filter("doc_id = 32").collect() == [(32, "0" * 16, 30)]
