"""Test contamination detection against a brute-force comparison of all document-item pairs."""

import random
from collections import Counter
from fractions import Fraction

import duckdb
import pytest
import regex

from gradecast.llm import decontamination
from gradecast.llm.corpus import read_corpus_table
from gradecast.llm.decontamination import drop_contaminated, find_contamination
from gradecast.llm.reports import contamination_report
from gradecast.llm.reports_sql import CONTAMINATION_SQL
from tests.llm.corpora import frame, make_prose, to_multiset, make_words


def extract_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    sizes = [5, 6, 9, 14, 19, 20, 35, 36, 67, 68, 300]
    sized_items = [
        (size, " ".join(make_words(size, seed=900 + size))) for size in sizes
    ]
    templated_items = [
        (400 + n, "Which of the following is true of " + " ".join(make_words(8, n)))
        for n in range(5)
    ]
    return [
        *sized_items,
        *templated_items,
        sized_items[3],
        (None, sized_items[4][1]),
        (1, None),
        (2, "..."),
        (3, "two WORDS"),
    ]


@pytest.fixture(scope="module")
def docs(odd_rows, items) -> list[tuple]:
    """Embed benchmark items in documents: in full, truncated, with word substitutions, and split into distant halves."""
    rng, texts = random.Random(0), []
    for _, item in items[:16]:
        words = item.split()
        midpoint = len(words) // 2
        perturbed = [
            " ".join(w if rng.random() > 0.04 else "other" for w in words)
            for _ in range(8)
        ]
        truncated = [
            " ".join(words[: round(fraction * len(words))])
            for fraction in (0.7, 0.8, 0.85, 0.9)
        ]
        split_item = f"{' '.join(words[midpoint:])} {make_prose(3000, 7)} {' '.join(words[: midpoint + 4])}"
        texts += [
            f"{make_prose(40, len(texts))}\n{variant}, {make_prose(9, 1)}"
            for variant in (item.upper(), split_item, *perturbed, *truncated)
        ]
    injected_docs = list(enumerate(texts, 100))
    return [
        *odd_rows,
        *injected_docs,
        injected_docs[0],
        (None, texts[0]),
        (5, texts[14]),
    ]


def reference_matches(
    docs: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    item_shingles = {text: extract_shingles(text) for _, text in items}
    doc_shingles = {
        text: set().union(*(extract_shingles(text, width) for width in range(1, 6)))
        for _, text in docs
    }
    return [
        (
            (doc_id, text),
            item_id,
            len(doc_shingles[text] & item_shingles[item]),
            len(item_shingles[item]),
        )
        for doc_id, text in set(docs)
        for item_id, item in set(items)
        if len(doc_shingles[text] & item_shingles[item])
        >= Fraction(str(threshold)) * len(item_shingles[item])
        > 0
    ]


@pytest.mark.parametrize(
    ("threshold", "broadcast_limit"),
    [(0.8, 10**6), (0.8, 0), (0.3, 10**6), (1.0, 10**6)],
)
def test_find_contamination_matches_reference(
    spark, docs, items, monkeypatch, threshold, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_VALUES", broadcast_limit)
    matches_df = find_contamination(
        frame(spark, docs), frame(spark, items, "item_id"), threshold
    )
    expected = Counter(
        (doc[0], *rest) for doc, *rest in reference_matches(docs, items, threshold)
    )
    assert (
        to_multiset(matches_df.select("doc_id", "item_id", "n_shared", "n_shingles"))
        == expected
    )


def test_drops_only_contaminated_rows(spark, docs, items):
    contaminated_docs = {match[0] for match in reference_matches(docs, items, 0.8)}
    clean_df = drop_contaminated(frame(spark, docs), frame(spark, items, "item_id"))
    assert to_multiset(clean_df) == Counter(
        doc for doc in docs if doc not in contaminated_docs
    )
    assert drop_contaminated(
        frame(spark, docs), frame(spark, [], "item_id")
    ).count() == len(docs)


def test_detects_items_shorter_than_shingle_width_in_longer_documents(spark):
    items = [(1, "Quartz"), (2, "red fox"), (3, "a red fox"), (4, "saw a red fox")]
    docs = [
        (1, f"{make_prose(30, 1)} Saw a RED fox."),
        (2, f"Quartz {make_prose(30, 2)}"),
        (3, "red fox"),
        (4, "fox red foxy"),
    ]
    expected = Counter(
        (*pair, 1, 1, 1.0) for pair in [(1, 2), (1, 3), (1, 4), (2, 1), (3, 2)]
    )
    assert (
        to_multiset(
            find_contamination(frame(spark, docs), frame(spark, items, "item_id")).drop(
                "text_hash"
            )
        )
        == expected
    )
    with duckdb.connect() as connection:
        for table, id_column, rows in (
            ("documents", "doc_id", docs),
            ("benchmark", "item_id", items),
        ):
            connection.execute(
                f"CREATE TABLE {table} ({id_column} BIGINT, text VARCHAR)"
            )
            connection.executemany(f"INSERT INTO {table} VALUES (?, ?)", rows)
        assert Counter(connection.execute(CONTAMINATION_SQL).fetchall()) == expected


def test_clean_documents_use_broadcast_anti_join_without_shuffle(
    spark, sample_tables, capsys
):
    drop_contaminated(
        *(
            read_corpus_table(spark, sample_tables.dir, t)
            for t in ("documents", "benchmark")
        )
    ).explain()
    assert regex.search(
        r"Union\s+:- BroadcastHashJoin .*LeftAnti.*\s+:\s+:- FileScan",
        capsys.readouterr().out,
    )


def test_contamination_report_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.from_df(sample_tables.frame(table)).create(table)
        expected = Counter(connection.execute(CONTAMINATION_SQL).fetchall())
    assert (
        expected
        and to_multiset(contamination_report(spark, sample_tables.dir)) == expected
    )
