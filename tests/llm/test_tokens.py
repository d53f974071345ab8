"""Test encoding, token files and sequence packing, using full-text tokenization as the reference."""

import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gradecast.llm.batches import WordCache
from gradecast.llm.packing import (
    _salt_by_length,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from gradecast.llm.packing_plan import plan_patterns
from gradecast.llm.reports import END_ID, PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER
from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpora import frame, with_conflicting_columns

FRAGMENTS = [
    *" \n\t\r.,'1aZ!é\u0301\x85\xa0\u2003\u3000Σ😀\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> DocumentEncoder:
    return DocumentEncoder(tokenizer(name).to_str(), END_ID)


def reference_token_ids(name: str, text: str | None) -> tuple[int, ...]:
    return (*tokenizer(name).encode(text or "", add_special_tokens=False).ids, END_ID)


def unpack_token_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, "<u4").tolist())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [tuple(part) for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = DocumentEncoder(prefix_space_tokenizer.to_str(), END_ID).encode(
        pa.array(["one, two.\nthree"])
    )
    assert ids.tolist() == [
        *prefix_space_tokenizer.encode("one, two.\nthree").ids,
        END_ID,
    ]


def test_word_cache_recomputes_words_only_after_eviction():
    cache_misses = []
    cached_upper = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        pa.string(),
        capacity=2,
    )
    assert [
        cached_upper(pa.array(list(text))).to_pylist() for text in ("aba", "bc", "a")
    ] == [[*"ABA"], [*"BC"], ["A"]]
    assert cache_misses == [*"abca"]


def test_token_files_contain_all_documents_in_id_order(spark, rows, tmp_path):
    output_dir = tmp_path / "token files"
    docs_df = with_conflicting_columns(frame(spark.newSession(), rows))
    docs_df.sparkSession.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    manifest_df = write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID
    )
    assert manifest_df.count() > 1

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, reference_token_ids(TOKEN_FILE_TOKENIZER, text))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    memmap_ids = np.concatenate(
        [np.memmap(file, "<u2", "r") for file in sorted(output_dir.glob("*.tokens"))]
    )
    assert tuple(memmap_ids.tolist()) == unpack_token_ids(
        b"".join(row.ids for row in actual)
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df,
            str(output_dir),
            resolve_tokenizer_path(TOKEN_FILE_TOKENIZER),
            END_ID,
        )


def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(0, 2400, 1, 12).selectExpr(
        "if(id % 2 = 0, 1000, id) AS doc_id", "'Same again' AS text"
    )
    manifest_df = write_token_files(
        docs_df, f"{tmp_path}/out", resolve_tokenizer_path(TOKEN_FILE_TOKENIZER), END_ID
    )
    assert max(shard.n_documents for shard in manifest_df.collect()) < 600
    actual = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        row.doc_id for row in docs_df.collect()
    )


def test_large_ids_are_stored_in_32_bits(spark, tmp_path):
    large_id_tokenizer = Tokenizer(
        models.WordLevel({"far": 70_000, "?": 0}, unk_token="?")
    )
    large_id_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    large_id_tokenizer.save(f"{tmp_path}/wide.json")
    write_token_files(
        frame(spark, [(1, "far out")]),
        f"{tmp_path}/out",
        f"{tmp_path}/wide.json",
        END_ID,
    )
    assert np.fromfile(
        next(Path(tmp_path, "out").glob("*.tokens")), "<u4"
    ).tolist() == [70_000, 0, END_ID]
    assert unpack_token_ids(read_token_files(spark, f"{tmp_path}/out").first().ids) == (
        70_000,
        0,
        END_ID,
    )


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing_assigns_each_token_once_and_is_no_worse_than_best_fit(
    spark, rows, capacity
):
    docs_df = with_conflicting_columns(frame(spark, rows))
    chunks_df = chunk_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, capacity
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'mine' AS rank", "'old' AS offset"), capacity
    )
    actual = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(PACKING_TOKENIZER, text)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected[
                doc_id,
                chunk_index,
                max(end - capacity, 0),
                ids[max(end - capacity, 0) : end],
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids))
            for row in actual
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert (4 * row.offset, 4 * row.length, row.rank) == (
            len(sequences[row.sequence_id]),
            len(row.ids),
            "mine",
        )
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= best_fit_decreasing(
        [row.length for row in actual], capacity
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_salting_splits_skewed_doc_id_into_small_groups(spark, hot_id):
    chunks_df = spark.range(0, 6000, 1, 12).selectExpr(
        f"if(id % 2 = 0, {hot_id}, id) doc_id", "0 piece", "3L length"
    )
    groups_df = _salt_by_length(chunks_df, {3: 6000}).groupBy("stripe", "share").count()
    assert max(group["count"] for group in groups_df.collect()) < 300
    assignments = pack_chunks(chunks_df, 9).select("sequence_id", "offset").collect()
    assert sorted(assignments) == [
        (sequence_id, offset) for sequence_id in range(2000) for offset in (0, 3, 6)
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if (
            best_fit := min(
                (
                    remaining
                    for remaining in remaining_capacities
                    if remaining >= length
                ),
                default=capacity,
            )
        ) < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_uses_each_chunk_once_and_is_no_worse_than_best_fit(lengths):
    patterns = plan_patterns(Counter(lengths), 30)
    sequences = [
        list(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.repeats)
    ]
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(0 < sum(sequence) <= 30 for sequence in sequences)
    assert len(sequences) <= best_fit_decreasing(lengths, 30)


@pytest.mark.parametrize("fill", [(44, 32, 24), (34, 26, 21, 19)])
def test_exact_fit_pairs_and_triples_outperform_best_fit(fill):
    assert [
        (sorted(lengths), n) for lengths, n in plan_patterns(Counter(fill * 60), 100)
    ] == [(sorted(fill), 60)]
    assert best_fit_decreasing(list(fill * 60), 100) > 60


def test_plan_for_trillions_of_tokens_is_compact_and_near_optimal():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**7, 10**8) * (2000 - length)
        for length in range(1, 1025)
    }
    patterns = plan_patterns(histogram, 1024)
    assert len(patterns) < 2048
    assert (
        sum(n for _, n in patterns)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 1024
    )


@pytest.mark.parametrize("length", ["0", "9", "NULL"])
def test_packing_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"), 8
        )
