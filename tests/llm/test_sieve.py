"""Test splitting documents with a Bloom filter of text hashes."""

import pytest

from gradecast.llm.corpus import document_key
from gradecast.llm.sieve import BLOOM_FILTER_WORDS, split_by_bloom_filter
from tests.llm.corpora import frame, to_multiset


@pytest.mark.parametrize("n_words", [1, 3, BLOOM_FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, rows, n_words):
    inserted_texts = {text for _, text in rows[::3]} | {None, ""}
    docs_df = frame(spark, rows).selectExpr("*", "'mine' AS _word", "'mine' AS _bits")
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df,
        frame(spark, [(0, text) for text in inserted_texts]).select(*document_key()),
        n_words,
    )
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(
        docs_df
    )
    candidate_texts = {row.text for row in candidates_df.collect()}
    assert (
        candidate_texts == inserted_texts
        if n_words == BLOOM_FILTER_WORDS
        else candidate_texts > inserted_texts
    )
