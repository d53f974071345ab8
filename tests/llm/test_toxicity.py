"""Test text deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradecast.llm.deobfuscation import (
    Decoder,
    fit_character_model,
    build_lattice,
    restore_texts,
)
from gradecast.llm.reports import toxicity_scores
from gradecast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from gradecast.sources.frames import create_local_dataframe
from tests.llm.corpora import frame, make_prose, to_multiset, make_words
from tests.support.tables import Tables

INSULTS = ["idiot", "moron", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "M.O.R.O.N": "moron",
    "s t u p i d": "stupid",
    "looooser!!": "loser",
    "$tuuup!d": "stupid",
    "m 0 r 0 n": "moron",
    "id\u200biot": "idiot",
}


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, int]]:
    rng, rows = random.Random(0), []
    for doc_id in range(100, 700):
        words = [*make_words(rng.randrange(10, 80), doc_id), "good"] + rng.sample(
            INSULTS, k=int(doc_id % 4 == 0)
        )
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 4 == 0))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled, odd_rows):
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled[:450]] + [
        (None, 1),
        (30, 0),
        (31, None),
        (100, 0),
    ]
    docs_df = frame(spark, [row[:2] for row in labelled] + odd_rows)
    return fit_toxicity(
        docs_df, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
    )


def test_restores_obfuscated_words_and_preserves_ordinary_words(spark, model):
    expected = {
        **OBFUSCATED_INSULTS,
        "Good, 2031: kalomi\nGéfa.": "good 2031 kalomi géfa",
        "": "",
        None: "",
    }
    restored_df = restore_texts(
        frame(spark, list(enumerate(expected))), model.character_model
    )
    assert dict(restored_df.select("text", "restored_text").collect()) == expected


def test_decodes_non_alphabetic_and_symbol_prefixed_words_but_not_numbers_or_brackets(
    spark,
):
    corpus_df = frame(
        spark, [(n, f"{make_prose(20, n)} ass idiot clown loser") for n in range(200)]
    )
    expected = {
        "@$$ 455, (455)": "ass ass ass",
        "4 5 5": "ass",
        '!diot "(lown!"': "idiot clown",
        "! d ! o t": "idiot",
        "(loser) !clown (!diot)": "loser clown idiot",
        "(l o s e r)": "loser",
        "2031 (1987) 3.14 $25 100% ---": "2031 1987 3.14 $25 100% ---",
        "!": "",
    }
    restored = Decoder(fit_character_model(corpus_df)).restore(pa.array(list(expected)))
    assert restored.to_pylist() == list(expected.values())


@pytest.mark.parametrize(
    "unit", ["1d10t", "k4l0-m1", "l00s3r", "b!b!", "m.1.é", "gooood"]
)
def test_viterbi_finds_minimum_cost_lattice_path(model, unit):
    costs = model.character_model.reshape([28] * 4)

    def compute_path_cost(path: tuple) -> float:
        total = sum(channel_cost for *_, channel_cost in path)
        context = (0, 0, 0)
        for symbol in (symbol for _, symbol, _ in path if symbol is not None):
            total += costs[(*context, symbol)] if symbol or any(context) else 0
            context = (*context[1:], symbol) if symbol else (0, 0, 0)
        return total

    best_path = min(itertools.product(*build_lattice(unit)), key=compute_path_cost)
    assert (
        Decoder(model.character_model).decode(unit).split()
        == "".join(output for output, *_ in best_path).split()
    )


@settings(deadline=None)
@given(st.lists(st.text("aolé日𐐨01-", max_size=6), min_size=1))
def test_batch_decoding_matches_per_unit_decoding(model, units):
    decoder = Decoder(model.character_model)
    assert decoder.restore(pa.array(units)).to_pylist() == list(
        map(decoder.decode, units)
    )


def test_character_model_sums_to_one_and_is_independent_of_partitioning(
    spark, odd_rows
):
    costs = fit_character_model(frame(spark, odd_rows))
    np.testing.assert_allclose(np.exp(-costs).reshape(-1, 28).sum(axis=1), 1, rtol=1e-5)
    assert np.array_equal(
        costs, fit_character_model(frame(spark, odd_rows[::-1]).coalesce(1))
    )


def test_classifies_unseen_and_obfuscated_documents_correctly(
    spark, model, labelled, odd_rows
):
    obfuscated_docs = [
        (900 + n, f"{make_prose(2000, n)} {insult} {make_prose(20, n)}")
        for n, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    clean_docs = [row[:2] for row in labelled[450:] if not row[2]] + odd_rows
    toxic_docs = [row[:2] for row in labelled[450:] if row[2]] + obfuscated_docs
    assert to_multiset(
        drop_toxic(frame(spark, clean_docs + toxic_docs), model)
    ) == to_multiset(frame(spark, clean_docs))


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(999, 1)]])
def test_scores_are_low_without_toxic_training_examples(spark, odd_rows, labels):
    docs_df = frame(spark, odd_rows)
    scores_df = score_toxicity(
        docs_df,
        fit_toxicity(
            docs_df, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
        ),
    )
    assert scores_df.where("score > 0 AND score < 0.5").count() == len(odd_rows)


def test_held_out_precision_and_recall_are_high_without_label_leakage(
    spark, sample_tables, tmp_path
):
    tables = Tables(f"{sample_tables.dir}/../sf0.1")
    scores = (
        toxicity_scores(spark, tables.dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    labels = tables.frame("labels").merge(scores)
    held_out = labels[labels.held_out]
    n_true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        n_true_positives >= 0.9 * held_out.toxic.sum()
        and n_true_positives >= 0.9 * held_out.predicted.sum()
    )

    (tmp_path / "documents.parquet").symlink_to(f"{tables.dir}/documents.parquet")
    flipped_labels = labels.assign(
        toxic=(labels.toxic ^ labels.held_out).astype("int32")
    )
    flipped_labels[["doc_id", "quality", "toxic"]].to_parquet(
        tmp_path / "labels.parquet"
    )
    assert (
        toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )
