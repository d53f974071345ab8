"""Score documents for toxicity after deobfuscating spellings intended to evade filters.

The classifier runs on the restored text (see ``deobfuscation``). Its features (cues) indicate which words and stems
are present in a text and which are repeated; their weights are learned from labels. Weights are non-negative, so
benign text never offsets toxic content. L1 regularization prevents words that merely co-occur with toxic terms from
inflating the score of a long clean document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.batches import WorkerSingleton, map_text_slices, split_batches
from gradecast.llm.corpus import valid_utf8_text, make_unique_column_name
from gradecast.llm.deobfuscation import Decoder, fit_character_model, restore_texts
from gradecast.sources.storage import scratch_folder, materialize_as_parquet

STEM_LENGTHS = (4, 5, 6, 7, 8)
THRESHOLD = 0.5

# A stem counts as repeated if it occurs at least twice, and at least once per this many words.
_WORDS_PER_REPEAT = 300
_MIN_MARGIN = 2
_LASSO, _RIDGE = 0.3, 0.02
_MAX_SWEEPS = 200
_NEW_CUES_PER_SWEEP = 20
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LexiconClassifier:
    cues: pa.Array
    weights: np.ndarray
    intercept: float

    def probabilities(self, restored_texts: pa.Array) -> np.ndarray:
        rows, feature_ids, _ = _extract_features(restored_texts, self.cues)
        return _logistic(
            self.intercept
            + np.bincount(rows, self.weights[feature_ids], len(restored_texts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    character_model: np.ndarray
    classifier: LexiconClassifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on those with a label (doc_id, toxic 0 or 1).

    The classifier trains on at most ``max_training_rows`` documents, sampled by doc_id hash, and selects from the
    ``max_features`` features most associated with the toxic class in that sample. Null labels and ids are ignored, an
    id with conflicting labels counts as toxic, and examples are deduplicated. Without labels, every score is low.
    """
    character_model = fit_character_model(docs)
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    restored = restore_texts(labelled, character_model).select(
        F.col("restored_text").alias("text"), "toxic"
    )
    with scratch_folder(docs.sparkSession, "toxicity-examples") as folder:
        examples = materialize_as_parquet(restored.distinct(), folder)
        features = _select_toxic_features(examples, max_features)
        weights, intercept = _fit_weights(
            _count_feature_sets(examples, features, max_training_rows), len(features)
        )
    return ToxicityModel(
        character_model,
        LexiconClassifier(
            features.filter(weights > 0), weights[weights > 0], intercept
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity probability column. The score depends only on the text; empty text gets the minimum score."""
    decoder = WorkerSingleton(docs.sparkSession, Decoder, model.character_model)
    classifier = model.classifier

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda batch: pa.array(
                classifier.probabilities(decoder.get().restore(batch))
            ),
            texts,
        )

    return docs.withColumn(output_col, score(valid_utf8_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold."""
    score_col = make_unique_column_name(docs, "_score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return (row indices, feature ids, features) for the distinct features of each text, in row order.

    Features are restricted to ``vocabulary`` if given. A whole word is represented as a stem with a trailing space,
    and a repeated-stem feature as the stem followed by a tab.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    rows, feature_ids, counts, stems = _count_stems(
        word_lists,
        None if vocabulary is None else pc.utf8_rtrim(vocabulary, "\t").unique(),
    )
    is_repeated = (counts > 1) & (
        counts * _WORDS_PER_REPEAT >= word_lists.value_lengths().to_numpy()[rows]
    )
    rows = np.append(rows, rows[is_repeated])
    feature_ids = np.append(feature_ids, feature_ids[is_repeated] + len(stems))
    features = pa.concat_arrays([stems, pc.binary_join_element_wise(stems, "", "\t")])
    if vocabulary is not None:
        features, feature_ids = (
            vocabulary,
            _lookup_indices(features, vocabulary)[feature_ids],
        )
    rows, feature_ids, _ = _count_pairs(
        rows[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )
    return rows, feature_ids, features


def _count_stems(
    word_lists: pa.ListArray, vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return (row indices, stem ids, counts, stems) for lists of words. Each distinct word is stemmed only once."""
    words = word_lists.flatten().dictionary_encode()
    full_words = pc.binary_join_element_wise(
        words.dictionary.cast(pa.string()), "", " "
    )
    candidates = pa.concat_arrays(
        [
            full_words,
            *(
                pc.utf8_slice_codeunits(full_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )
    stems = candidates.unique() if vocabulary is None else vocabulary
    stem_ids = _lookup_indices(candidates, stems).reshape(1 + len(STEM_LENGTHS), -1)
    has_stem = (stem_ids >= 0) & (
        pc.utf8_length(full_words).to_numpy() > np.array([1, *STEM_LENGTHS])[:, None]
    )
    word_ids = words.indices.to_numpy()
    has_any_stem = has_stem.any(axis=0)[word_ids]
    rows = pc.list_parent_indices(word_lists).to_numpy()[has_any_stem]
    word_ids = word_ids[has_any_stem]
    length, match_indices = np.nonzero(has_stem[:, word_ids])
    return (
        *_count_pairs(rows[match_indices], stem_ids[length, word_ids[match_indices]]),
        stems,
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts."""
    packed, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_counts=True
    )
    return *np.divmod(packed, 1 << 32), counts


def _select_toxic_features(examples: DataFrame, max_features: int) -> pa.Array:
    """Select features that occur in more toxic than clean examples, ranked by that margin."""

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, feature_ids, features = _extract_features(batch["text"])
            sign = np.where(batch["toxic"].to_numpy(zero_copy_only=False), 1, -1)
            margin = np.bincount(feature_ids, sign[rows], len(features)).astype(
                np.int64
            )
            yield pa.record_batch({"cue": features, "margin": margin}).filter(
                margin != 0
            )

    partial_margins = examples.mapInArrow(compute_margins, "cue string, margin bigint")
    margins = partial_margins.groupBy("cue").agg(F.sum("margin").alias("margin"))
    top_features = (
        margins.filter(F.col("margin") >= _MIN_MARGIN)
        .orderBy(F.desc("margin"), "cue")
        .limit(max_features)
    )
    return top_features.toArrow()["cue"].combine_chunks().cast(pa.string())


def _count_feature_sets(
    examples: DataFrame, features: pa.Array, max_rows: int
) -> pa.Table:
    """Return (cues, n, n_toxic): the distinct sets of feature ids with their total and toxic example counts."""

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        def featurize_batch(batch: pa.Array) -> pa.Array:
            rows, feature_ids, _ = _extract_features(batch, features)
            return pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(batch) + 1)),
                feature_ids.astype(np.int32),
            )

        return map_text_slices(featurize_batch, texts)

    grouped = examples.select(featurize("text").alias("cues"), "toxic").groupBy("cues")
    counts = grouped.agg(F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic"))
    return counts.orderBy(F.desc("n"), "cues").limit(max_rows).toArrow()


def _fit_weights(feature_sets: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic-net logistic regression by coordinate descent, adding highest-gradient features first."""
    feature_lists = feature_sets["cues"].combine_chunks()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    feature_ids = feature_lists.flatten().to_numpy()
    # A mostly clean pseudo-example with no features keeps the intercept finite and negative when labels are missing.
    n = np.append(feature_sets["n"], 1.0)
    n_toxic = np.append(feature_sets["n_toxic"], 0.1)
    rows_by_feature = np.split(
        rows[np.argsort(feature_ids, kind="stable")],
        np.cumsum(np.bincount(feature_ids, minlength=n_features)),
    )
    weights, intercept, log_odds = np.zeros(n_features), 0.0, np.zeros(len(n))

    def newton_step(
        idx: np.ndarray | slice, penalty_gradient: float, penalty_hessian: float
    ) -> float:
        p = _logistic(log_odds[idx])
        gradient = (n_toxic[idx] - n[idx] * p).sum() - penalty_gradient
        hessian = (n[idx] * p * (1 - p)).sum() + penalty_hessian
        return min(max(gradient / hessian, -1.0), 1.0)

    for _ in range(_MAX_SWEEPS):
        intercept_step = newton_step(slice(None), 0.0, _RIDGE)
        intercept, log_odds, previous_weights = (
            intercept + intercept_step,
            log_odds + intercept_step,
            weights.copy(),
        )
        inactive_gradients = np.bincount(
            feature_ids, (n_toxic - n * _logistic(log_odds))[rows], n_features
        ) * (weights == 0)
        for feature in (
            *np.flatnonzero(weights),
            *np.argsort(-inactive_gradients, kind="stable")[:_NEW_CUES_PER_SWEEP],
        ):
            step = max(
                newton_step(
                    rows_by_feature[feature], _LASSO + _RIDGE * weights[feature], _RIDGE
                ),
                -weights[feature],
            )
            weights[feature] += step
            log_odds[rows_by_feature[feature]] += step
        if (
            np.abs(weights - previous_weights).max(initial=abs(intercept_step))
            < _TOLERANCE
        ):
            break
    return weights, float(intercept)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
