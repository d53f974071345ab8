"""Restore words obfuscated by leetspeak ('1d10t'), spacing ('i d i o t') or repetition ('idiooot').

Obfuscation is modeled as a noisy channel. Each input character can decode to itself, a letter, a word break or nothing,
each at a cost, which forms a lattice of candidate decodings. The Viterbi algorithm finds the decoding that minimizes
the channel cost plus the cost under a character language model fitted on the whole corpus. Costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradecast.llm.batches import (
    WorkerSingleton,
    WordCache,
    map_text_slices,
    to_byte_buffer,
    split_batches,
)
from gradecast.llm.corpus import valid_utf8_text, text_or_empty

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Characters inserted between letters, including the soft hyphen and zero-width characters.
SEPARATOR_CHARS = " .-_*~'/\u00ad\u200b\u200c\u200d"
_EDGE_PUNCTUATION = ".,;:!?\"'()[]…"
_LEET_PUNCTUATION = [mark for mark in _EDGE_PUNCTUATION if mark in LEET_SUBSTITUTIONS]
_PLAIN_PUNCTUATION = "".join(
    mark for mark in _EDGE_PUNCTUATION if mark not in LEET_SUBSTITUTIONS
)

_LEET_COST = 1.0
_SEPARATOR_COST = 1.0
_WORD_BREAK_COST = 2.5
_NOISE_CHAR_COST = 5.0
_DOUBLING_COST = 5.0
_ELONGATION_COST = 0.1
# The character model does not cover numbers. Keeping one incurs a fixed cost for how rare numbers are among words,
# plus the cost of a one-in-ten choice per character.
_KEEP_COST, _KEPT_CHARACTER_COST = 5.0, 2.3
_BEAM_THRESHOLD = 15.0
_MAX_CACHED_UNITS = 400_000

# The alphabet is the word break, a to z, and one symbol for all non-ASCII characters. This keeps the model size fixed,
# so every character in the corpus can be counted.
_BREAK, _N_SYMBOLS, _ORDER = 0, 28, 4
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)
_SYMBOL_OF_BYTE = np.array(
    [byte & 31 if chr(byte).isalpha() else _BREAK for byte in range(128)] + [27] * 128,
    np.uint8,
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")

Arc = tuple[str, int | None, float]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model with Witten-Bell smoothing and return the cost of each symbol in each context.

    An empty corpus gives a uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_CONTEXTS * _N_SYMBOLS, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(_encode_ngrams(batch["text"]), minlength=len(counts))
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["count"].to_numpy(), _N_CONTEXTS * _N_SYMBOLS
    )
    counts = counts.reshape([_N_SYMBOLS] * _ORDER)
    probability = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for n_marginalized in range(_ORDER - 1, -1, -1):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probability = (ngram_counts + n_distinct * probability) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probability).astype(np.float32).ravel()


def restore_texts(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add ``restored_text``: the decoded words, lowercased, stripped of punctuation and joined by spaces."""
    decoder = WorkerSingleton(docs.sparkSession, Decoder, character_model)

    @F.arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return map_text_slices(decoder.get().restore, texts)

    return docs.withColumn("restored_text", restore(valid_utf8_text()))


class Decoder:
    """Decodes text one unit at a time. A unit is a word or a run of three or more single-character tokens."""

    def __init__(self, character_model: np.ndarray) -> None:
        self._costs = memoryview(character_model)
        self._readings = WordCache(
            lambda units: list(map(self.decode, units)), pa.string(), _MAX_CACHED_UNITS
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode each text's units and join them with spaces. Plain words, the vast majority, bypass the cache."""
        tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
        (words, is_single_char), text_offsets = (
            _strip_punctuation(tokenized.flatten()),
            tokenized.offsets.to_numpy(),
        )
        unit_offsets = _unit_offsets(is_single_char, text_offsets)
        units = pc.binary_join(
            pa.ListArray.from_arrays(unit_offsets, words), " "
        ).dictionary_encode()
        needs_decoding = pa.array(~_plain_unit_mask(units.dictionary))
        decoded = self._readings(units.dictionary.filter(needs_decoding))
        restored_units = pc.replace_with_mask(
            units.dictionary, needs_decoding, decoded
        ).take(units.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(unit_offsets, text_offsets), restored_units
            ),
            " ",
        )

    def decode(self, unit: str) -> str:
        """Return the lowest-cost decoding. Plain words are unchanged, and a unit with no letters may be kept as is."""
        has_letter = any(map(str.isalpha, unit))
        if (unit.isalpha() and not _REPEATED_CHAR_PATTERN.search(unit)) or (
            not has_letter and LEET_SUBSTITUTIONS.keys().isdisjoint(unit)
        ):
            return unit
        costs = self._costs
        paths: dict[int, tuple[float, tuple | None]] = {_BREAK: (0.0, None)}
        for arcs in build_lattice(unit):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for context, (cost, path) in paths.items():
                for output, symbol, channel_cost in arcs:
                    total_cost = cost + channel_cost
                    next_context = context
                    if symbol is not None and (ngram := context * _N_SYMBOLS + symbol):
                        total_cost = total_cost + costs[ngram]
                        next_context = symbol and ngram % _N_CONTEXTS
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (output, path)
            paths = next_paths if len(next_paths) < 8 else _prune_beam(next_paths)
        outputs, (cost, path) = [], paths[_BREAK]
        literal = unit.lstrip(_EDGE_PUNCTUATION)
        if not has_letter and _KEEP_COST + _KEPT_CHARACTER_COST * len(literal) <= cost:
            return literal
        while path:
            output, path = path
            outputs.append(output)
        return " ".join("".join(reversed(outputs)).split())


def build_lattice(unit: str) -> Iterator[list[Arc]]:
    """Yield the candidate (output, symbol, channel cost) arcs for each character, followed by an end-of-unit arc.

    Leading punctuation is dropped at no cost unless it is decoded as a letter. A unit without letters is an obfuscated
    word only if its digits and symbols spell one, so in that case they are not treated as word breaks or noise.
    """
    body = unit.lstrip(_EDGE_PUNCTUATION)
    has_letter = any(map(str.isalpha, unit))
    for mark in unit.removesuffix(body):
        yield [*_leet_arcs(mark), ("", None, 0.0)]
    for character, run in groupby(body):
        if character.isalpha():
            arcs = [(character, _encode_letter(character), 0.0)]
        else:
            arcs = _leet_arcs(character)
            if has_letter or not arcs or character in _EDGE_PUNCTUATION:
                arcs += [
                    (" ", _BREAK, _WORD_BREAK_COST),
                    (
                        "",
                        None,
                        (
                            _SEPARATOR_COST
                            if character in SEPARATOR_CHARS
                            else _NOISE_CHAR_COST
                        ),
                    ),
                ]
        yield arcs
        if repeats := len(list(run)) - 1:
            # No word has the same letter three times in a row, so longer runs are treated as runs of three.
            yield from [
                [
                    *arcs,
                    ("", None, _DOUBLING_COST if repeats == 1 else _ELONGATION_COST),
                ]
            ] * min(repeats, 2)
    yield [("", _BREAK, 0.0)]


def _leet_arcs(character: str) -> list[Arc]:
    return [
        (letter, _encode_letter(letter), _LEET_COST)
        for letter in LEET_SUBSTITUTIONS.get(character, "")
    ]


def _encode_letter(letter: str) -> int:
    return ord(letter) & 31 if letter.isascii() else _N_SYMBOLS - 1


def _prune_beam(paths: dict[int, tuple]) -> dict[int, tuple]:
    max_cost = min(cost for cost, _ in paths.values()) + _BEAM_THRESHOLD
    return {context: path for context, path in paths.items() if path[0] <= max_cost}


def _strip_punctuation(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words stripped of surrounding punctuation, and a mask of the single-character words.

    Punctuation that could be leetspeak is left for the decoder when it starts a word or stands alone.
    """
    trimmed = pc.utf8_trim(words, _EDGE_PUNCTUATION)
    left_trimmed = pc.utf8_ltrim(words, _PLAIN_PUNCTUATION)
    is_single_char = pc.utf8_length(trimmed).to_numpy() == 1
    has_leet_prefix = np.any(
        [
            pc.starts_with(left_trimmed, mark).to_numpy(zero_copy_only=False)
            for mark in _LEET_PUNCTUATION
        ],
        axis=0,
    )
    leet_words = pc.utf8_rtrim(left_trimmed.filter(has_leet_prefix), _PLAIN_PUNCTUATION)
    is_standalone = pc.utf8_length(leet_words).to_numpy() == 1
    is_single_char[has_leet_prefix] |= is_standalone
    replacements = pc.if_else(
        is_standalone, leet_words, pc.utf8_rtrim(leet_words, _EDGE_PUNCTUATION)
    )
    return pc.replace_with_mask(trimmed, has_leet_prefix, replacements), is_single_char


def _plain_unit_mask(units: pa.Array) -> np.ndarray:
    """Return a mask of the units that are purely alphabetic and have no doubled letters."""
    code_points = np.frombuffer(
        to_byte_buffer(units)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unit_indices = np.repeat(np.arange(len(units)), pc.utf8_length(units).to_numpy())
    is_doubled = (code_points[1:] == code_points[:-1]) & (
        unit_indices[1:] == unit_indices[:-1]
    )
    n_doubled = np.bincount(unit_indices[1:][is_doubled], minlength=len(units))
    return pc.utf8_is_alpha(units).to_numpy(zero_copy_only=False) & (n_doubled == 0)


def _unit_offsets(is_single_char: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each unit in the word array, followed by the final end offset."""
    between_single_chars = np.pad(is_single_char[:-1] & is_single_char[1:], 1)
    between_single_chars[text_offsets] = False
    return np.flatnonzero(
        ~(
            between_single_chars
            & (np.roll(between_single_chars, 1) | np.roll(between_single_chars, -1))
        )
    )


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the ID of the n-gram ending at each letter and word end. Contexts do not cross word boundaries."""
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    symbols = np.pad(_SYMBOL_OF_BYTE[data[data & 0xC0 != 0x80]], (_ORDER - 1, 0))
    ngrams = symbols[_ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        lagged_symbols = symbols[_ORDER - 1 - lag : -lag] * in_word
        ngrams += lagged_symbols * np.int32(_N_SYMBOLS**lag)
        in_word = lagged_symbols != _BREAK
    return ngrams[ngrams != 0]
