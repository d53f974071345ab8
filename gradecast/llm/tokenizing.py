"""Tokenize texts with a ``tokenizers`` vocabulary file, encoding each distinct word only once."""

from __future__ import annotations

import os
from array import array
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradecast.llm.batches import (
    WorkerSingleton,
    WordCache,
    from_byte_buffer,
    to_byte_buffer,
)

# Token ids are packed into Spark binary columns with this dtype.
ID_TYPE = np.dtype("<u4")
# Target bytes of text per encoder call. Each call scans the entire word cache, so large batches amortize the cost.
ENCODING_BYTES = 4 << 20

# Non-ASCII whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_IS_UNICODE_SPACE_SUFFIX = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES],
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's  of the 12.5%,\n\n  isn't it?\nSo\u00a0 they say:\tNew York, été. "
# Leading-space markers used by byte-level and SentencePiece vocabularies.
_SPACE_MARKERS = ("Ġ", "▁")
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> WorkerSingleton:
    """Create a per-worker ``DocumentEncoder``. The vocabulary is broadcast, so executors do not need the file."""
    return WorkerSingleton(
        spark, DocumentEncoder, Path(tokenizer_path).read_text(encoding="utf-8"), eos_id
    )


class DocumentEncoder:
    """Encode each text to the same ids as the tokenizer, without adding special tokens, and append ``eos_id``.

    Most tokenizers never merge across word boundaries, so a text can be encoded word by word, with each word including
    its leading whitespace. If that changes the token ids of a probe text, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(eos_id, *vocabulary.values())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._opens_word, self._closes_word = np.zeros((2, self.largest_id + 1), bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE_MARKERS)
            ]
        ] = True
        self._closes_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._word_ids = WordCache(self._encode_words, pa.binary())
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._splits_at_words = np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode n non-null texts and return their concatenated token ids and n + 1 offsets."""
        data, byte_offsets = (
            self._by_words(texts) if self._splits_at_words else self._whole(texts)
        )
        offsets = byte_offsets // ID_TYPE.itemsize
        return np.insert(
            data.view(ID_TYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return to_byte_buffer(
            pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_ends(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = to_byte_buffer(
            self._word_ids(from_byte_buffer(data, boundaries, pa.string()))
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words. Space-prefixed alphabetic words are joined to halve the cost, then split at word markers."""
        ids_by_word: dict[str, bytes] = {}
        for batch in batched(
            (word for word in words if word[0] == " " and word[1:].isalpha()),
            _WORDS_PER_CALL,
        ):
            [data] = self._encode_each(["".join(batch)])
            ids = np.frombuffer(data, ID_TYPE)
            boundaries = np.flatnonzero(
                np.append(self._opens_word[ids], True)
                | np.append(True, self._closes_word[ids])
            )
            if len(boundaries) == len(batch) + 1:
                encoded_words = (
                    data[start:end]
                    for start, end in pairwise((boundaries * ID_TYPE.itemsize).tolist())
                )
                ids_by_word.update(zip(batch, encoded_words, strict=True))
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(
            zip(remaining_words, self._encode_each(remaining_words), strict=True)
        )
        return [ids_by_word[word] for word in words]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of unambiguous word ends in UTF-8 data.

    A word ends at a space or line feed that follows non-whitespace, or at a period or comma that follows an ASCII letter.
    """
    candidates = np.flatnonzero(data[1:] <= ord(".")) + 1
    current = data[candidates]
    previous = data[candidates - 1]
    suffixes = data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8 | previous
    at_space = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (previous > ord(" "))
        & ~_IS_UNICODE_SPACE_SUFFIX[suffixes]
    )
    at_punctuation = ((current == ord(".")) | (current == ord(","))) & _IS_ASCII_LETTER[
        previous
    ]
    return candidates[at_space | at_punctuation]
