"""Prefilter documents against a set of texts during the scan, so that only possible matches are shuffled.

The set's hashes are stored in a fixed-size bitmap, a Bloom filter with one hash function. The false positive rate
rises as the bitmap fills, but there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import make_unique_column_name, text_or_empty

# The bitmap is broadcast as a table of at most this many 64-bit words, regardless of the size of the set.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    docs: DataFrame, texts: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into two disjoint DataFrames: rows that may match a ``text_hash`` in ``texts``, and all others."""

    def word_index(text_hash: Column) -> Column:
        return F.shiftrightunsigned(text_hash, 6) % n_words

    def bit_mask(text_hash: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), text_hash.bitwiseAND(63).cast("int")
        )

    word_col = make_unique_column_name(docs, "_word")
    bits_col = make_unique_column_name(docs, "_bits")
    build_hash = F.col("text_hash")
    probe_hash = F.xxhash64(text_or_empty())
    bitmap = F.broadcast(
        texts.groupBy(word_index(build_hash).alias(word_col)).agg(
            F.bit_or(bit_mask(build_hash)).alias(bits_col)
        )
    )
    is_bit_set = (word_index(probe_hash) == F.col(word_col)) & (
        bit_mask(probe_hash).bitwiseAND(F.col(bits_col)) != 0
    )
    return docs.join(bitmap, is_bit_set, "left_semi"), docs.join(
        bitmap, is_bit_set, "left_anti"
    )
