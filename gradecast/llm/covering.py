"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the codewords of a covering code as join keys.

The codewords (anchors) are the values whose set bit positions XOR to zero: the perfect Hamming code on bits 1 to 63,
with bit 0 unconstrained. The covering radius is 1, since flipping the bit indexed by that XOR (the syndrome) maps any
value to its nearest codeword (the ``home`` column). If x and y are within distance d, y is within 1 + d of the codeword
nearest to x. Each fingerprint therefore probes all codewords within 1 + d and is compared with the fingerprints
bucketed there (Afrati et al., "Fuzzy joins using MapReduce", 2012). A bucket holds at most 64 fingerprints regardless
of the data, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import get_shuffle_partitions
from gradecast.sources.frames import create_local_dataframe

BITS = 64
COVERING_RADIUS = 1
# Each fingerprint has about 33 codewords in range at distance 1, 684 at distance 2 and 10,600 at distance 3.
MAX_DISTANCE = 3


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row (a, b) per unordered pair of different fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have a bigint ``fingerprint`` column with distinct values.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    fingerprint = F.col("fingerprint")
    bucketed = fingerprints.select(
        fingerprint,
        _syndrome(fingerprint).alias("syndrome"),
        nearest_codeword(fingerprint).alias("home"),
    )
    # The flip masks depend only on the distance: 43,745 rows at distance 2.
    flip_masks = create_local_dataframe(
        spark,
        _enumerate_flip_masks(COVERING_RADIUS + max_distance),
        "syndrome int, flip bigint",
    )
    probe_side = (
        bucketed.repartition(get_shuffle_partitions(spark), "fingerprint")
        .join(F.broadcast(flip_masks), "syndrome")
        .select(fingerprint.bitwiseXOR(F.col("flip")).alias("anchor"), "flip", "home")
        # A pair matches in both fingerprints' buckets, so only probe the one with the higher codeword.
        .filter(F.col("anchor") >= F.col("home"))
        .drop("home")
    )
    build_side = bucketed.select(F.col("home").alias("anchor"), fingerprint.alias("a"))
    probe_fingerprint = F.col("anchor").bitwiseXOR(F.col("flip"))
    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor").withColumn(
        "b", probe_fingerprint
    )
    is_within_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    is_canonical_pair = (F.col("a") < F.col("b")) | (
        nearest_codeword(F.col("b")) != F.col("anchor")
    )
    return candidates.filter(is_within_distance & is_canonical_pair).select("a", "b")


def nearest_codeword(fingerprint: Column) -> Column:
    flip_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _syndrome(fingerprint)
    )
    return fingerprint.bitwiseXOR(flip_mask.bitwiseAND(~1))


def _syndrome(fingerprint: Column) -> Column:
    """Compute the XOR of the set bit positions, using one parity check per syndrome bit."""
    parity_masks = {
        1 << digit: _bits_to_int64(bit for bit in range(BITS) if bit >> digit & 1)
        for digit in range(6)
    }
    return sum(
        F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * weight
        for weight, mask in parity_masks.items()
    )


def _enumerate_flip_masks(max_flips: int) -> list[tuple[int, int]]:
    """Return (syndrome, flip) for every mask with at most ``max_flips`` bits set.

    Applying a mask to a value with the same syndrome gives a codeword.
    """
    bit_combinations = (
        bits
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(BITS), n_flips)
    )
    return [(reduce(xor, bits, 0), _bits_to_int64(bits)) for bits in bit_combinations]


def _bits_to_int64(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))
