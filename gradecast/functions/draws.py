"""Random draws that are a function of a row's key.

Unlike ``rand()``, ``sample`` and ``randomSplit``, they give the same answer under any partitioning or row order and
when a lost task is run again, and they need neither a shuffle nor a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradecast.functions.columns import column

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.8
N_FOLDS = 5


def _uniform(purpose: str, keys: Sequence[str], seed: int) -> Column:
    """A number in [0, 1). Draws for different purposes are independent even under one seed."""
    hashed = F.xxhash64(F.lit(purpose), F.lit(seed).cast("bigint"), *map(column, keys))
    return F.shiftrightunsigned(hashed, 11) / 2.0**53


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """True with probability ``fraction``. Under one seed, a smaller sample is part of every larger one."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, got {fraction}")
    return _uniform("sample", keys, seed) < fraction


def assign_split(
    keys: Sequence[str], seed: int, train_share: float = TRAIN_FRACTION
) -> Column:
    """``TRAIN`` with probability ``train_share``, otherwise ``TEST``."""
    return F.when(_uniform("side", keys, seed) < train_share, TRAIN).otherwise(TEST)


def is_in_split(side: str) -> Column:
    """Whether a row's ``side`` column names the given side."""
    return F.col("side") == side


def assign_fold(keys: Sequence[str], seed: int, n_folds: int = N_FOLDS) -> Column:
    """A fold number from 0, all equally likely."""
    return (_uniform("fold", keys, seed) * n_folds).cast("int")


def is_in_md5_test_split(
    key: str, seed: int, train_share: float = TRAIN_FRACTION
) -> Column:
    """A test-side draw that any other tool can repeat: the MD5 of 'seed|key' lies beyond the train share."""
    boundary = f"{int(train_share * 16**8):08x}"
    return F.md5(F.concat(F.lit(f"{seed}|"), column(key))) >= boundary
