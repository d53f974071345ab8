"""Types that specify a regression problem: column roles, feature vector slots and preprocessing modes."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

DEFAULT_SEED = 7


@dataclass(frozen=True)
class FeatureSpec:
    """A table's column names by role: categorical features, binary flags, numeric features and the label."""

    categories: tuple[str, ...]
    flags: tuple[str, ...]
    numerics: tuple[str, ...]
    label: str

    @property
    def numbers(self) -> tuple[str, ...]:
        """The flag and numeric feature columns, which need no encoding."""
        return (*self.flags, *self.numerics)

    @property
    def measures(self) -> tuple[str, ...]:
        """The flag and numeric feature columns, followed by the label."""
        return (*self.numbers, self.label)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categories, *self.measures)

    def kind_of(self, column: str) -> str:
        if column in self.categories:
            return "category"
        return "flag" if column in self.flags else "numeric"


class Slot(NamedTuple):
    """One position in a feature vector: a numeric column or the one-hot indicator for a category value."""

    column: str
    value: str | None = None

    @property
    def is_indicator(self) -> bool:
        return self.value is not None

    @property
    def name(self) -> str:
        return f"{self.column}_{self.value}" if self.is_indicator else self.column


class Mode(IntEnum):
    """Feature preprocessing mode: unscaled, scaled to unit standard deviation, or principal components."""

    UNSCALED = 1
    SCALED = 2
    PCA = 3
