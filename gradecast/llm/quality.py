"""Line-level quality filtering: clean a document line by line, and reject it if too little of it is left.

Everything is an expression over a single row, so the job is one scan without a shuffle or any Python on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import text_or_empty
from gradecast.llm.expressions import let, index_range

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)]?(?:\s|\z)|[。！？]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&~^=]{2,}"
_MENU_SEPARATORS = ("|", "›", "•", "·", " > ", " » ")

# Phrases typical of legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "lorem ipsum",
    "skip to content",
    "subscribe to our newsletter",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # Punctuation: at most this many runs such as '!!' or '###' per word.
    max_mark_runs_per_word: float = 0.2
    # Navigation: a menu has a separator for every few words.
    max_words_per_menu_entry: int = 5
    # Boilerplate: lines over the length limit are treated as prose, even if they contain one of the phrases.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the structs ``signals`` (see ``compute_text_signals``) and ``cleaning`` (see ``clean_lines``), and two flags.

    ``base_failed`` flags texts that are too short or too repetitive before cleaning. ``kept`` flags the rest, unless
    cleaning removes more than ``max_lost_share`` of their characters. An empty text has zero counts and fails. Rows
    are evaluated independently, so null ids and duplicate rows need no special handling.
    """
    with_metrics = docs.withColumns(
        {
            "signals": compute_text_signals(text_or_empty()),
            "cleaning": clean_lines(text_or_empty(), rules),
        }
    )
    n_words = F.col("signals.n_words")
    n_repeat_words = F.col("signals.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (
        F.col("cleaning.lost_share") <= rules.max_lost_share
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line fails ('navigation', 'boilerplate' or 'punctuation'), or null if valid or blank.

    A line fails the punctuation rule if it has no sentence terminator or too many punctuation runs.
    """
    n_words = F.regexp_count(line, F.lit(_WORD_PATTERN))
    n_separators = F.regexp_count(
        line, F.lit("|".join(map(re.escape, _MENU_SEPARATORS)))
    )
    has_separator = reduce(or_, map(line.contains, _MENU_SEPARATORS))
    is_menu = has_separator & (
        n_separators * (rules.max_words_per_menu_entry + 1) >= n_words
    )
    phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = let(
        F.lower(line),
        lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    n_punct_runs = F.regexp_count(line, F.lit(_PUNCTUATION_RUN_PATTERN))
    has_excess_punct = line.rlike(_PUNCTUATION_RUN_PATTERN) & (
        n_punct_runs > rules.max_mark_runs_per_word * n_words
    )
    return (
        F.when(is_menu, "navigation")
        .when(
            (F.length(line) <= rules.max_boilerplate_chars) & has_phrase, "boilerplate"
        )
        .when(
            (~line.rlike(_SENTENCE_END_PATTERN) & line.rlike(_WORD_PATTERN))
            | has_excess_punct,
            "punctuation",
        )
    )


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of the cleaned ``text``, removed line counts per rule and fraction removed (``lost_share``)."""
    labelled_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )

    def summarise(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                F.size(F.filter(lines, lambda x: x["rule"] == rule))
                .cast("bigint")
                .alias(f"n_{rule}_lines")
            )

        cleaned_text = F.array_join(
            F.filter(lines, lambda x: x["rule"].isNull())["line"], "\n"
        )
        return F.struct(
            cleaned_text.alias("text"),
            *map(count_failures, ("punctuation", "navigation", "boilerplate")),
            F.zeroifnull(
                1 - F.try_divide(F.length(cleaned_text), F.length(text))
            ).alias("lost_share"),
        )

    return let(labelled_lines, summarise)


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts over the whole text, with words delimited by ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, avoiding quadratic time on long texts.

    A cheap sort of integers that pack a hash and a position rules out most trigrams. The rest are compared as strings.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    hashed = F.transform(
        index_range(F.size(words) - 2),
        lambda i: F.shiftleft(F.xxhash64(*trigram_at(i)), 32).bitwiseOR(i),
    )
    candidates = _find_duplicate_positions(
        hashed,
        lambda x: F.shiftright(x, 32),
        lambda x: x.bitwiseAND(2**31 - 1).cast("int"),
    )
    trigrams = F.transform(
        candidates,
        lambda i: F.struct(
            F.concat_ws(" ", *trigram_at(i)).alias("words"), i.alias("place")
        ),
    )
    starts = _find_duplicate_positions(
        trigrams, lambda x: x["words"], lambda x: x["place"]
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _find_duplicate_positions(
    items: Column, key: Callable[[Column], Column], position: Callable[[Column], Column]
) -> Column:
    """Return the positions of items with a duplicate key. The items' natural sort order must be by key."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        pair_starts = F.filter(
            index_range(F.size(ordered) - 1),
            lambda i: key(ordered[i]) == key(ordered[i + 1]),
        )
        return F.array_union(
            F.transform(pair_starts, lambda i: position(ordered[i])),
            F.transform(pair_starts, lambda i: position(ordered[i + 1])),
        )

    return let(F.sort_array(items), find_adjacent_duplicates)
