"""Deduplicate blocks of lines by removing those that also appear in an earlier document.

Each document containing a rare line is paired with the earliest document containing it, so the number of pairs is
linear in the number of lines rather than quadratic in group size. Each pair is aligned by patience diff on line hashes,
which avoids shuffling the text. A frequent line would pair its first document with much of the corpus and is already
known to be a duplicate, so runs of frequent lines count as common blocks without alignment, regardless of length.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradecast.llm.corpus import (
    Materializer,
    document_key,
    materialize,
    text_or_empty,
    join_findings,
    working_tables,
)
from gradecast.llm.expressions import let, index_range
from gradecast.llm.patience import align_with_moves

_PADDING = " \t\r"

# Align by section so that a document compiled from many sources is not shuffled in full once per source. Sections
# overlap by a margin so that blocks are not truncated at section boundaries.
_SECTION_LINES, _MARGIN_LINES = 128, 24


def remove_common_blocks(
    docs: DataFrame,
    min_block_chars: int = 20,
    max_rare_count: int = 50,
    output: str = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add the number of removed lines as the ``output`` column.

    Lines are compared with surrounding whitespace trimmed. A line is rare if it occurs at most ``max_rare_count`` times
    in the corpus. Blocks shorter than ``min_block_chars`` characters are treated as coincidental, and their rare lines
    are kept. Frequent lines are removed regardless of length, but blank lines only as part of a non-blank block.

    Documents are ordered by doc_id, and all comparisons use the original texts. Rows with the same ID are never
    compared with each other, so duplicate rows get the same result. Rows with a null ID are excluded from matching.
    Every row is returned: a fully duplicated document gets an empty text, and a null text stays null.
    """
    with working_tables(docs.sparkSession, "line-alignment") as materializer:
        sections = materializer(
            _build_shared_line_sections(docs, max_rare_count, materializer)
        )
        removals = materialize(
            _find_lines_to_remove(sections, min_block_chars), "line-removals"
        )

    def build_columns(finding: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            kept_positions = F.array_except(
                index_range(F.size(lines)), finding["places"]
            )
            return F.array_join(
                F.transform(kept_positions, lambda position: lines[position]), "\n"
            )

        return {
            "text": F.when(finding.isNull(), F.col("text")).otherwise(
                let(F.split("text", "\n"), join_remaining_lines)
            ),
            output: F.zeroifnull(F.array_size(finding["places"])).cast("bigint"),
        }

    return join_findings(docs, removals, build_columns)


def _build_shared_line_sections(
    docs: DataFrame, max_rare_count: int, materializer: Materializer
) -> DataFrame:
    """Return (document, section, lines, partners): each section's shared lines and the sections to align it with.

    Lines unique to one document can never be aligned, so they are dropped, leaving gaps in the line positions.
    """
    trimmed_line = F.btrim("raw_line", F.lit(_PADDING))
    lines = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.struct(*document_key()).alias("document"), "text")
        .select(
            "document",
            F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "raw_line"),
        )
        .select(
            "document",
            "place",
            F.xxhash64(trimmed_line).alias("line"),
            F.length(trimmed_line).alias("n_chars"),
        )
    )
    lines = materializer(lines)
    primary_section = _section_index(F.col("place"))
    section_key = F.struct("document", primary_section.alias("section"))
    shared_lines = (
        lines.groupBy("line", "n_chars")
        .agg(
            F.min(section_key).alias("first"),
            F.max("document.doc_id").alias("last_id"),
            F.count("*").alias("count"),
        )
        .filter(F.col("last_id") > F.col("first.document.doc_id"))
        .select(
            "line",
            "n_chars",
            "first",
            (F.col("count") <= max_rare_count).alias("is_rare"),
        )
    )
    is_duplicate = F.col("first.document.doc_id") < F.col("document.doc_id")
    line_struct = F.struct(
        "place",
        "line",
        "n_chars",
        (is_duplicate & ~F.col("is_rare")).alias("is_frequent_repeat"),
    )
    needs_alignment = (
        is_duplicate
        & F.col("is_rare")
        & (F.col("n_chars") > 0)
        & (F.col("section") == primary_section)
    )
    overlapping_sections = F.sequence(
        *(
            _section_index(F.col("place") + offset)
            for offset in (-_MARGIN_LINES, _MARGIN_LINES)
        )
    )
    return (
        lines.join(materializer(shared_lines), ["line", "n_chars"])
        .withColumn("section", F.explode(overlapping_sections))
        .groupBy("document", "section")
        .agg(
            F.sort_array(F.collect_set(line_struct)).alias("lines"),
            F.collect_set(F.when(needs_alignment, F.col("first"))).alias("partners"),
        )
    )


def _section_index(position: Column) -> Column:
    return F.floor(F.greatest(position, F.lit(0)) / _SECTION_LINES)


def _find_lines_to_remove(sections: DataFrame, min_block_chars: int) -> DataFrame:
    """Return (doc_id, text_hash, places) with the line positions to remove, for each document that has any."""

    @F.arrow_udf("array<int>")
    def align_sections(later: pa.Array, earlier: pa.Array) -> pa.Array:
        positions = (
            _find_aligned_positions(a.as_py(), b.as_py(), min_block_chars)
            for a, b in zip(later, earlier, strict=True)
        )
        return pa.array(positions, pa.list_(pa.int32()))

    fields = ("place", "line", "n_chars", "is_frequent_repeat")
    line_arrays = F.struct(*(F.col("lines")[field].alias(field) for field in fields))
    pairs = sections.select(
        "document", line_arrays.alias("later"), F.explode("partners").alias("partner")
    ).join(
        sections.select(
            F.struct("document", "section").alias("partner"),
            line_arrays.alias("earlier"),
        ),
        "partner",
    )
    frequent_lines = F.filter("lines", lambda line: line["is_frequent_repeat"])
    return (
        pairs.select("document", align_sections("later", "earlier").alias("places"))
        .union(
            sections.select("document", let(frequent_lines, _non_blank_run_positions))
        )
        .select("document", F.explode_outer("places").alias("place"))
        .groupBy("document")
        .agg(F.collect_set("place").alias("places"))
        .filter(F.size("places") > 0)
        .select("document.*", "places")
    )


def _find_aligned_positions(
    later: dict[str, list], earlier: dict[str, list], min_block_chars: int
) -> list[int]:
    """Return the later document's line positions in aligned blocks of at least ``min_block_chars`` characters.

    A block is a run of matching lines that are consecutive in both documents.
    """
    line_keys = (
        list(zip(side["line"], side["n_chars"], strict=True))
        for side in (later, earlier)
    )
    rare_indices = (
        i
        for i, is_frequent in enumerate(later["is_frequent_repeat"])
        if not is_frequent
    )
    alignment = align_with_moves(*line_keys, movable=rare_indices)
    matches = [
        (later["place"][i], earlier["place"][j], later["n_chars"][i])
        for i, j in alignment
    ]
    positions = []
    for _, group in groupby(
        enumerate(matches), lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        block = [match for _, match in group]
        if sum(n_chars for _, _, n_chars in block) >= min_block_chars:
            positions += [position for position, _, _ in block]
    return positions


def _non_blank_run_positions(lines: Column) -> Column:
    """Return the line positions of all consecutive runs that contain at least one non-blank line."""
    n_lines = F.size(lines)
    run_starts = F.filter(
        index_range(n_lines),
        lambda i: ~F.get(lines, i - 1)["place"].eqNullSafe(lines[i]["place"] - 1),
    )

    def split_runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda i, k: F.slice(
                lines, i + 1, F.coalesce(F.get(starts, k + 1), n_lines) - i
            ),
        )

    def has_text(run: Column) -> Column:
        return F.array_max(run["n_chars"]) > 0

    return F.flatten(F.filter(let(run_starts, split_runs), has_text))["place"]
