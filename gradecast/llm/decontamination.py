"""Find documents that contain benchmark test items, even when an item is a single sentence in a book.

Jaccard similarity cannot detect a short text inside a long one, so matching uses containment: the fraction of an item's
word shingles that appear in a document. Each item is sketched by its smallest shingle hashes (bottom-k MinHash), and
each sketch value appears in a document with probability equal to the containment.

Items are bucketed by size in powers of two. A bucket's upper bound sets its sketch length, and its lower bound sets the
minimum size of a candidate document. The sketch is longer than the number of shingles a match may be missing, so there
are no false negatives. Candidates are then verified against the actual shingles. Most of a corpus is clean and is
dropped by a Bloom filter during the scan (see ``sieve``), which avoids shuffling it for the candidate join.

Only DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradecast.llm.corpus import (
    DOCUMENT_KEY,
    Materializer,
    document_key,
    materialize,
    text_or_empty,
    exclude_documents,
    working_tables,
)
from gradecast.llm.sieve import split_by_bloom_filter

# Extra sketch values beyond the number a match may be missing. Each one raises the hits a candidate needs.
SKETCH_MARGIN = 3
# A benchmark index with more sketch values than this is shuffled instead of broadcast.
MAX_BROADCAST_VALUES = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, n_shared, n_shingles, containment) for each item found in a document.

    ``items`` must have item_id and text columns. Words are lowercased runs of letters and digits, and a shingle is
    ``width`` consecutive words. A shorter item forms a single shingle and is matched at its own width, so an item such
    as 'Yes' flags every document containing that word. Texts without words match nothing. Null IDs are passed through,
    and duplicate rows on either side are reported once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_containment = F.lit(Decimal(str(threshold)))
    keyed_items = items.select("item_id", _words().alias("words")).withColumn(
        "item", F.xxhash64("words")
    )
    keyed_docs = docs.select(*document_key(), "text")
    with working_tables(docs.sparkSession, "containment-search") as materializer:
        item_shingles = materializer(
            _explode_shingles(keyed_items, ["item"], [width]).distinct()
        )
        widths = _get_shingle_widths(item_shingles) or [width]
        candidates = materializer(
            _find_candidates(
                keyed_docs,
                materializer(
                    _build_sketches(item_shingles, min_containment, materializer)
                ),
                widths,
            )
        )
        prefiltered_docs, _ = split_by_bloom_filter(keyed_docs, candidates)
        candidate_docs = prefiltered_docs.join(candidates, "text_hash", "left_semi")
        candidate_docs = materializer(
            candidate_docs.select(*DOCUMENT_KEY, _words().alias("words"))
        )
        doc_shingles = _explode_shingles(
            candidate_docs.dropDuplicates(["text_hash"]), ["text_hash"], widths
        )
        verified = materializer(
            _verify_candidates(
                candidates.join(item_shingles, "item"), doc_shingles, min_containment
            )
        )
        with_item_ids = materializer(
            verified.join(
                materializer(keyed_items.select("item", "item_id").distinct()), "item"
            )
        )
        matches = materializer(candidate_docs.select(*DOCUMENT_KEY).distinct()).join(
            with_item_ids, "text_hash"
        )
        containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
        return materialize(
            matches.select(
                *DOCUMENT_KEY, "item_id", "n_shared", "n_shingles", containment
            ),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the documents in which ``find_contamination`` finds no benchmark item."""
    matches = find_contamination(docs, items, threshold, width)
    candidate_docs, clean_docs = split_by_bloom_filter(docs, matches)
    return clean_docs.union(exclude_documents(candidate_docs, matches))


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _get_shingle_widths(shingles: DataFrame) -> list[int]:
    """Return the sorted distinct shingle widths, in words."""
    return sorted(
        width
        for (width,) in shingles.select(F.size(F.split("shingle", " ")))
        .distinct()
        .collect()
    )


def _explode_shingles(df: DataFrame, keep: list[str], widths: list[int]) -> DataFrame:
    """Explode the ``words`` array into one row per shingle.

    Exploding positions rather than strings keeps the loop inside whole-stage codegen.
    """
    n_words, width = F.size("words"), F.col("width")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(0), F.greatest(n_words - width, F.lit(0)))
    )
    shingle_words = (
        F.when(width > offset, F.get("words", F.col("place") + offset))
        for offset in range(max(widths))
    )
    return (
        df.select(*keep, "words", F.explode(F.lit(widths)).alias("width"))
        .select(*keep, "words", "width", F.explode(starts).alias("place"))
        .select(*keep, F.concat_ws(" ", *shingle_words).alias("shingle"))
    )


def _build_sketches(
    item_shingles: DataFrame, min_containment: Column, materializer: Materializer
) -> DataFrame:
    """Return (value, item, n_shingles, hits_needed, least_size), with one row per value in each item's sketch.

    Shingles shared by many items, such as boilerplate question prefixes, are ranked after all rarer ones. Otherwise
    every document containing them would become a candidate for all of those items.
    """
    shingle_counts = materializer(
        item_shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
    )
    item_window = Window.partitionBy("item")
    ranked = item_shingles.join(shingle_counts, "shingle").select(
        "item",
        F.xxhash64("shingle").alias("value"),
        F.count("*").over(item_window).alias("n_shingles"),
        F.row_number()
        .over(item_window.orderBy("n_items", F.xxhash64("shingle")))
        .alias("rank"),
    )
    item_size = F.col("n_shingles")
    lower_bound = F.pow(2, F.length(F.bin(item_size)) - 1).cast("bigint")

    def max_missing(n_shingles: Column) -> Column:
        return (n_shingles - F.ceil(min_containment * n_shingles)).cast("bigint")

    sketch_length = F.least(item_size, max_missing(2 * lower_bound - 1) + SKETCH_MARGIN)
    return ranked.filter(F.col("rank") <= sketch_length).select(
        "value",
        "item",
        "n_shingles",
        (sketch_length - max_missing(item_size)).alias("hits_needed"),
        F.ceil(min_containment * lower_bound).cast("bigint").alias("least_size"),
    )


def _find_candidates(
    keyed_docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return (text_hash, item, n_shingles) for each text that matches enough of an item's sketch values."""
    sketch_index = (
        F.broadcast(sketches) if sketches.count() <= MAX_BROADCAST_VALUES else sketches
    )
    tokenized = keyed_docs.select("text_hash", _words().alias("words")).withColumn(
        "n_words", F.size("words")
    )
    probes = _explode_shingles(tokenized, ["text_hash", "n_words"], widths).withColumn(
        "value", F.xxhash64("shingle")
    )
    return (
        probes.join(sketch_index, "value")
        .filter(F.col("n_words") >= F.col("least_size"))
        .groupBy("text_hash", "item", "n_shingles", "hits_needed")
        .agg(F.count_distinct("value").alias("hits"))
        .filter(F.col("hits") >= F.col("hits_needed"))
        .select("text_hash", "item", "n_shingles")
    )


def _verify_candidates(
    candidate_shingles: DataFrame, doc_shingles: DataFrame, min_containment: Column
) -> DataFrame:
    """Return (text_hash, item, n_shingles, n_shared) for candidates whose exact containment meets the threshold."""
    return (
        candidate_shingles.join(doc_shingles, ["text_hash", "shingle"], "left_semi")
        .groupBy("text_hash", "item", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_containment * F.col("n_shingles"))
    )
