"""Reports that run each operator with production settings on the whole corpus in a directory of tables.

The reports contain counts, positions and checksums instead of texts and token ids, so that they are small enough to
store and to compare between runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.llm.batches import limit_batch_size
from gradecast.llm.corpus import read_corpus_table
from gradecast.llm.decontamination import find_contamination
from gradecast.llm.expressions import count_spans_of_kind, format_spans
from gradecast.llm.line_dedup import remove_common_blocks
from gradecast.llm.packing import chunk_documents, pack_chunks
from gradecast.llm.pii import IDENTIFIER_RULES, sanitise
from gradecast.llm.quality import assess_quality
from gradecast.llm.secret_scan import GENERIC_RULES, find_secrets
from gradecast.llm.simhash import find_near_duplicate_groups
from gradecast.llm.token_files import read_token_files, write_token_files
from gradecast.llm.tokenizing import resolve_tokenizer_path
from gradecast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from gradecast.sources.storage import generate_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_LENGTH,
    )
    return pack_chunks(with_checksum(chunks).drop("ids"), SEQUENCE_LENGTH)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files, then read them back to list each document's location, size and checksum."""
    token_dir = output_dir or generate_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        token_dir,
        resolve_tokenizer_path(TOKEN_FILE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return with_checksum(read_token_files(spark, token_dir)).drop("ids")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, and the spans of its identifiers and revealing terms."""
    sanitised = sanitise(read_corpus_table(spark, data_dir, "documents"))
    spans = F.concat("identifiers", "revealing_terms")
    return sanitised.select(
        "doc_id", *_span_summary_columns(F.col("identifiers"), IDENTIFIER_RULES, spans)
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line blocks seen in earlier documents, and the removed line count."""
    return remove_common_blocks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret counts by kind, and the spans of both generic and known-format secrets."""
    scanned = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return scanned.select(
        "doc_id", *_span_summary_columns(generic_spans, kinds, F.col("secrets"))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality flags and line cleaning statistics."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", "signals.*", "base_failed", "kept", "cleaning.*"
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% held-out split."""
    limit_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hex, and the smallest doc_id among its near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split; the rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _span_summary_columns(
    base_spans: Column, kinds: Iterable[str], all_spans: Column
) -> list[Column]:
    return [
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
