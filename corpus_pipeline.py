"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the corpus tables. Every stage
except the last preserves the columns of ``docs``. Nulls, duplicate rows and extra columns are handled as documented by
the stage's operator, and every stage accepts empty input.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.llm.batches import limit_batch_size
from gradecast.llm.corpus import read_corpus_table, materialize, make_unique_column_name
from gradecast.llm.decontamination import drop_contaminated
from gradecast.llm.line_dedup import remove_common_blocks
from gradecast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from gradecast.llm.reports import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    training_labels,
    with_checksum,
)
from gradecast.llm.simhash import drop_near_duplicates
from gradecast.llm.tokenizing import resolve_tokenizer_path
from gradecast.llm.toxicity import drop_toxic, fit_toxicity
from gradecast.session import get_session
from gradecast.sources.storage import scratch_folder, materialize_as_parquet


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Scores depend only on the text: null and empty texts score lowest, and duplicate rows are kept or dropped together.
    """
    limit_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the blocks of lines that earlier documents have. Emptied copies go on, to be dropped as near duplicates.

    Rows with a null id or text pass unchanged, repeated rows are cut alike, and ``n_chars`` follows a cut text.
    """
    n_removed_col = make_unique_column_name(docs, "_n_removed")
    trimmed_df = remove_common_blocks(docs, output=n_removed_col)
    n_chars = F.when(F.col(n_removed_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return trimmed_df.withColumn("n_chars", n_chars).drop(n_removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word-trigram SimHash, linked at Hamming distance <= 2).

    Documents are ordered by ascending id, nulls last. Duplicate rows collapse to one, as do all texts with no words.
    """
    return drop_near_duplicates(docs, width=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including all duplicates. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a packed sequence.

    Every row is packed regardless of its id. A null or empty text yields only the end token. Extra columns are dropped.
    """
    chunks_df = chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return pack_chunks(with_checksum(chunks_df), SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, each reading the previous stage's Parquet output.

    Intermediate tables are written to shared storage. Each is deleted as soon as the next is complete, so at most two
    stage outputs exist at a time. The final table is retained because the returned DataFrame reads from it.
    """
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                stage_dir = cleanup_stack.enter_context(scratch_folder(spark, name))
                docs = materialize_as_parquet(stage(spark, docs, sf_dir), stage_dir)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(get_session(), arguments.corpus)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
