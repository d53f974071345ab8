"""Seeded sampling, train/test splits and folds. All are keyed by student, so duplicate records stay together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import TRAIN, is_sampled, assign_fold, assign_split
from gradecast.plans.cohort import assign_default_split
from gradecast.sources.csv_files import ASSUMED_SIZE_MIB, BUDGET_MIB
from gradecast.sources.tables import read_table
from gradecast.sources.versions import publish
from gradecast.spec import DEFAULT_SEED


def bernoulli_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = BUDGET_MIB / ASSUMED_SIZE_MIB,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each student with probability ``fraction`` and return their rows unchanged."""
    return read_table(spark, data_dir, "students").filter(
        is_sampled(["student_id"], fraction, seed)
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all records to the side=train (80%) and side=test partitions; return each student's row count and split."""
    records = read_table(spark, data_dir, "students").withColumn(
        "side", assign_split(["student_id"], seed)
    )
    published = publish(records, output_dir, "students_by_side", partition_by=("side",))
    return (
        published.groupBy("student_id", "side")
        .agg(F.count("*").alias("n_rows"))
        .select("student_id", "n_rows", "side")
    )


def kfold_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each training student to one of five folds. Test students get a null fold."""
    students = (
        read_table(spark, data_dir, "students")
        .groupBy("student_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return students.withColumn(
        "fold",
        F.when(assign_default_split() == TRAIN, assign_fold(["student_id"], seed)),
    )
