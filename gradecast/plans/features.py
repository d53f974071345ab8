"""Feature engineering: derived columns, categorical encoding, feature vector layout, and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradecast.functions.draws import TRAIN, is_in_split
from gradecast.operators.encoding import (
    index_categories,
    fit_vocabulary,
    one_hot,
    value_index,
)
from gradecast.operators.preprocessing import (
    fit_min_max_scaler,
    fit_standard_scaler,
    build_identity_map,
)
from gradecast.plans.cohort import (
    load_all_students,
    compute_train_moments,
    load_usable_students,
)
from gradecast.sources.frames import create_local_dataframe
from gradecast.sources.tables import CATEGORIES, DERIVED_NUMERICS, FEATURES, read_table
from gradecast.spec import Slot


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's STEM-to-reading ratio and mean test score. A reading score of zero gives a null ratio."""
    return load_all_students(spark, data_dir).select("student_id", *DERIVED_NUMERICS)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index category values by descending frequency, with one extra index for nulls and unseen values."""
    return index_categories(read_table(spark, data_dir, "students"), CATEGORIES)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intake form's category indices and one-hot vectors, using the vocabulary fitted on the students."""
    slots = fit_vocabulary(read_table(spark, data_dir, "students"), CATEGORIES).slots
    indices = [
        value_index(slots, category).alias(f"{category}_index")
        for category in CATEGORIES
    ]
    vectors = [
        one_hot(slots, category).alias(f"{category}_vec") for category in CATEGORIES
    ]
    forms = (
        read_table(spark, data_dir, "student_intake")
        .select("submission_id", *CATEGORIES)
        .distinct()
    )
    return forms.select("submission_id", *indices, *vectors)


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector slot, with its mean and sample standard deviation on the training split."""
    train = compute_train_moments(load_usable_students(spark, data_dir))
    slot_stats = zip(
        train.slots, train.mean[:-1], train.deviation(ddof=1)[:-1], strict=True
    )
    return create_local_dataframe(
        spark,
        [
            (
                position,
                slot.name,
                slot.column,
                FEATURES.kind_of(slot.column),
                mean,
                std_dev,
            )
            for position, (slot, mean, std_dev) in enumerate(slot_stats)
        ],
        "slot int, feature_name string, source_column string, kind string, mean_value double, std_dev double",
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's unscaled feature vector, using the layout fitted on the training split."""
    students = load_usable_students(spark, data_dir)
    one_hot_slots = fit_vocabulary(
        students.filter(is_in_split(TRAIN)), CATEGORIES
    ).slots
    feature_map = build_identity_map((*one_hot_slots, *map(Slot, FEATURES.numbers)))
    return students.select(
        "student_id", "side", "gpa", feature_map.column().alias("features")
    )


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's feature vector, divided by the training split's sample standard deviations."""
    students = load_usable_students(spark, data_dir)
    scaler = fit_standard_scaler(compute_train_moments(students))
    return students.select(
        "student_id", "side", scaler.column().alias("scaled_features")
    )


def min_max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's feature vector, scaled so that the training split's range maps to [0, 1]."""
    students = load_usable_students(spark, data_dir)
    scaler = fit_min_max_scaler(compute_train_moments(students))
    return students.select(
        "student_id", "side", scaler.column().alias("scaled_features")
    )
