"""Per-school models and metrics. Schools are high-cardinality and skewed, so they are never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradecast.functions.draws import TEST, TRAIN, is_in_split
from gradecast.operators.group_effects import fit_ridge_with_group_effects
from gradecast.operators.group_models import fit_ridge_per_group
from gradecast.operators.metrics import rmse
from gradecast.operators.ordering import with_row_number
from gradecast.plans.cohort import score_students_with_ridge, load_usable_students
from gradecast.sources.storage import checkpoint
from gradecast.sources.tables import FEATURES


def per_school_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an independent ridge model per school and return its intercept and its train and test RMSE."""
    return fit_ridge_per_group(
        load_usable_students(spark, data_dir), FEATURES, "school_id"
    )


def school_effect_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each school's effect on GPA using one ridge model with school as an extra categorical feature."""
    train = load_usable_students(spark, data_dir).filter(is_in_split(TRAIN))
    model, effects = fit_ridge_with_group_effects(train, FEATURES, "school_id")
    return effects.withColumn("school_intercept", F.col("effect") + model.intercept)


def errors_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global ridge model's test error per school, ranked by share of the total squared error."""
    test = score_students_with_ridge(spark, data_dir).filter(is_in_split(TEST))
    residual = F.col("residual")
    errors = test.groupBy("school_id").agg(
        F.count("*").alias("n_rows"),
        F.avg(residual).alias("mean_residual"),
        rmse(residual).alias("rmse"),
        F.sum(residual * residual).alias("squares"),
    )
    # Checkpoint before ranking: a floating-point sum recomputed in another order could change range partition.
    school_errors = checkpoint(errors)
    [total] = school_errors.agg(F.zeroifnull(F.sum("squares"))).first()
    shares = school_errors.withColumn(
        "error_share", F.try_divide("squares", F.lit(total))
    ).drop("squares")
    return with_row_number(
        shares, [F.desc("error_share"), F.asc_nulls_last("school_id")], "place"
    )
