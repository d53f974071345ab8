"""Encoding, scaling and a regressor packaged as a standard MLlib pipeline.

Fitting takes one pass per stage, compared with a single pass for moment-based fitting. However, the pipeline supports
any MLlib regressor, its sparse vectors allow much higher category cardinality, and the fitted model can be loaded in
any Spark application without this package.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    PCA,
    CountVectorizer,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame

from gradecast.functions import sql
from gradecast.functions.draws import N_FOLDS
from gradecast.spec import FeatureSpec, Mode

# Prevents CountVectorizer from silently dropping the least frequent values.
_MAX_VOCABULARY_SIZE = 2**31 - 1


class GridSearchResult(NamedTuple):
    """The best hyperparameters, their model refitted on all rows, and each candidate's mean validation RMSE."""

    setting: dict[str, Any]
    model: PipelineModel
    scores: list[tuple[dict[str, Any], float]]


def build_portable_pipeline(
    spec: FeatureSpec,
    regressor: Estimator,
    mode: Mode = Mode.SCALED,
    n_components: int | None = None,
) -> Pipeline:
    """Build a pipeline of the preprocessing stages for ``mode`` and the regressor. PCA requires ``n_components``."""
    if (mode == Mode.PCA) != (n_components is not None):
        raise ValueError(
            "n_components is needed for principal components, and only for them"
        )
    # Prefix each value with its column index so all categorical columns share one vocabulary. Nulls produce no term.
    terms = sql.array(
        f"concat('{i}=', {sql.quote_identifier(name)})"
        for i, name in enumerate(spec.categories)
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array_compact(CAST({terms} AS ARRAY<STRING>)) AS _terms FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="_terms", outputCol="_indicators", vocabSize=_MAX_VOCABULARY_SIZE
        ),
        VectorAssembler(
            inputCols=["_indicators", *spec.numbers], outputCol="_unscaled"
        ),
    ]
    if mode != Mode.UNSCALED:
        stages.append(StandardScaler(inputCol="_unscaled", outputCol="_scaled"))
    if mode == Mode.PCA:
        stages.append(PCA(k=n_components, inputCol="_scaled", outputCol="_components"))
    regressor_stage = regressor.copy().setParams(
        featuresCol=stages[-1].getOutputCol(), labelCol=spec.label
    )
    return Pipeline(stages=[*stages, regressor_stage])


def run_grid_search(
    train_df: DataFrame,
    pipeline: Pipeline,
    grid: Mapping[str, Sequence],
    fold: Column,
    n_folds: int = N_FOLDS,
    parallelism: int = 4,
) -> GridSearchResult:
    """Cross-validate a pipeline from ``build_portable_pipeline`` over all regressor parameter combinations in ``grid``.

    ``fold`` is the zero-based fold index. For linear models, ``tuning.tune_linear`` gives the same scores in one scan.
    """
    regressor = pipeline.getStages()[-1]
    candidates = [
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[
            {regressor.getParam(name): params[name] for name in grid}
            for params in candidates
        ],
        evaluator=RegressionEvaluator(
            labelCol=regressor.getLabelCol(), predictionCol=regressor.getPredictionCol()
        ),
        foldCol="_fold",
        numFolds=n_folds,
        parallelism=parallelism,
    )
    cv_model = validator.fit(train_df.withColumn("_fold", fold.cast("int")))
    scores = list(zip(candidates, map(float, cv_model.avgMetrics), strict=True))
    return GridSearchResult(
        min(scores, key=lambda score: score[1])[0], cv_model.bestModel, scores
    )
