"""Binary classifier on numeric features, with a fallback for empty or single-class data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tellerlake.session import checkpointed, shuffle_partitions

RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 5,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
    "seed": 1,
}


def fit_probability_model(
    training_data: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> PipelineModel:
    """Fit a model that adds ``output_col``, the probability that the boolean ``label_col`` is true.

    The model is a random forest regressor on 0/1 labels, so predictions lie in [0, 1]. If either
    class is missing, it predicts the Laplace-smoothed base rate for every row instead.

    Bootstrap sampling depends on row position, so the training data is partitioned and sorted by
    the unique ``key_col`` to make the model deterministic regardless of input order.
    """
    num_partitions = shuffle_partitions(training_data.sparkSession)
    sorted_data = training_data.repartition(
        num_partitions, key_col
    ).sortWithinPartitions(key_col)
    training_data = checkpointed(
        sorted_data.selectExpr(*feature_cols, f"double({label_col}) AS label")
    )
    row_count, positive_count = training_data.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        base_rate = (positive_count + 1) / (row_count + 2)
        base_rate_sql = f"SELECT *, {base_rate!r}D AS {output_col} FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=base_rate_sql)])

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    forest = RandomForestRegressor(predictionCol=output_col, **RANDOM_FOREST_PARAMS)
    return PipelineModel([assembler, forest.fit(assembler.transform(training_data))])
