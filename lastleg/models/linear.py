"""Regularized linear models on hashed features, fitted with Spark ML.

Feature hashing needs no vocabulary of carriers, cities or lanes, so models have a fixed size and
can score null or unseen values. The ``is_training`` column marks each example for training or
scoring. The ``inputs`` struct holds its features: strings for categorical features and doubles
for numeric ones.
"""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from lastleg.sources.scratch import create_scratch_folder, write_parquet

HASHED_FEATURES = 2**14
MAX_ITERATIONS = 25
TOLERANCE = 1e-4

# L2 penalty on the summed loss. It is fixed, so its effect decreases as the training set grows.
REGULARIZATION_STRENGTH = 8.0


def predict_probability(examples: DataFrame, label: Column) -> DataFrame:
    """Return the non-training examples with the probability that the boolean label is true as ``prediction``."""
    return _fit_and_score(
        examples,
        label.cast("double"),
        LogisticRegression(family="binomial"),
        vector_to_array("probability")[1],
        lambda count, mean: (count * (mean or 0) + 1) / (count + 2),
    )


def predict_value(examples: DataFrame, label: Column, default: float) -> DataFrame:
    """Return the non-training examples with the expected label as ``prediction``. Training ignores null labels."""
    return _fit_and_score(
        examples,
        label,
        LinearRegression(solver="l-bfgs"),
        col("prediction"),
        lambda count, mean: mean if count else default,
    )


def _fit_and_score(
    examples: DataFrame,
    label: Column,
    estimator: Estimator,
    prediction: Column,
    fallback: Callable[[int, float | None], float],
) -> DataFrame:
    """Fit on the training examples and score the rest. With fewer than two distinct labels, predict a constant."""
    spark = examples.sparkSession
    folder = create_scratch_folder(spark, "model") / "examples"
    write_parquet(
        examples.withColumn("label", label), folder, partition_by=("is_training",)
    )
    schema = examples.withColumn("label", label).schema
    scoring_set = (
        spark.read.schema(schema)
        .parquet(folder.path)
        .filter("NOT is_training")
        .drop("label")
    )
    # Use a new session: it is serialized to the executors with the model, which fails if it has observed metrics.
    training_set = (
        spark.newSession()
        .read.schema(schema)
        .parquet(folder.path)
        .filter("is_training AND label IS NOT NULL")
    )
    count, mean, labels_vary = training_set.agg(
        F.count("*"), avg("label"), F.min("label") < F.max("label")
    ).first()
    if not labels_vary:
        return scoring_set.withColumn("prediction", lit(float(fallback(count, mean))))
    estimator.setParams(
        regParam=REGULARIZATION_STRENGTH / count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(_with_features(training_set))
    return model.transform(_with_features(scoring_set)).select(
        *examples.columns, prediction.alias("prediction")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    inputs = {
        f"input_{name}": col("inputs")[name]
        for name in examples.schema["inputs"].dataType.names
    }
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(examples.withColumns(inputs))
