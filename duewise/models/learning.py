"""Fit linear models. Callers pre-aggregate duplicate training examples into one row with a `weight`."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewise.workspace import checkpoint

_N_TOKEN_FEATURES = 1 << 13

# Each label gets one all-zero example of this weight, so that fitting works with few or no rows.
_PRIOR_WEIGHT = 0.01


class TokenClassifier:
    """Multinomial logistic regression on the unigrams and bigrams of the `tokens` array column."""

    def __init__(self, train_df: DataFrame, classes: Sequence[str]):
        """Fit the model on rows of `tokens`, `answer` (one of `classes`) and `weight`."""
        self._classes = F.lit(list(classes))
        priors = train_df.sparkSession.range(1, numPartitions=1).select(
            F.array().cast("array<string>"),
            F.explode(self._classes),
            F.lit(_PRIOR_WEIGHT),
        )
        label = F.array_position(self._classes, F.col("answer")) - 1
        labelled = (
            train_df.select("tokens", "answer", "weight")
            .union(priors)
            .withColumn("label", label)
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
        )
        self._model = estimator.fit(
            checkpoint(self._encode(labelled).select("features", "label", "weight"))
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as `output_col` and its probability as `confidence`."""
        return self._model.transform(self._encode(df)).select(
            *df.columns,
            F.get(self._classes, F.col("prediction").cast("int")).alias(output_col),
            F.round(F.array_max(vector_to_array(F.col("probability"))), 6).alias(
                "confidence"
            ),
        )

    @staticmethod
    def _encode(df: DataFrame) -> DataFrame:
        with_bigrams = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(df)
        hashing_tf = HashingTF(
            numFeatures=_N_TOKEN_FEATURES,
            binary=True,
            inputCol="terms",
            outputCol="features",
        )
        return hashing_tf.transform(
            with_bigrams.withColumn("terms", F.concat("tokens", "pairs"))
        )


def fit_logistic_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression of a 0/1 `label` on numeric columns and return the probability expression."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=15, tol=1e-5
    )
    return 1 / (
        1
        + F.exp(
            -_fit_linear_model(estimator, train_df, feature_cols, prior_labels=[0, 1])
        )
    )


def fit_ridge_regression(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a ridge regression of `label` on numeric columns and return the prediction expression."""
    estimator = LinearRegression(weightCol="weight", regParam=0.1, solver="normal")
    return _fit_linear_model(estimator, train_df, feature_cols, prior_labels=[0])


def _fit_linear_model(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    prior_labels: list[int],
) -> Column:
    priors = train_df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols),
        F.explode(F.lit(prior_labels)),
        F.lit(_PRIOR_WEIGHT),
    )
    columns = [*feature_cols, "label", "weight"]
    sorted_df = train_df.select(columns).sortWithinPartitions(columns)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(checkpoint(assembler.transform(sorted_df.union(priors))))
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
