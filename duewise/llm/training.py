"""Train Spark ML models that can be serialized to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from duewise.workspace import new_scratch_path


def fit(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model, then save it to the shared scratch directory and reload it to drop its training summary.

    A newly fitted model references its session through the training summary, and a session that has observed
    any metric can't be serialized to executors. A reloaded model has no summary.
    """
    model = estimator.fit(examples)
    path = new_scratch_path(examples.sparkSession, "model")
    model.write().session(examples.sparkSession).save(path)
    return model.read().session(examples.sparkSession).load(path)
