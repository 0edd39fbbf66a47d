"""Predict a schedule's frequency label from its text."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewise.functions import phrases
from duewise.functions.patterns import VALID_LABELS
from duewise.functions.text import fold_case
from duewise.models.learning import TokenClassifier
from duewise.operators.skew import salted_join
from duewise.workspace import stage, stage_counted


def predict_labels(schedules: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on schedules with valid labels saved before `cutoff`, and predict labels for the rest.

    The result includes `predicted_frequency`, its `confidence`, and `is_test`, which flags rows
    with a valid label to evaluate against. Most texts are duplicates once dates are stripped, so
    they are deduplicated before training and scoring.
    """
    has_valid_label = F.coalesce(F.col("frequency").isin(*VALID_LABELS), F.lit(False))
    normalised, n_rows = stage_counted(
        schedules.select(
            "schedule_id",
            "frequency",
            has_valid_label.alias("is_test"),
            (has_valid_label & (F.to_date("saved_at") < cutoff)).alias("teaches"),
            phrases.strip_dates(
                fold_case(F.coalesce("recurrence_text", F.lit("")))
            ).alias("wording"),
        )
    )
    tokens = phrases.words(F.col("wording"))
    train_groups = normalised.filter("teaches").groupBy(
        "wording", F.col("frequency").alias("answer")
    )
    classifier = TokenClassifier(
        train_groups.agg(F.count("*").alias("weight"), tokens.alias("tokens")),
        VALID_LABELS,
    )

    scoring_df = normalised.filter(~F.col("teaches"))
    distinct_texts = (
        scoring_df.select("wording").distinct().withColumn("tokens", tokens)
    )
    predictions = stage(
        classifier.predict(distinct_texts, "predicted_frequency").drop("tokens")
    )
    labelled = salted_join(
        scoring_df, predictions, ["wording"], spread_by="schedule_id", n_rows=n_rows
    )
    return labelled.drop("wording", "teaches")
