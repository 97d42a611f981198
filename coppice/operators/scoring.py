"""Model scoring for batch and streaming DataFrames, without a shuffle.

Scoring adds ``probabilities`` (ordered by class code), ``class_code`` and ``prediction`` (the most
probable class, with ties going to the lowest code) and ``confidence`` (its probability). All four are
null for rows that can't be scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.arrays import arg_max, index_of
from coppice.operators.forest import Forest
from coppice.operators.inference import predict_class_codes, predict_probabilities
from coppice.operators.labels import require_columns
from coppice.operators.ordering import as_of_join
from coppice.runtime import small_table, with_fields

HEALTHY, UNAVAILABLE = "healthy", "unavailable"
HEALTH_COLUMNS = "status string, model_loaded boolean, feature_names array<string>, classes array<string>"


class NoModelError(LookupError):
    """Raised when a job requires a model and no complete model is available."""


def require_model(model: Forest | None) -> Forest:
    """Return the model, or raise :class:`NoModelError` if it is ``None``."""
    if model is None:
        raise NoModelError("there is no model to score with")
    return model


def _inputs(
    df: DataFrame, models: Iterable[Forest], required_cols: Sequence[str]
) -> list[str]:
    input_cols = list(
        dict.fromkeys(
            [*required_cols, *(name for model in models for name in model.features)]
        )
    )
    require_columns(df, input_cols)
    return input_cols


def _decode_predictions(
    df: DataFrame, probabilities: Column, classes: Column
) -> DataFrame:
    class_probs = F.col("_shares")
    output_fields = {
        "probabilities": class_probs,
        "class_code": arg_max(class_probs),
        "prediction": F.get(classes, arg_max(class_probs)),
        "confidence": F.array_max(class_probs),
    }
    scored_df = df.withColumn("_shares", probabilities).drop(*output_fields)
    return with_fields(
        scored_df,
        F.struct(*[value.alias(name) for name, value in output_fields.items()]),
    ).drop("_shares")


def score(
    df: DataFrame,
    model: Forest | None,
    required_cols: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Score rows whose features and ``required_cols`` are finite. If given, ``only`` limits which rows are scored."""
    model = require_model(model)
    model_idx = F.lit(0) if only is None else F.when(only, 0)
    probabilities = predict_probabilities(
        [model], model_idx, _inputs(df, [model], required_cols)
    )
    return _decode_predictions(df, probabilities, F.lit(list(model.classes)))


def probability_per_class(
    df: DataFrame, model: Forest, key_cols: Sequence[str]
) -> DataFrame:
    """Explode each scorable row into one row per class, with its code, name, probability and ``is_predicted``."""
    per_class_df = score(df, model).select(
        *key_cols,
        F.col("class_code").alias("_predicted"),
        F.posexplode("probabilities").alias("class_code", "probability"),
    )
    code = F.col("class_code")
    name = F.lit(list(model.classes))[code]
    is_predicted = code == F.col("_predicted")
    return per_class_df.select(
        *key_cols,
        code,
        name.alias("class_name"),
        "probability",
        is_predicted.alias("is_predicted"),
    )


def _model_ids(models: Sequence[Forest]) -> Column:
    return F.lit([model.model_id for model in models]).cast("array<bigint>")


def _label_dictionaries(models: Sequence[Forest]) -> Column:
    classes_per_model = [list(model.classes) for model in models]
    return (
        F.lit(classes_per_model) if models else F.array().cast("array<array<string>>")
    )


def model_index(models: Sequence[Forest]) -> Column:
    """Return the index in ``models`` of the model matching each row's ``model_id``, or null if not found."""
    return index_of(_model_ids(models), F.col("model_id"))


def score_by_model_id(
    df: DataFrame, models: Sequence[Forest], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Score each row with the model matching its ``model_id``, if that model is in ``models``."""
    model_idx = model_index(models)
    probabilities = predict_probabilities(
        models, model_idx, _inputs(df, models, required_cols)
    )
    return _decode_predictions(
        df, probabilities, F.get(_label_dictionaries(models), model_idx)
    )


def score_with_each(
    df: DataFrame, models: Sequence[Forest], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Score every row once per model in one pass, adding ``model_id``."""
    return score_by_model_id(
        df.withColumn("model_id", F.explode(_model_ids(models))), models, required_cols
    )


def count_predictions(
    df: DataFrame,
    label_col: str,
    models: Sequence[Forest],
    required_cols: Sequence[str] = (),
) -> DataFrame:
    """Count scorable rows by ``model_id``, label and ``prediction``, as ``num_rows``.

    Rows are pre-aggregated by their array of predictions, which avoids duplicating the input per model.
    """
    codes = predict_class_codes(models, _inputs(df, models, required_cols))
    counts_df = (
        df.select(label_col, codes.alias("_codes")).groupBy(label_col, "_codes").count()
    )
    exploded_df = counts_df.select(
        label_col, "count", F.posexplode("_codes").alias("_choice", "_code")
    )
    model_idx = F.col("_choice")
    model_id = _model_ids(models)[model_idx]
    prediction = _label_dictionaries(models)[model_idx][F.col("_code")]
    grouped = exploded_df.groupBy(
        model_id.alias("model_id"), label_col, prediction.alias("prediction")
    )
    return grouped.agg(F.sum("count").alias("num_rows"))


def with_rollout(
    requests_df: DataFrame, rollouts_df: DataFrame, complete_model_ids: Sequence[int]
) -> DataFrame:
    """Add ``rollout_id``, ``model_id`` and ``model_loaded`` for the rollout active when each request was received.

    A rollout of an incomplete or unknown model leaves the service with no model loaded until the next rollout.
    """
    joined_df = as_of_join(
        requests_df,
        rollouts_df,
        "_rollout",
        rows_order=("received_at", "request_id"),
        history_order=("started_at", "rollout_id"),
    )
    is_loaded = F.coalesce(
        F.col("_rollout.model_id").isin(list(complete_model_ids)), F.lit(False)
    )
    return joined_df.select(
        *requests_df.columns,
        "_rollout.rollout_id",
        "_rollout.model_id",
        is_loaded.alias("model_loaded"),
    )


def model_health(model: Forest | None) -> tuple:
    """Return the ``HEALTH_COLUMNS`` values for a model. ``None`` is reported as unavailable."""
    if model is None:
        return UNAVAILABLE, False, None, None
    return HEALTHY, True, list(model.features), [str(label) for label in model.classes]


def describe_model(spark: SparkSession, model: Forest | None) -> DataFrame:
    """Return one row with the model's availability, feature names and classes."""
    return small_table(spark, [model_health(model)], HEALTH_COLUMNS)
