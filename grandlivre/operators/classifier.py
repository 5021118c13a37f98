"""Multinomial naive Bayes classification on weighted features.

Training is a single integer aggregation, so it is deterministic. Features are hashed into a fixed
number of buckets, and scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.workspace import materialize

HASH_BUCKETS = 1 << 16
# The model is broadcast to every executor, so reject one with more (class, bucket) pairs than this.
MAX_WEIGHTS = 1 << 22
# Fixed-point scale for summing weights. Values are rounded up so that no feature is lost.
_WEIGHT_UNITS = 1 << 20


def clue(*values: Column | str) -> Column:
    """Hash the values to a feature bucket."""
    return pmod(F.hash(*values), lit(HASH_BUCKETS))


def to_unit_weight_features(buckets: Column) -> Column:
    """Convert an array of hash buckets to features with weight 1."""
    return transform(
        buckets, lambda x: struct(x.alias("clue"), lit(1.0).alias("weight"))
    )


def predict_classes(
    df: DataFrame, features: Column, smoothing: float = 0.01
) -> DataFrame:
    """Add the predicted class (``suggested``) and its ``confidence`` to every row.

    ``features`` is an array of (``clue``, ``weight``) structs. The model is trained on rows that
    have a ``known`` class and are not ``held_out``; if there are none, both new columns are null.
    Any existing ``clues`` column is dropped.
    """
    class_type = df.schema["known"].dataType
    output_cols = df.drop("clues").columns
    df = ensure_parallelism(materialize(df.withColumn("clues", sort_array(features))))
    train_df = df.filter(col("known").isNotNull() & ~col("held_out"))
    class_counts = _collect_bounded(train_df.groupBy("known").count()).sort_by("known")
    if not class_counts.num_rows:
        return df.select(*output_cols).withColumns(
            {
                "suggested": lit(None).cast(class_type),
                "confidence": lit(None).cast("double"),
            }
        )
    scaled_weight = ceil(col("weight") * _WEIGHT_UNITS)
    weight_sums = _collect_bounded(
        train_df.select("known", inline("clues"))
        .groupBy("known", "clue")
        .agg((F.sum(scaled_weight) / _WEIGHT_UNITS).alias("weight"))
    ).sort_by([("known", "ascending"), ("clue", "ascending")])
    model = df.sparkSession.sparkContext.broadcast(
        _log_odds(class_counts, weight_sums, smoothing)
    )
    classes = class_counts["known"].combine_chunks()

    def score(batch: pa.Array) -> pa.Array:
        buckets, weights = (field.to_numpy() for field in batch.flatten().flatten())
        row_ids = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        scores = np.empty((len(classes), len(batch)))
        for i, (log_prior, unseen_log_prob, class_buckets, log_ratios) in enumerate(
            model.value
        ):
            log_probs = np.full(HASH_BUCKETS, unseen_log_prob)
            log_probs[class_buckets] += log_ratios
            scores[i] = log_prior + np.bincount(
                row_ids, weights * log_probs[buckets], len(batch)
            )
        confidence = 1 / sum(np.exp(scores - scores.max(axis=0)))
        columns = [classes.take(scores.argmax(axis=0)), pa.array(confidence)]
        return pa.StructArray.from_arrays(columns, ["suggested", "confidence"])

    score_udf = arrow_udf(
        score, f"suggested {class_type.simpleString()}, confidence double"
    )
    return materialize(
        df.withColumn("clues", score_udf("clues")).select(*output_cols, "clues.*")
    )


def held_out_accuracy(predictions: DataFrame, known: str, suggested: str) -> DataFrame:
    """Return one row with the number of held-out ``items`` and their prediction ``accuracy``."""
    is_correct = (col(suggested) == col(known)).cast("int")
    held_out = predictions.filter("held_out")
    return held_out.agg(F.count("*").alias("items"), avg(is_correct).alias("accuracy"))


def _collect_bounded(counts: DataFrame) -> pa.Table:
    table = counts.limit(MAX_WEIGHTS + 1).toArrow()
    if table.num_rows > MAX_WEIGHTS:
        raise ValueError(f"The model would hold more than {MAX_WEIGHTS} weights")
    return table


def _log_odds(
    class_counts: pa.Table, weight_sums: pa.Table, smoothing: float
) -> list[tuple]:
    """Compute the model parameters for each class.

    Each tuple holds the log prior, the log likelihood of an unseen feature, the observed feature
    buckets, and their log-likelihood ratios relative to an unseen feature.
    """
    model, (labels, buckets, weights) = [], (
        column.to_numpy() for column in weight_sums.columns
    )
    for label, count in zip(
        class_counts["known"].to_pylist(), class_counts["count"].to_pylist()
    ):
        span = slice(labels.searchsorted(label), labels.searchsorted(label, "right"))
        unseen = -np.log(weights[span].sum() / smoothing + HASH_BUCKETS)
        model.append(
            (np.log(count), unseen, buckets[span], np.log1p(weights[span] / smoothing))
        )
    return model
