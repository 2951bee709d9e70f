"""Adapter for using a model trained outside Spark as a cascade stage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from aerolag.functions.text import finite_or_null
from aerolag.plans.features.matrix import MODEL_FEATURES, Encoders, feature_values
from aerolag.plans.models.stages import DEFAULT_THRESHOLD, Stage

INFERENCE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PythonModelScorer:
    """Scorer that runs any Python model over the 53 features, in Arrow batches on the executors.

    ``load`` runs once per Python worker and returns a function that maps a feature matrix to one
    probability per row. Flights with a NaN probability are rejected.
    """

    stage: Stage
    encoders: Encoders
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    threshold: float = DEFAULT_THRESHOLD

    def score(self, flights: DataFrame) -> DataFrame:
        predict_udf = predict_batch_udf(
            self.load,
            return_type=DoubleType(),
            batch_size=INFERENCE_BATCH_SIZE,
            input_tensor_shapes=[[len(MODEL_FEATURES)]],
        )
        flights_with_features = self.encoders.add_features(flights)
        return flights_with_features.withColumn(
            self.stage.score, predict_udf(feature_values())
        ).drop("features")

    def predicted(self) -> Column:
        return (finite_or_null(col(self.stage.score)) >= self.threshold).cast("int")
