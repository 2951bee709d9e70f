"""Two-stage cascade classifier: predict whether a flight is delayed, then the severity of the delay."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from aerolag.functions.text import first_matching_label
from aerolag.functions.weather import INDEX_WEIGHTS, weather_index
from aerolag.plans.models.stages import STAGES, StageModel
from aerolag.plans.weather.series import WEATHER_FEATURES
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import FLIGHT_KEY
from aerolag.sources.messages import ARRIVAL_ORDER, PREDICTION_RECORD, PREDICTIONS_TOPIC
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog

# Baseline thresholds at the origin: wind speed for a delay, weather index for a severe delay.
DELAY_WIND_THRESHOLD_KMPH = 50
SEVERE_WEATHER_INDEX_THRESHOLD = 60

# Columns retained for each flight after scoring.
OUTCOME_COLUMNS = (
    *ARRIVAL_ORDER,
    *FLIGHT_KEY,
    "unique_key",
    "stage",
    "prediction",
    "failed_stage",
    "error_reason",
)


class Scorer(Protocol):
    """Binary classifier for one cascade stage, applied to cleaned flights with weather features."""

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the columns required by ``predicted``."""

    def predicted(self) -> Column:
        """Return the predicted label (1 or 0), or null if the stage failed to score the flight."""


@dataclass(frozen=True)
class ThresholdScorer:
    """Scorer that predicts 1 when ``value`` exceeds ``limit``. Null values are treated as 0."""

    value: Callable[[], Column]
    limit: float

    def score(self, flights: DataFrame) -> DataFrame:
        return flights

    def predicted(self) -> Column:
        return (zeroifnull(self.value()) > self.limit).cast("int")


@dataclass(frozen=True)
class Cascade:
    """The delay and severity scorers, and the weather features they require."""

    delay: Scorer
    severity: Scorer
    weather_features: Sequence[str] = WEATHER_FEATURES

    @classmethod
    def load(cls, models: Output) -> Cascade:
        """Load both trained stage models from a model directory."""
        return cls(
            *run_in_parallel(
                models.spark,
                *[partial(StageModel.load, stage, models) for stage in STAGES],
            )
        )

    def apply(self, flights: DataFrame) -> DataFrame:
        """Add the outcome columns: ``stage`` 1 with ``prediction`` 0, or stage 2 with the severity prediction.

        Scoring failures are recorded in ``error_reason`` and ``failed_stage`` instead of being raised.
        Both stages score in one pass, which is cheaper than materializing and splitting the flights between stages.
        """
        is_delayed = self.delay.predicted() != 0
        severity_prediction = self.severity.predicted()
        failure_conditions = {
            "missing_key": isnull("unique_key"),
            "no_delay_verdict": is_delayed.isNull(),
            "no_severity_verdict": is_delayed & severity_prediction.isNull(),
        }
        reason = col("error_reason")
        return (
            self.severity.score(self.delay.score(flights))
            .withColumn("error_reason", first_matching_label(failure_conditions))
            .withColumns(
                {
                    "stage": when(reason.isNull(), when(is_delayed, 2).otherwise(1)),
                    "prediction": when(
                        reason.isNull(),
                        when(is_delayed, severity_prediction).otherwise(0),
                    ),
                    "failed_stage": when(reason == "no_severity_verdict", 2).when(
                        reason.isNotNull(), 1
                    ),
                }
            )
        )


RULE_CASCADE = Cascade(
    delay=ThresholdScorer(
        lambda: col("origin_weather.wind_speed_kmph"), DELAY_WIND_THRESHOLD_KMPH
    ),
    # Round so that floating-point error cannot push an index of exactly 60 over the threshold.
    severity=ThresholdScorer(
        lambda: F.round(weather_index("origin_weather"), 6),
        SEVERE_WEATHER_INDEX_THRESHOLD,
    ),
    weather_features=tuple(INDEX_WEIGHTS),
)


def publish_outcomes(
    outcomes: DataFrame, output: Output, predicted_at: Column, tag: str = ""
) -> None:
    """Publish one message per successfully scored flight and append failures to ``rejected_flights``."""
    has_error = isnotnull("error_reason")
    scored_flights = outcomes.filter(~has_error).withColumn(
        "predicted_at", predicted_at
    )
    messages = scored_flights.select(
        lit(PREDICTIONS_TOPIC).alias("topic"),
        PREDICTION_RECORD.encode().alias("payload"),
        lit(1).cast("long").alias("record_count"),
    )
    rejects = outcomes.filter(has_error).select(
        *ARRIVAL_ORDER, *FLIGHT_KEY, col("failed_stage").alias("stage"), "error_reason"
    )
    rejects_table = output.table("rejected_flights")
    run_in_parallel(
        output.spark,
        lambda: TopicLog(output).publish(messages, tag),
        lambda: rejects_table.add(rejects, tag),
    )
    rejects_table.compact()


def outcomes_published(output: Output, tag: str) -> bool:
    """Return whether ``publish_outcomes`` has completed for this tag."""
    return TopicLog(output).table.has(tag) and output.table("rejected_flights").has(tag)
