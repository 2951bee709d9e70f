"""Train, save and load the encoders and classifier of each cascade stage as a unit."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from aerolag.plans.features.matrix import (
    MODEL_FEATURES,
    Encoders,
    validate_feature_schema,
    feature_values,
)
from aerolag.session import run_in_parallel
from aerolag.sources.files import SharedPath
from aerolag.sources.scratch import reliable_checkpoint, new_scratch_path
from aerolag.sources.tables import Output

log = logging.getLogger(__name__)

# Probabilities at or above this threshold are classified as positive.
DEFAULT_THRESHOLD = 0.5

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"

# Fitted model class for each model family.
MODEL_FAMILIES = {
    BOOSTED_TREES: GBTClassificationModel,
    RANDOM_FOREST: RandomForestClassificationModel,
}

# Training makes many short passes, so partitions should amortize task overhead but still fit in memory.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TreeParams:
    """Tree ensemble hyperparameters. More and deeper trees take longer to train but help on larger training sets."""

    boosted_trees: int = 8
    boosted_depth: int = 4
    step_size: float = 0.3
    forest_trees: int = 20
    forest_depth: int = 6
    leaf_flights: int = 50
    seed: int = 7

    def estimator(self, family: str) -> Estimator:
        shared_params = {"minInstancesPerNode": self.leaf_flights, "seed": self.seed}
        if family == RANDOM_FOREST:
            return RandomForestClassifier(
                numTrees=self.forest_trees, maxDepth=self.forest_depth, **shared_params
            )
        return GBTClassifier(
            maxIter=self.boosted_trees,
            maxDepth=self.boosted_depth,
            stepSize=self.step_size,
            **shared_params,
        )


DEFAULT_TREE_PARAMS = TreeParams()


@dataclass(frozen=True)
class Stage:
    """A cascade stage's label column, population filter and score column."""

    number: int
    label: str
    population: str
    score: str

    def members(self, labelled: DataFrame) -> DataFrame:
        return labelled.filter(self.population)


DELAY_STAGE = Stage(1, label="is_delayed", population="true", score="delay_score")
SEVERITY_STAGE = Stage(
    2, label="is_severe", population="is_delayed = 1", score="severe_score"
)
STAGES = (DELAY_STAGE, SEVERITY_STAGE)


@dataclass(frozen=True)
class Manifest:
    """Metadata and artifact paths of a saved model. ``classifier`` is None if the training set was empty."""

    family: str
    encoders: str
    classifier: str | None
    train_rows: int
    features: tuple[str, ...] = MODEL_FEATURES
    threshold: float = DEFAULT_THRESHOLD


@dataclass(frozen=True)
class StageModel:
    """A trained stage. Artifacts go to unique paths in ``output``; the manifest is written last to make it current."""

    stage: Stage
    output: Output
    manifest: Manifest
    encoders: Encoders
    classifier: Model | None

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the stage's predicted probability to cleaned flights joined with weather."""
        return self.score_features(self.encoders.add_features(flights)).drop("features")

    def score_features(
        self, rows: DataFrame, score_col: str | None = None
    ) -> DataFrame:
        """Add the predicted probability from the ``features`` struct, which must match the training schema."""
        validate_feature_schema(
            rows.schema["features"].dataType, self.manifest.features
        )
        score_col = score_col or self.stage.score
        if self.classifier is None:
            return rows.withColumn(score_col, lit(0.0))
        scored = self.classifier.transform(
            rows.withColumn("_vector", array_to_vector(feature_values()))
        )
        return scored.withColumn(
            score_col, vector_to_array(col("_probability"))[1]
        ).drop("_vector", "_probability")

    def predicted(self) -> Column:
        """Return the predicted label: 1 if the score is at or above the model's threshold, otherwise 0."""
        return (col(self.stage.score) >= self.manifest.threshold).cast("int")

    def with_threshold(self, threshold: float) -> StageModel:
        return replace(self, manifest=replace(self.manifest, threshold=threshold))

    def save(self) -> None:
        """Save this as the stage's current model. Earlier versions are retained so jobs using them are unaffected."""
        if self.classifier is not None:
            classifier_path = self.output.path(self.manifest.classifier)
            if not SharedPath(self.output.spark, classifier_path).exists():
                self.classifier.save(classifier_path)
        manifest_name = f"stage{self.stage.number}-{len(_list_manifests(self.stage, self.output)):06d}.json"
        manifest_file = SharedPath(self.output.spark, self.output.path(manifest_name))
        manifest_file.create_if_absent(json.dumps(asdict(self.manifest), indent=2))

    @classmethod
    def load(cls, stage: Stage, output: Output) -> StageModel:
        """Load the stage's current model from ``output``."""
        manifest_names = _list_manifests(stage, output)
        if not manifest_names:
            raise FileNotFoundError(
                f"no model of stage {stage.number} has been saved in {output.folder}"
            )
        manifest = Manifest(
            **json.loads(
                SharedPath(output.spark, output.path(manifest_names[-1])).read_text()
            )
        )
        model_class = MODEL_FAMILIES[manifest.family]
        encoders, classifier = run_in_parallel(
            output.spark,
            lambda: Encoders.load(Output(output.spark, output.path(manifest.encoders))),
            lambda: (
                model_class.load(output.path(manifest.classifier))
                if manifest.classifier
                else None
            ),
        )
        return cls(stage, output, manifest, encoders, classifier)


def train_model_families(
    stage: Stage, train: DataFrame, output: Output, trees: TreeParams, *families: str
) -> list[StageModel]:
    """Fit encoders on the stage's subset of ``train``, then fit one classifier per family on the encoded features.

    ``train`` is read several times, so it should be materialized.
    """
    spark = output.spark
    stage_flights = stage.members(train)
    prefix = f"stage{stage.number}-{uuid.uuid4().hex}"
    encoders = Encoders.fit(
        stage_flights, Output(spark, output.path(prefix, "encoders"))
    )
    train_rows = encoders.fitted_on()
    training_data = _prepare_training_data(
        encoders.add_features(stage_flights), stage.label, train_rows
    )

    def fit(family: str) -> StageModel:
        manifest = Manifest(
            family,
            f"{prefix}/encoders",
            f"{prefix}/{family}" if train_rows else None,
            train_rows,
        )
        classifier = (
            _fit_classifier(family, trees, training_data) if train_rows else None
        )
        return StageModel(stage, output, manifest, encoders, classifier)

    if not train_rows:
        log.warning(
            "Stage %d has no training flights and will score every flight 0",
            stage.number,
        )
    return run_in_parallel(spark, *[partial(fit, family) for family in families])


def train_stage(
    stage: Stage,
    train: DataFrame,
    output: Output,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> StageModel:
    """Train the stage's gradient-boosted model without saving it."""
    return train_model_families(stage, train, output, trees, BOOSTED_TREES)[0]


def deploy_stage(
    stage: Stage,
    train: DataFrame,
    output: Output,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> StageModel:
    """Train and save the stage's model, then reload it as a scoring run would."""
    train_stage(stage, train, output, trees).save()
    return StageModel.load(stage, output)


def _prepare_training_data(df: DataFrame, label: str, rows: int) -> DataFrame:
    """Build labels and feature vectors, partitioned deterministically because trees sample split points per partition."""
    num_partitions = MIN_PARTITIONS + rows // ROWS_PER_PARTITION
    # Checkpoint to truncate the lineage; otherwise every task in every training pass carries the full feature plan.
    return reliable_checkpoint(
        df.select("flight_id", label, feature_values().alias("numbers"))
        .repartition(num_partitions, "flight_id")
        .sortWithinPartitions("flight_id")
        .select(
            col(label).alias("_label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector(col("numbers")).alias("_vector"),
        )
    )


def _fit_classifier(family: str, trees: TreeParams, training_data: DataFrame) -> Model:
    estimator = trees.estimator(family).setFeaturesCol("_vector").setLabelCol("_label")
    model = (
        estimator.setProbabilityCol("_probability")
        .setPredictionCol("")
        .setRawPredictionCol("")
        .fit(training_data)
    )
    if not isinstance(model, HasTrainingSummary):
        return model
    # The training summary references the session, which may not be serializable. Save and reload to drop it.
    model_path = new_scratch_path(training_data.sparkSession, "model")
    model.save(model_path)
    return MODEL_FAMILIES[family].load(model_path)


def _list_manifests(stage: Stage, output: Output) -> list[str]:
    names = SharedPath(output.spark, output.folder).names()
    return sorted(
        name
        for name in names
        if name.startswith(f"stage{stage.number}-") and name.endswith(".json")
    )
