"""Train a fleet's latency and strategy models from its tables, or load them from a model store."""

from functools import cached_property

from pyspark.sql import DataFrame

from fleetplace.ml import advice
from fleetplace.ml.datasets import LatencyFeatures
from fleetplace.ml.models import DEFAULT_SETTINGS, Model
from fleetplace.ml.store import LATENCY, STRATEGY, ModelStore
from fleetplace.ml.training import LatencyTraining, StrategyTraining
from fleetplace.runtime import materialize, resolve_output_folder
from fleetplace.sources.tables import Fleet

_TRAINING_TABLES = {
    LATENCY: ("services", "service_placement", "traffic_patterns", "regional_latency"),
    STRATEGY: ("services", "service_placement"),
}


class FleetModels:
    """Manage the models in ``models_dir``. If it is omitted, train them on demand and save them to scratch space."""

    settings = DEFAULT_SETTINGS

    def __init__(self, fleet: Fleet, models_dir: str | None = None):
        self.fleet = fleet
        self.store = ModelStore(
            fleet.spark, resolve_output_folder(fleet.spark, models_dir)
        )
        self._is_scratch = models_dir is None

    @cached_property
    def features(self) -> LatencyFeatures:
        """The latency model's service and region features, computed once."""
        return LatencyFeatures.of(
            self.fleet.services, self.fleet.traffic, self.fleet.latency
        ).stored()

    def train(self, model_type: str) -> DataFrame:
        """Train, evaluate and release a model, and return its predictions."""
        return self._training(model_type).run(
            self.store, self.fleet.fingerprint(*_TRAINING_TABLES[model_type])
        )

    def ready(self, model_type: str) -> ModelStore:
        """Return the store, first training and releasing the model if it is missing from a scratch store."""
        if self._is_scratch and not self.store.has(model_type):
            self.store.release(model_type, self._training(model_type).fit())
        return self.store

    def load(self, model_type: str) -> Model:
        """Load the active model from the store."""
        return self.ready(model_type).load(model_type)

    def evaluate(self, model_type: str) -> DataFrame:
        """Evaluate a saved model on its holdout set."""
        training, model = self.with_its_split(model_type)
        return training.evaluate(model)

    def with_its_split(
        self, model_type: str
    ) -> tuple[LatencyTraining | StrategyTraining, Model]:
        """Return the train/test split of the fleet's tables and the model saved under their fingerprint.

        The split is only valid for a model trained on exactly these tables. If none exists, one is trained and saved
        first, without replacing the active model.
        """
        training = self._training(model_type)
        fingerprint = self.fleet.fingerprint(*_TRAINING_TABLES[model_type])
        if not self.store.has(model_type, fingerprint):
            model_name = self.store.save(model_type, training.fit())
            if not self.store.has(model_type):
                self.store.promote(model_type, model_name)
            self.store.promote(model_type, model_name, fingerprint)
        return training, self.store.load(model_type, fingerprint)

    def plan_candidates(self, slack_ms: float = advice.DEFAULT_SLACK_MS) -> DataFrame:
        """Run ``advice.build_model_driven_plan`` with the active latency model and materialize the result."""
        tables = self.fleet.placement, self.fleet.latency, self.fleet.regions
        return materialize(
            advice.build_model_driven_plan(
                self.load(LATENCY), self.features, *tables, slack_ms
            )
        )

    def _training(self, model_type: str) -> LatencyTraining | StrategyTraining:
        if model_type == LATENCY:
            return LatencyTraining(self.fleet.placement, self.features, self.settings)
        return StrategyTraining(
            self.fleet.services, self.fleet.placement, self.settings
        )
