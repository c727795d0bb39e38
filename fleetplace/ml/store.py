"""A file-based model registry that tracks the promoted model for each purpose."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetplace.ml.models import IMPORTANCE_EXPORT, IMPORTANCES_SCHEMA, Model
from fleetplace.sources.csv_files import read_csv
from fleetplace.sources.files import Folder

# Supported model purposes.
LATENCY = "latency"
STRATEGY = "strategy"
TUNED_LATENCY = "tuned_latency"
TUNED_STRATEGY = "tuned_strategy"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """Stores each model immutably under a unique name, along with its scaler, feature importances and metrics.

    Numbered pointer files, written atomically, identify the active model, so an interrupted run leaves the previous
    model active and intact. ``data_fingerprint`` identifies the tables that a model was trained on.
    """

    spark: SparkSession
    folder: str

    def save(self, prefix: str, model: Model, metrics: dict | None = None) -> str:
        """Save a model under a unique name starting with ``prefix``, and return that name."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        model.save(self.spark, f"{self.folder}/{name}")
        if metrics is not None:
            Folder(self.spark, self.folder).write_json(f"{name}/scores.json", metrics)
            _log.info("Saved model %s in %s with scores %s", name, self.folder, metrics)
        return name

    def promote(
        self, purpose: str, name: str, data_fingerprint: str | None = None
    ) -> None:
        """Mark a saved model as active for ``purpose``, optionally scoped to a ``data_fingerprint``."""
        pointers = self._pointers(purpose, data_fingerprint)
        pointers.publish_json(f"{len(pointers.names('*.json')) + 1:08d}.json", name)

    def release(
        self,
        purpose: str,
        model: Model,
        metrics: dict | None = None,
        data_fingerprint: str | None = None,
    ) -> None:
        """Save a model, then promote it."""
        name = self.save(purpose, model, metrics)
        if data_fingerprint:
            self.promote(purpose, name, data_fingerprint)
        self.promote(purpose, name)

    def has(self, purpose: str, data_fingerprint: str | None = None) -> bool:
        """Return whether a model has been promoted for ``purpose``."""
        return bool(self._pointers(purpose, data_fingerprint).names("*.json"))

    def load(self, purpose: str, data_fingerprint: str | None = None) -> Model:
        """Load the most recently promoted model for ``purpose``."""
        return Model.load(self.spark, self.promoted_folder(purpose, data_fingerprint))

    def importances(self, purpose: str) -> DataFrame:
        """Read the ``feature`` and ``importance`` rows saved with the promoted model."""
        path = f"{self.promoted_folder(purpose)}/{IMPORTANCE_EXPORT}.csv"
        return read_csv(self.spark, path, StructType.fromDDL(IMPORTANCES_SCHEMA))

    def promoted_folder(self, purpose: str, data_fingerprint: str | None = None) -> str:
        """Return the path of the most recently promoted model for ``purpose``."""
        pointers = self._pointers(purpose, data_fingerprint)
        if not (pointer_files := pointers.names("*.json")):
            raise FileNotFoundError(
                f"No {purpose} model has been saved in {self.folder}."
            )
        return f"{self.folder}/{pointers.read_json(pointer_files[-1])}"

    def _pointers(self, purpose: str, data_fingerprint: str | None) -> Folder:
        return Folder(
            self.spark,
            f"{self.folder}/promoted/{purpose}"
            + (f"-on-{data_fingerprint}" if data_fingerprint else ""),
        )
