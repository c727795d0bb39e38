"""Resumable pipeline from raw CSV to an experiment report.

Each stage writes to its own folder, along with start and finish markers for every attempt. On restart, a stage
is skipped if its last attempt completed on the same input. Otherwise it reruns from scratch, overwriting any
previous output, and so do all downstream stages.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace import schemas
from fleetplace.experiments.ab_test import Experiment
from fleetplace.ml.datasets import LatencyFeatures
from fleetplace.ml.models import DEFAULT_SETTINGS, TreeSettings
from fleetplace.ml.store import LATENCY, STRATEGY, ModelStore
from fleetplace.ml.training import LatencyTraining, StrategyTraining
from fleetplace.plans.rules import TREATMENT
from fleetplace.runtime import run_concurrently, union_all
from fleetplace.sources.csv_files import read_plans
from fleetplace.sources.delivery import (
    parse_valid_rows,
    get_latest_per_key,
    load_delivery,
)
from fleetplace.sources.files import Folder
from fleetplace.sources.report_files import read_saved_report
from fleetplace.sources.tables import Fleet, read_table, table_row_counts, write_table

# Services deduplicated by id. The ``services`` table itself keeps every valid row.
_CATALOG = "catalog"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A pipeline run over the CSV delivery and the ``cloud_regions`` table in ``input_dir``.

    Input is fingerprinted by file names, sizes and timestamps, so a new delivery in the same folder triggers a rerun.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    settings: TreeSettings = DEFAULT_SETTINGS
    # Aggregates of the loaded tables, passed between stages within a single run.
    _summaries: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the row counts of the stored outputs."""
        self._summaries.clear()
        fingerprint = Fleet(self.spark, self.input_dir).fingerprint(
            "csv_lines", "cloud_regions"
        )
        load_id = self._finish("load", self.load, f"delivery {fingerprint}")
        train_id = self._finish("train", self.train, f"{load_id} with {self.settings}")
        self._finish("compare", self.compare, train_id)
        return self.output_counts()

    def folder(self, stage: str) -> str:
        """Return the output folder of a stage."""
        return f"{self.output_dir}/{stage}"

    def load(self) -> None:
        """Write the four base tables and a catalog with the latest record for each service."""
        lines = Fleet(self.spark, self.input_dir).delivery
        catalog = get_latest_per_key(
            parse_valid_rows(lines, "services"), ["service_id"]
        )
        run_concurrently(
            self.spark,
            partial(load_delivery, lines, self.folder("load")),
            partial(write_table, catalog, self.folder("load"), _CATALOG),
        )

    def train(self) -> None:
        """Train, evaluate and save both models on the stored tables."""
        catalog, fleet = self._loaded()
        features = LatencyFeatures.of(catalog, fleet.traffic, fleet.latency).stored()
        trainers = (
            LatencyTraining(fleet.placement, features, self.settings),
            StrategyTraining(catalog, fleet.placement, self.settings),
        )
        run_concurrently(
            self.spark, *(partial(trainer.run, self._models) for trainer in trainers)
        )
        self._summaries["traffic"] = features.traffic_stats.withColumnRenamed(
            "avg_requests", "requests"
        )

    def compare(self) -> None:
        """Run the placement experiment on the stored tables, saving both plans and the report.

        The experiment only needs mean traffic per deployment. Training has already materialized those means, so
        the traffic table is only rescanned when a run resumes at this stage.
        """
        catalog, fleet = self._loaded()
        traffic = self._summaries.pop("traffic", fleet.traffic)
        regions = Fleet(self.spark, self.input_dir).regions
        Experiment.over(catalog, traffic, fleet.latency, regions).run(
            self.folder("compare")
        )

    def output_counts(self) -> DataFrame:
        """Read back the outputs and return the ``row_count`` per ``stage`` and ``output_name``."""
        spark = self.spark
        compare_dir = self.folder("compare")
        outputs = {
            "load": {
                name: read_table(spark, self.folder("load"), name)
                for name in schemas.BASE_TABLES
            },
            "train": {
                f"{model}_importance": self._models.importances(model)
                for model in (LATENCY, STRATEGY)
            },
            "compare": {
                "treatment_plan": read_plans(spark, compare_dir).filter(
                    F.col("strategy") == TREATMENT
                ),
                "report": read_saved_report(spark, compare_dir),
            },
        }
        count_dfs = (
            table_row_counts(tables).select(F.lit(stage), "*")
            for stage, tables in outputs.items()
        )
        return union_all(
            df.toDF("stage", "output_name", "row_count") for df in count_dfs
        )

    def _finish(self, stage: str, run_stage: Callable[[], None], input_id: str) -> str:
        """Run a stage unless it already completed on the same input, and return the successful attempt's id."""
        folder = Folder(self.spark, self.folder(stage))
        attempt = len(folder.names("_started-*.json"))
        if (
            folder.contains(marker := f"_finished-{attempt}.json")
            and folder.read_json(marker) == input_id
        ):
            _log.info("Stage %s has finished before; skipping it.", stage)
        else:
            attempt += 1
            folder.write_json(f"_started-{attempt}.json", input_id)
            run_stage()
            folder.publish_json(f"_finished-{attempt}.json", input_id)
        return f"{stage} attempt {attempt}"

    @property
    def _models(self) -> ModelStore:
        return ModelStore(self.spark, self.folder("train"))

    def _loaded(self) -> tuple[DataFrame, Fleet]:
        return read_table(self.spark, self.folder("load"), _CATALOG), Fleet(
            self.spark, self.folder("load")
        )
