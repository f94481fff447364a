"""Storage for tree ensemble models and their training run metadata."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busbar import schemas
from busbar.models.ensemble import TreeEnsemble
from busbar.runtime import run_concurrently, small_frame
from busbar.schemas import MODEL_SIGNATURE, Schema, to_ddl
from busbar.storage.tables import TableSpec
from busbar.storage.warehouse import Warehouse

# Maximum number of tree nodes loaded and sent to the executors at once (about 50 MB as arrays).
MAX_LOADED_NODES = 1_000_000
EXAMPLE_ROWS = 5

RUN_RECORD_SCHEMA = {
    "model_uri": "string",
    "model_name": "string",
    "model_type": "string",
    "created_at": "timestamp_ntz",
    "parameters": "map<string,string>",
    "n_features": "int",
    "train_rows": "bigint",
    "metrics": "map<string,double>",
    "training_sec": "double",
    "tags": "map<string,string>",
    "signature": "string",
}


class ModelNotFoundError(LookupError):
    """Raised when the store is empty or does not contain the requested model."""


def collect_nodes(nodes: DataFrame) -> list[dict[str, Any]]:
    """Collect the nodes of a model fitted on the executors, enforcing the `loadable_nodes` size limit."""
    return loadable_nodes(nodes.limit(MAX_LOADED_NODES + 1).toArrow().to_pylist())


def loadable_nodes(nodes: Iterable[dict[str, Any]]) -> list[dict[str, Any]]:
    """Return a newly fitted model's nodes as a list, raising if the model is too large to reload."""
    collected = list(islice(nodes, MAX_LOADED_NODES + 1))
    if len(collected) > MAX_LOADED_NODES:
        raise ValueError(
            f"The model has more than {MAX_LOADED_NODES} tree nodes; use fewer or smaller trees."
        )
    return collected


@dataclass(frozen=True)
class TrainedModel:
    """A fitted, unpublished tree ensemble and its training metadata."""

    model_uri: str
    model_type: str
    signature: Schema
    nodes: list[dict[str, Any]]
    parameters: Mapping[str, Any]
    seconds: float
    tags: Mapping[str, str] = field(default_factory=dict)

    def as_saved(self) -> dict[str, Any]:
        """Return the model as a `saved_models` record, without `created_at`."""
        return {
            "model_uri": self.model_uri,
            "model_type": self.model_type,
            "base_value": 0.0,
            "nodes": self.nodes,
        }

    def ensemble(self) -> TreeEnsemble:
        """Build the `TreeEnsemble` used for inference."""
        return TreeEnsemble.from_saved(self.as_saved(), self.signature)


def _parse_signature(model_row: Row) -> Schema:
    if "signature" not in model_row:
        return MODEL_SIGNATURE
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(model_row.signature)
    }


@dataclass(frozen=True)
class SavedModels:
    """A table of saved models. Inputs are defined by `signature`, defaulting to the 30 standard features."""

    rows: DataFrame

    def load(self, model_uri: str | None = None) -> TreeEnsemble:
        """Load the given model, or the latest by default, breaking ties by descending `model_uri`."""
        metadata_df = self._listing()
        if model_uri is not None:
            metadata_df = metadata_df.where(F.col("model_uri") == model_uri)
        latest = metadata_df.orderBy(F.desc("created_at"), F.desc("model_uri")).first()
        if latest is None:
            name_suffix = "" if model_uri is None else f" named {model_uri}"
            raise ModelNotFoundError(
                f"There is no saved model{name_suffix}; train one first."
            )
        return self._fetch({latest.model_uri: latest.node_count})[0]

    def in_batches(self) -> Iterator[list[TreeEnsemble]]:
        """Yield all models in batches of at most `MAX_LOADED_NODES` nodes."""
        batch: dict[str, int] = {}
        for row in self._listing().toLocalIterator():
            if batch and sum(batch.values()) + row.node_count > MAX_LOADED_NODES:
                yield self._fetch(batch)
                batch = {}
            batch[row.model_uri] = row.node_count
        if batch:
            yield self._fetch(batch)

    def newest_per_type(self) -> "SavedModels":
        """Return the latest model for each `model_type`."""
        latest_df = self.rows.groupBy("model_type").agg(
            F.max(F.struct("created_at", "model_uri")).alias("newest")
        )
        return SavedModels(
            self.rows.join(
                latest_df.select("newest.model_uri"), "model_uri", "left_semi"
            )
        )

    def _listing(self) -> DataFrame:
        return self.rows.selectExpr(
            "model_uri", "created_at", "array_size(nodes.node) AS node_count"
        )

    def _fetch(self, node_counts: Mapping[str, int]) -> list[TreeEnsemble]:
        if sum(node_counts.values()) > MAX_LOADED_NODES:
            raise ValueError(
                f"{', '.join(node_counts)} has more than {MAX_LOADED_NODES} tree nodes."
            )
        model_rows = self.rows.where(
            F.col("model_uri").isin(list(node_counts))
        ).collect()
        return [
            TreeEnsemble.from_saved(row, _parse_signature(row)) for row in model_rows
        ]


class ModelStore:
    """Stores the versions, runs and artifacts of a named model under `models/<model_name>/` in a warehouse.

    `saved_models` has one row per model and `runs` has one per training run; both are append-only. Each run
    also has an artifact directory, whose warehouse-relative path is the model's `model_uri`.
    """

    def __init__(self, warehouse: Warehouse, model_name: str) -> None:
        self.warehouse = warehouse
        self.model_name = model_name
        self._folder = f"models/{model_name}"
        self._models, self._runs = (
            warehouse.append_only(
                TableSpec(self._folder, name, schema, ("model_uri",), "created_at")
            )
            for name, schema in (
                ("saved_models", schemas.SAVED_MODELS),
                ("runs", RUN_RECORD_SCHEMA),
            )
        )

    def new_uri(self) -> str:
        """Generate a unique URI for a new model."""
        return f"{self._folder}/run-{uuid.uuid4().hex[:12]}"

    def models(self) -> SavedModels:
        """Return the saved models, joined with the signatures from their run records."""
        return SavedModels(
            self._models.read().join(
                self.runs().select("model_uri", "signature"), "model_uri"
            )
        )

    def runs(self) -> DataFrame:
        """Return all training run records."""
        return self._runs.read()

    def publish(
        self,
        model: TrainedModel,
        inputs: DataFrame,
        train_rows: int,
        metrics: Mapping[str, float | None],
    ) -> TreeEnsemble:
        """Log the run, save the model with its signature and example rows from `inputs`, and reload it.

        The model is written last so that scoring never sees a model without a run record.
        """
        spark, inputs = self.warehouse.spark, inputs.select(*model.signature)
        model_record = model.as_saved() | {
            "created_at": datetime.now(UTC).replace(tzinfo=None)
        }
        run_record = {
            **{
                name: model_record[name]
                for name in ("model_uri", "model_type", "created_at")
            },
            "model_name": self.model_name,
            "parameters": {
                name: str(value)
                for name, value in model.parameters.items()
                if value is not None
            },
            "n_features": len(model.signature),
            "train_rows": train_rows,
            "metrics": dict(metrics),
            "training_sec": model.seconds,
            "tags": dict(model.tags),
            "signature": to_ddl(model.signature),
        }
        run_concurrently(
            spark,
            lambda: self.warehouse.save(
                f"{model.model_uri}/input_example", inputs.limit(EXAMPLE_ROWS)
            ),
            lambda: self._runs.append(
                small_frame(spark, [run_record], to_ddl(RUN_RECORD_SCHEMA))
            ),
        )
        self._models.append(
            small_frame(spark, [model_record], to_ddl(schemas.SAVED_MODELS))
        )
        return self.models().load(model.model_uri)
