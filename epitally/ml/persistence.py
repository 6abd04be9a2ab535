"""Save fitted models to shared storage and load them back.

Model parameters are serialized as JSON, which preserves full precision and, unlike pickle,
contains no executable code. A nearest-neighbour model also stores its training rows as Parquet.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from epitally.ml.base import Abstention, Model
from epitally.ml.boosting import AdaBoostModel, Stump
from epitally.ml.gaussian_process import GaussianProcessModel
from epitally.ml.kernels import KernelFeatures
from epitally.ml.knn import NearestNeighborsModel
from epitally.ml.naive_bayes import NaiveBayesModel
from epitally.ml.neural_net import NeuralNetModel
from epitally.ml.qda import ClassDensity, QuadraticDiscriminantModel
from epitally.ml.svm import LinearSVMModel, RbfSVMModel
from epitally.ml.trees import ClassCounts, ForestModel, Split, TreeModel
from epitally.operators.neighbors import NeighborIndex
from epitally.session import create_small_dataframe
from epitally.sources.storage import write_once
from epitally.sources.stored_tables import VersionedTable

_STORABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        *(Abstention, AdaBoostModel, ForestModel, GaussianProcessModel, LinearSVMModel),
        *(
            NaiveBayesModel,
            NearestNeighborsModel,
            NeuralNetModel,
            QuadraticDiscriminantModel,
        ),
        *(
            RbfSVMModel,
            TreeModel,
            ClassCounts,
            ClassDensity,
            KernelFeatures,
            Split,
            Stump,
        ),
    )
}


class ModelStore:
    """A directory that holds one current model. Saving a new model replaces it atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._table = VersionedTable(spark, f"{path}/model", "description STRING")

    def save(self, model: Model) -> None:
        """Save any of this library's models. For a wrapped MLlib model, use its own ``save``."""
        model_df = create_small_dataframe(
            self.spark, [[json.dumps(self._encode(model))]], self._table.schema
        )
        self._table.write(model_df, f"fit-{uuid.uuid4().hex}")

    def load(self) -> Model:
        """Load the most recently saved model."""
        row = self._table.read().first()
        if row is None:
            raise FileNotFoundError(f"no model is stored at {self.path}")
        return json.loads(row.description, object_hook=self._decode)

    def _encode(self, value):
        """Encode for JSON; all but numbers, strings and lists become ``{type_name: payload}``."""
        type_name = type(value).__name__
        if isinstance(value, NeighborIndex):
            points_dir = f"points-{uuid.uuid4().hex}"
            write_once(value.points, f"{self.path}/{points_dir}")
            return {type_name: [points_dir, value.k]}
        if isinstance(value, np.ndarray):
            return {type_name: value.tolist()}
        if isinstance(value, dict):
            return {"dict": [self._encode(list(entry)) for entry in value.items()]}
        if type_name in _STORABLE_CLASSES:
            field_names = (
                value._fields
                if isinstance(value, tuple)
                else [f.name for f in fields(value)]
            )
            return {
                type_name: [self._encode(getattr(value, name)) for name in field_names]
            }
        return (
            [self._encode(item) for item in value] if isinstance(value, list) else value
        )

    def _decode(self, encoded: dict):
        ((type_name, payload),) = encoded.items()
        if type_name == "NeighborIndex":
            points_dir, k = payload
            return NeighborIndex(
                self.spark.read.parquet(f"{self.path}/{points_dir}"), k
            )
        if type_name in _STORABLE_CLASSES:
            return _STORABLE_CLASSES[type_name](*payload)
        return {"ndarray": np.array, "dict": dict}[type_name](payload)
