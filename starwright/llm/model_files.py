"""Save and load fitted models in shared storage for reuse across applications.

A model is stored as one JSON file, written last, plus a Parquet table if it contains a DataFrame.
Nothing is pickled: only allowlisted types are deserialized, so a model file cannot execute code.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starwright.llm.boosting import BoostedTrees
from starwright.llm.crf import Field
from starwright.llm.decision_lists import Condition, Rule
from starwright.llm.hash_arrays import HashArrays
from starwright.llm.language_model import LanguageModel, Level, distribute_model
from starwright.llm.neighbours import VectorIndex
from starwright.llm.pii import Detector
from starwright.llm.toxicity import Tagger
from starwright.sources.scratch import get_checkpoint_dir
from starwright.sources.storage import Folder

Model = list[Rule] | Tagger | Detector | LanguageModel | VectorIndex

_MODEL_FILENAME = "model.json"
_FORMAT_VERSION = 1
_MODEL_TYPES = (Rule, Tagger, Detector, LanguageModel, VectorIndex)
_COMPONENT_TYPES = (Condition, Field, BoostedTrees, Level, HashArrays)
_RECORD_TYPES = {cls.__name__: cls for cls in (*_MODEL_TYPES, *_COMPONENT_TYPES)}
_COLLECTION_TYPES = {cls.__name__: cls for cls in (list, tuple, frozenset, dict)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` to ``path``, which must not contain a model. A failed save is safe to retry.

    A language model's arrays are not copied from their training location, so it must have been
    trained into its own folder outside the session's checkpoint directory.
    """
    model_dir = Folder(spark, path)
    if model_dir.has(_MODEL_FILENAME):
        raise FileExistsError(f"there is a model in {model_dir.path} already")
    if isinstance(model, LanguageModel):
        checkpoint_dir = Folder(spark, get_checkpoint_dir(spark)).path
        if model.folder.startswith(f"{checkpoint_dir}/"):
            raise ValueError(
                f"train the model with a folder outside {checkpoint_dir}, so that it lasts"
            )
    model_dir.publish_text(
        _MODEL_FILENAME,
        json.dumps({"format": _FORMAT_VERSION, "model": _serialize(model, model_dir)}),
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved to ``path`` by ``save_model``. Its results match the original exactly."""
    model_dir = Folder(spark, path)
    if not model_dir.has(_MODEL_FILENAME):
        raise FileNotFoundError(f"there is no model in {model_dir.path}")
    payload = json.loads(model_dir.read_text(_MODEL_FILENAME))
    if payload.get("format") != _FORMAT_VERSION:
        raise ValueError(
            f"the model in {model_dir.path} is not of format {_FORMAT_VERSION}"
        )
    model = _deserialize(spark, payload["model"], model_dir)
    if isinstance(model, LanguageModel):
        distribute_model(spark, model)
    return model


def _serialize(value: Any, model_dir: Folder) -> Any:
    """Encode a value for JSON: scalars as is, anything else as a ``[type_tag, *items]`` list."""
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, (str, int, float)):
        return value
    if isinstance(value, np.ndarray):
        return ["numpy", value.dtype.name, value.shape, value.ravel().tolist()]
    if isinstance(value, pa.Array):
        return ["arrow", str(value.type), value.to_pylist()]
    if isinstance(value, DataFrame):
        name = f"rows-{uuid.uuid4().hex}"
        value.write.parquet(f"{model_dir.path}/{name}")
        return ["parquet", name]
    type_name = type(value).__name__
    if type_name not in _RECORD_TYPES and type_name not in _COLLECTION_TYPES:
        raise TypeError(f"a {type_name} is no part of a model")
    items = value.items() if isinstance(value, dict) else value
    return [type_name, *(_serialize(item, model_dir) for item in items)]


def _deserialize(spark: SparkSession, value: Any, model_dir: Folder) -> Any:
    match value:
        case ["numpy", type_name, shape, flat_values]:
            return np.array(flat_values, type_name).reshape(shape)
        case ["arrow", type_name, values]:
            return pa.array(values, pa.type_for_alias(type_name))
        case ["parquet", name]:
            return spark.read.parquet(f"{model_dir.path}/{name}")
        case [type_name, *items] if type_name in _RECORD_TYPES:
            return _RECORD_TYPES[type_name](
                *(_deserialize(spark, item, model_dir) for item in items)
            )
        case [type_name, *items] if type_name in _COLLECTION_TYPES:
            return _COLLECTION_TYPES[type_name](
                _deserialize(spark, item, model_dir) for item in items
            )
        case [type_name, *_]:
            raise ValueError(f"a {type_name} is no part of a model")
    return value
