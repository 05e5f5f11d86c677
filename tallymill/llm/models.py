"""Persistence for trained classifiers, so later batches of a corpus are scored with the same weights.

A model is saved as a directory with a single Parquet row, which Spark can write to any file system.
The row contains only plain arrays, so loading a model never executes stored code.
"""

import io

import numpy as np
from pyspark.sql import SparkSession

from tallymill.llm.byte_network import ByteNetwork
from tallymill.llm.language import LanguageModel
from tallymill.llm.toxicity import ToxicityModel, hash_features
from tallymill.sources.literals import create_dataframe

_SCHEMA = "kind string, arrays binary"
# This text's features are saved with each toxicity model to detect feature hashing changes on load.
_FEATURE_PROBE_TEXT = "Weights only suit the features they were fitted to"


def save_language_model(
    spark: SparkSession, model: LanguageModel, location: str
) -> None:
    """Write `model` to `location`, which must not already exist."""
    network_arrays = {} if model.network is None else model.network._asdict()
    _save(
        spark,
        location,
        "language",
        languages=np.array(model.languages, str),
        **network_arrays,
    )


def load_language_model(spark: SparkSession, location: str) -> LanguageModel:
    arrays = _load(spark, location, "language")
    languages = arrays.pop("languages").tolist()
    return LanguageModel(languages, ByteNetwork(**arrays) if arrays else None)


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, location: str
) -> None:
    """Write `model` to `location`, which must not already exist."""
    _save(
        spark,
        location,
        "toxicity",
        probe=hash_features(_FEATURE_PROBE_TEXT),
        **vars(model),
    )


def load_toxicity_model(spark: SparkSession, location: str) -> ToxicityModel:
    """Load a toxicity model. Raise ValueError if its feature hashing differs, since it would miss toxic texts."""
    arrays = _load(spark, location, "toxicity")
    if not np.array_equal(arrays.get("probe"), hash_features(_FEATURE_PROBE_TEXT)):
        raise ValueError(
            f"The model in {location} was trained on other features; train it again"
        )
    return ToxicityModel(
        arrays["features"], arrays["weights"], float(arrays["intercept"])
    )


def _save(
    spark: SparkSession, location: str, kind: str, **arrays: np.ndarray | float
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    create_dataframe(spark, [(kind, buffer.getvalue())], _SCHEMA).write.parquet(
        location
    )


def _load(spark: SparkSession, location: str, kind: str) -> dict[str, np.ndarray]:
    row = spark.read.schema(_SCHEMA).parquet(location).first()
    if row is None or row.kind != kind:
        raise ValueError(f"{location} holds no {kind} model")
    with np.load(io.BytesIO(row.arrays), allow_pickle=False) as arrays:
        return dict(arrays)
