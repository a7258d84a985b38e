"""Batch inference on a text column with a fitted, fixed-size classifier."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from kithbook.llm.batches import ArrayFunction, chunked_udf


class Classifier(ABC):
    """Base class for binary text classifiers. Subclasses are dataclasses holding the weights."""

    @abstractmethod
    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column with each text's probability of label 1, treating null as empty text.

        Each score depends only on the full text, so other columns and duplicate rows have no effect.
        """
        # Broadcast only plain arrays; a model instance would require executors to import its class.
        model_class, weights = type(self), spark.sparkContext.broadcast(vars(self))

        def make_predict_fn() -> ArrayFunction:
            model = model_class(**weights.value)
            return lambda texts: pa.array(model.probabilities(texts))

        return chunked_udf(make_predict_fn, "double")(text)
