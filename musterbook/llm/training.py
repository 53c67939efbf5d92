"""Training utilities shared by the two text classifiers: document frequencies and the Adam optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from musterbook.llm.arrays import TokenizedTexts, factorize, segment_ids, split_words
from musterbook.llm.tasks import map_columns, iter_slices

Parameters = dict[str, np.ndarray]


def count_documents(
    examples: DataFrame,
    num_classes: int,
    alphabet: bytes,
    extract_keys: Callable[[TokenizedTexts], list[np.ndarray]],
) -> DataFrame:
    """Return per-label document ``counts`` for each word ``key`` in ``examples`` (``text``, ``label``)."""

    def compute_partial_counts(batches):
        for rows, texts in iter_slices(batches):
            words = split_words(texts, alphabet)
            labels = rows["label"].to_numpy()
            for keys in extract_keys(words):
                codes, unique_indices = factorize(keys)
                key_text_pairs = np.sort(
                    codes * len(texts) + segment_ids(words.counts())
                )
                key_codes, text_ids = np.divmod(
                    key_text_pairs[np.diff(key_text_pairs, prepend=-1) > 0], len(texts)
                )
                key_label_pairs, counts = np.unique(
                    key_codes * num_classes + labels[text_ids], return_counts=True
                )
                yield keys[unique_indices[key_label_pairs // num_classes]].view(
                    np.int64
                ), key_label_pairs % num_classes, counts

    partial_counts = map_columns(
        examples.select("text", "label"),
        compute_partial_counts,
        "key bigint, label int, texts bigint",
    )
    label_totals = [
        F.sum(when(col("label") == label, col("texts")).otherwise(0))
        for label in range(num_classes)
    ]
    return partial_counts.groupBy("key").agg(array(*label_totals).alias("counts"))


def select_top_keys(
    doc_counts: DataFrame, score: Column, max_keys: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_keys`` keys with the highest ``score`` and their counts, sorted by key."""
    top_rows = doc_counts.orderBy(score.desc(), "key").limit(max_keys).toArrow()
    keys = top_rows["key"].to_numpy().view(np.uint64)
    counts = (
        top_rows["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_classes)
    )
    order = np.argsort(keys)
    return keys[order], counts[order]


class Adam:
    """Adam optimizer (Kingma and Ba) with per-parameter learning rates that decay linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Parameters, learning_rates: dict[str, float], steps: int
    ):
        self.parameters = parameters
        self.rates = learning_rates
        self.steps = steps
        self.step = 0
        self.moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in parameters.items()
        }

    def descend(self, gradients: Parameters) -> None:
        """Apply one optimization step using ``gradients``, updating the parameters in place."""
        self.step += 1
        scale = (
            (1 - (self.step - 1) / self.steps)
            * (1 - 0.99**self.step) ** 0.5
            / (1 - 0.9**self.step)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.parameters[name] -= (
                self.rates[name]
                * scale
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
