"""Toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted sequentially: each linear model uses the text features plus the predicted probabilities
of the preceding categories. During training those probabilities are out-of-fold predictions, so a later model
weights an earlier one according to its accuracy on held-out texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, octet_length, xxhash64

from kerbline.functions.columns import named
from kerbline.llm.linear import Features, LinearModel, constant_model, fit_linear
from kerbline.llm.steps import broadcast_if_small, checkpoint_table
from kerbline.llm.text import null_to_empty
from kerbline.llm.word_arrays import (
    to_list_array,
    count_pairs,
    flatten_lists,
    hash_strings,
    run_indices,
    split_batches,
    split_words,
    text_slices,
)
from kerbline.operators.sampling import sample_per_group
from kerbline.sources.scratch import release

# Word prefixes of this length are also used as features, so the model recognises inflections not seen in training.
STEM_LETTERS = 4

FEATURE_BITS = 26

_MODEL_SCHEMA = "keys array<int>, weights array<double>, dense_weights array<double>, intercept double"

_OUTER_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"


class ClassifierChain(NamedTuple):
    """One fitted model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, features: Features) -> np.ndarray:
        """Return a matrix of predicted probabilities with one column per category."""
        for model in self.models:
            features = features.with_column(model.probabilities(features))
        return features.dense[:, -len(self.models) :]


def extract_text_features(texts: pa.Array) -> Features:
    """Extract log-scaled counts of hashed words and stems from each full text, plus its log-scaled word count."""
    words = split_words(texts)
    normalized = pc.utf8_lower(words.distinct)
    has_punctuation = pc.invert(pc.utf8_is_alnum(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_punctuation), _OUTER_PUNCTUATION, ""
    )
    normalized = pc.replace_with_mask(normalized, has_punctuation, stripped)
    word_keys, stem_keys = (
        (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for hashes in (
            hash_strings(normalized),
            ~hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS)),
        )
    )
    rows = run_indices(words.counts)
    has_stem = (pc.utf8_length(normalized).to_numpy() > STEM_LETTERS)[words.codes]
    keys, rows, counts = count_pairs(
        np.concatenate([word_keys[words.codes], stem_keys[words.codes[has_stem]]]),
        np.concatenate([rows, rows[has_stem]]),
    )
    values = np.log1p(counts, dtype=np.float32)
    return Features(
        rows.astype(np.int32),
        keys.astype(np.int32),
        values,
        np.log1p(words.counts)[:, None],
    )


def fit_chain(
    features: Features, labels: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> list[LinearModel]:
    """Fit one model per column of ``labels``, adding out-of-fold predictions for earlier columns as features."""
    models = []
    for category_number, category_labels in enumerate(labels.T, start=1):
        models.append(fit_linear(features, category_labels, penalty))
        if category_number < labels.shape[1]:
            features = features.with_column(
                predict_out_of_fold(features, category_labels, fold_ids, penalty)
            )
    return models


def predict_out_of_fold(
    features: Features, labels: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability using a model trained with the labels of that row's fold held out."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = fit_linear(features, np.where(held_out, np.nan, labels), penalty)
        probabilities[held_out] = model.probabilities(features)[held_out]
    return probabilities


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Checkpoint a deterministic sample of distinct labelled texts with ``text``, ``labels`` and sort key ``draw``."""
    label_columns = {
        f"label_{i}": named(name).cast("boolean").cast("double")
        for i, name in enumerate(categories)
    }
    labelled = (
        labels.select(
            "doc_id", *(value.alias(name) for name, value in label_columns.items())
        )
        .dropna(how="all", subset=list(label_columns))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = sample_per_group(labelled, [], labelled.columns, max_rows)
    return checkpoint_table(
        documents.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .groupBy("text")
        .agg(array(*map(F.max, label_columns)).alias("labels"))
        .withColumns({"draw": xxhash64("text"), "bytes": octet_length("text")})
    )


def _limit_by_bytes(sample: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Keep texts in ``draw`` order while their cumulative size is within ``max_bytes``, skipping oversized ones."""
    running_bytes = F.sum("bytes").over(Window.orderBy("draw"))
    eligible = sample.filter(col("bytes") <= max_bytes).select(
        "draw", running_bytes.alias("so_far")
    )
    return sample.join(
        broadcast_if_small(eligible.filter(col("so_far") <= max_bytes), max_rows),
        "draw",
        "left_semi",
    )


def _extract_sample_features(sample: pa.Table) -> Features:
    chunks, row_offset = [], 0
    for batch in split_batches(sample.to_batches()):
        chunk = extract_text_features(batch["text"])
        chunks.append(chunk._replace(rows=chunk.rows + row_offset))
        row_offset += len(batch)
    rows, keys, values, dense = map(np.concatenate, zip(*chunks))
    chunks.clear()
    sort_order = np.argsort(keys, kind="stable")
    return Features(rows[sort_order], keys[sort_order], values[sort_order], dense)


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = 10_000,
    max_training_bytes: int = 48 * 2**20,
    num_folds: int = 4,
    penalty: float = 0.25,
) -> ClassifierChain:
    """Train a classifier chain on the binary ``categories`` columns of ``labels``, joined to documents on ``doc_id``.

    Training uses a deterministic random sample of at most ``max_training_rows`` labelled documents and
    ``max_training_bytes`` of untruncated text. Identical texts are deduplicated to prevent leakage across folds, and
    are positive if any duplicate is. A null label excludes the row from that category only. A category with no
    positive examples (for example, when the input is empty) gets probability 0.
    """
    num_categories = len(categories)

    def fit_models(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        label_matrix = flatten_lists(table["labels"]).reshape(-1, num_categories)
        models = fit_chain(
            _extract_sample_features(table),
            label_matrix,
            np.arange(len(table)) % num_folds,
            penalty,
        )
        return pa.Table.from_pylist([model._asdict() for model in models])

    sample = _sample_labelled_texts(documents, labels, categories, max_training_rows)
    model_rows = (
        _limit_by_bytes(sample, max_training_rows, max_training_bytes)
        .groupBy()
        .applyInArrow(fit_models, _MODEL_SCHEMA)
        .collect()
    )
    release(sample)
    models = [
        LinearModel(np.array(keys, np.int32), *map(np.array, rest))
        for keys, *rest in model_rows
    ]
    return ClassifierChain(
        tuple(categories),
        tuple(models or (constant_model(False, 1 + i) for i in range(num_categories))),
    )


def score_categories(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``<category>_probability`` column for each category in the chain, scoring ``text`` without truncation.

    Preserves all rows, including duplicates, and requires no shuffle. Null text is scored as an empty string.
    Existing columns with the same names are overwritten.
    """

    @arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                chain.probabilities(extract_text_features(texts[rows]))
                for rows in text_slices(texts)
            ]
        )
        return to_list_array(
            scores.ravel(), np.arange(0, scores.size, len(chain.models))
        )

    scores = predict_probabilities("text")
    return documents.withColumns(
        {f"{name}_probability": scores[i] for i, name in enumerate(chain.categories)}
    )
