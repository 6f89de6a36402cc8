"""Compression-based text quality scoring.

One zstandard dictionary is trained on good texts and another on bad ones. Each text is compressed with
both; its *margin* is the bytes saved by the good dictionary per input byte. Platt scaling (Platt, 1999),
fitted on out-of-fold features, converts the margin to a probability.

Texts are compressed in short chunks, since in a long text back-references would outweigh the dictionary.
Two more features complement the margin. The first is the margin of the text's *shape*, which maps all
letters of the same case to one character. It avoids bias towards the class with more examples in the
text's language. The second detects repetitive text, which compresses well without either dictionary.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from vaultwright.functions.sql import quoted
from vaultwright.llm.workers import compute_fields, sanitize_text
from vaultwright.operators.sets import union_by_name
from vaultwright.sources.scratch import checkpoint

BAD, GOOD = 0, 1

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 112_640
_FOLDS = 4
_CHAR_SHAPE_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}{string.digits}{string.ascii_lowercase}".encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 64),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Texts shorter than about this many bytes barely compress, so their scores are shrunk towards the prior.
_INFORMATIVE_BYTES = 64
# Lower bound on the compression ratio of normal prose at this chunk size.
_MIN_PROSE_RATIO = 1 / 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``dictionaries`` holds bad text, good text, bad shape and good shape, in order.
    ``weights`` holds the log-odds coefficients for margin, shape margin, repetition and the intercept.
    """

    prior_log_odds: float
    dictionaries: tuple[bytes, ...] = (b"",) * 4
    weights: tuple[float, ...] = (0.0,) * 4

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        log_likelihood_ratio = (
            _extract_features(texts, self.dictionaries) @ self.weights
        )
        return _logistic(self.prior_log_odds + log_likelihood_ratio)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_class: int = 2000,
    chars_per_row: int = 4000,
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` is labelled 1 (good) or 0 (bad) in ``labels``.

    The class prior uses all labelled documents. Dictionaries and calibration weights are fitted on a
    bounded sample selected by id hash: ``rows_per_class`` documents per class, each truncated to its
    middle ``chars_per_row`` code points. Null ids, other label values and ids with conflicting labels
    are ignored; rows and texts are deduplicated. If either class has fewer than two texts, the model
    returns the smoothed prior for every text.
    """
    labelled = checkpoint(
        labels.selectExpr("doc_id", f"{quoted(label_col)} AS label")
        .where(col("label").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(expr("IF(min(label) = max(label), int(min(label)), NULL) AS label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    prior_log_odds = math.log(
        (class_counts.get(GOOD, 0) + 1) / (class_counts.get(BAD, 0) + 1)
    )

    sampled_labels = union_by_name(
        labelled.where(col("label") == class_id)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_class)
        for class_id in (BAD, GOOD)
    )
    excerpt_expr = f"substring(text, greatest(int((length(text) - {chars_per_row}) / 2), 0) + 1, {chars_per_row})"
    sample = (
        docs.select("doc_id", sanitize_text(text_col).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(expr(f"min({excerpt_expr}) AS text"))
        .selectExpr("xxhash64(text) AS place", "binary(text)", "label")
    )
    examples = sorted(
        {
            (text_hash, bytes(text), label)
            for text_hash, text, label in sample.collect()
            if text
        }
    )
    texts_by_class = [
        [text for _, text, label in examples if label == class_id]
        for class_id in (BAD, GOOD)
    ]
    if min(map(len, texts_by_class)) < 2:
        return QualityModel(prior_log_odds)
    return QualityModel(
        prior_log_odds,
        _train_dictionaries(texts_by_class),
        _fit_calibration_weights(texts_by_class),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is good. No other column affects the score.

    Null or empty text gets the class prior. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(texts.cast(pa.binary()).to_pylist())]

    return compute_fields(docs, text_col, score_batch, "score double")


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = max(round(len(text) / _CHUNK_BYTES), 1)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _to_shapes(texts: Sequence[bytes]) -> list[bytes]:
    return [text.translate(_CHAR_SHAPE_TABLE, _CONTINUATION_BYTES) for text in texts]


def _train_dictionaries(texts_by_class: Sequence[Sequence[bytes]]) -> tuple[bytes, ...]:
    return _train_class_dictionaries(texts_by_class) + _train_class_dictionaries(
        list(map(_to_shapes, texts_by_class))
    )


def _train_class_dictionaries(
    texts_by_class: Sequence[Sequence[bytes]],
) -> tuple[bytes, ...]:
    """Train one dictionary per class, using the same size to avoid bias towards the larger class."""
    dict_size = min(
        _DICTIONARY_BYTES, *(sum(map(len, texts)) // 4 for texts in texts_by_class)
    )
    samples = [
        [chunk for text in texts for chunk in _split_into_chunks(text)]
        for texts in texts_by_class
    ]
    try:
        return tuple(
            zstandard.train_dictionary(
                dict_size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
            for chunks in samples
        )
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        return tuple(b"".join(chunks)[: 4 * dict_size] for chunks in samples)


def _compute_compression_ratios(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return compressed size divided by original size for each dictionary and text."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    chunked = [_split_into_chunks(text) for text in texts]
    sizes = np.array(
        [
            [sum(map(len, map(compressor.compress, chunks))) for chunks in chunked]
            for compressor in compressors
        ]
    )
    return sizes / [max(len(text), 1) for text in texts]


def _extract_features(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return one feature row per text, ordered like the model's weights and scaled down for very short texts."""
    text_ratios = _compute_compression_ratios(texts, dictionaries[:2])
    shape_ratios = _compute_compression_ratios(_to_shapes(texts), dictionaries[2:])
    repetition = np.maximum(_MIN_PROSE_RATIO - text_ratios.max(axis=0), 0)
    lengths = np.array([len(text) for text in texts], float)
    length_weight = lengths**2 / (lengths**2 + _INFORMATIVE_BYTES**2)
    features = (
        text_ratios[BAD] - text_ratios[GOOD],
        shape_ratios[BAD] - shape_ratios[GOOD],
        repetition,
        1,
    )
    return np.column_stack([feature * length_weight for feature in features])


def _fit_calibration_weights(
    texts_by_class: Sequence[Sequence[bytes]],
) -> tuple[float, ...]:
    """Fit the log-likelihood ratio weights on out-of-fold features using a damped Newton's method."""
    features, targets = [], []
    for fold in range(_FOLDS):
        train_texts = [
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in texts_by_class
        ]
        dictionaries = _train_dictionaries(train_texts)
        for label, texts in enumerate(texts_by_class):
            features.append(_extract_features(texts[fold::_FOLDS], dictionaries))
            # Label smoothing keeps the weights finite when the classes are perfectly separable.
            targets += [(label * len(texts) + 1) / (len(texts) + 2)] * len(features[-1])
    features = np.concatenate(features)
    targets = np.array(targets)

    sample_log_odds = math.log(len(texts_by_class[GOOD]) / len(texts_by_class[BAD]))
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = _logistic(sample_log_odds + features @ weights)
        hessian = features.T * (predicted * (1 - predicted) + 1e-3) @ features
        weights += np.linalg.lstsq(hessian, features.T @ (targets - predicted))[0] / 2
    return tuple(weights.tolist())


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
