"""Score document quality by comparing compression with dictionaries trained on good and bad text.

Two zstandard dictionaries are trained on one half of a sample of labelled texts. On the other half,
logistic regression calibrates the difference in compressed size per byte into a probability. Scoring
reads each full text once and requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import map_texts
from netledger.llm.learning import fit_logistic, sample_labelled_documents, sigmoid

MIN_SCORE = 0.7

# Compress in independent blocks of this size; otherwise a long text's own history outweighs the dictionary.
BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 3
# Length smoothing: at this size, a text's own evidence and the short-text baseline are weighted equally.
_SHORT_TEXT_BYTES = 256


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, list(texts), k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress

    def get_compressed_size(text: bytes) -> int:
        return sum(
            len(compress(text[start : start + BLOCK_BYTES]))
            for start in range(0, len(text), BLOCK_BYTES)
        )

    return np.array([get_compressed_size(text) for text in texts], float)


def _compression_features(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return the normalised size difference, compressibility and length controls, and an intercept.

    The controls are needed because the difference shrinks for highly compressible text and is noisy for short text.
    """
    good_sizes = _compressed_sizes(texts, good_dictionary)
    bad_sizes = _compressed_sizes(texts, bad_dictionary)
    lengths = np.array([len(text) + _SHORT_TEXT_BYTES for text in texts], float)
    columns = [
        bad_sizes - good_sizes,
        np.minimum(good_sizes, bad_sizes),
        np.full(len(texts), _SHORT_TEXT_BYTES),
        lengths,
    ]
    return np.column_stack(columns) / lengths[:, None]


class QualityModel(NamedTuple):
    good_dictionary: bytes
    bad_dictionary: bytes
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text is high quality, or 0 for null or empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            encoded = [
                text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            features = _compression_features(
                encoded, self.good_dictionary, self.bad_dictionary
            )
            return pa.array(
                sigmoid((features * self.weights).sum(axis=1))
                * [bool(text) for text in encoded]
            )

        return map_texts(text, score_batch, "double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    example_chars: int = 4096,
    dictionary_bytes: int = 1 << 18,
) -> QualityModel:
    """Fit a quality model on ``labels``, where ``label`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Training uses at most ``max_examples`` documents, cropping longer ones to ``example_chars`` characters
    at a pseudorandom offset. If only one class is present, texts score the smoothed positive rate,
    which is 0.5 when there are no examples.
    """
    n_offsets = F.greatest(F.length("text") - example_chars + 1, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.xxhash64("text"), n_offsets) + 1, F.lit(example_chars)
    )
    sample = sample_labelled_documents(documents, labels, max_examples)
    examples = sorted(sample.select(F.xxhash64("text"), excerpt, "label").collect())
    positives, negatives = (
        [text.encode() for _, text, label in examples if label == class_label]
        for class_label in (1, 0)
    )
    dictionaries = _train_dictionary(
        positives[::2], dictionary_bytes
    ), _train_dictionary(negatives[::2], dictionary_bytes)

    weights = np.array([0, 0, 0, np.log((len(positives) + 1) / (len(negatives) + 1))])
    if (positives := positives[1::2]) and (negatives := negatives[1::2]):
        # Smoothed targets (Platt 1999) keep the logits finite when the classes are perfectly separable.
        targets = np.repeat(
            [1 - 1 / (len(positives) + 2), 1 / (len(negatives) + 2)],
            [len(positives), len(negatives)],
        )
        weights = fit_logistic(
            _compression_features(positives + negatives, *dictionaries),
            targets,
            np.ones(len(targets)),
            weights,
            1e-4,
        )
    return QualityModel(*dictionaries, weights)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Rows are scored independently, so duplicates are preserved."""
    return documents.filter(model.score(F.col("text")) >= min_score)
