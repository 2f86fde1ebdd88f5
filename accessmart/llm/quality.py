"""Compression-based text quality classifier.

Trains one Zstandard dictionary on good texts and another on bad texts. Text that resembles the good
examples compresses better with the good dictionary. Both compressed sizes are normalised by text
length and converted to a probability with Platt scaling. The sizes can be weighted differently,
which catches repetitive text that compresses unusually well with both dictionaries.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.texts import iter_utf8_bytes
from accessmart.llm.training import Calibration, LabelledSample, collect_labelled_sample

DICTIONARY_BYTES = 110 * 1024
LEVEL = 3

# Compress in blocks; otherwise long texts mostly match against themselves, not the dictionary.
BLOCK_BYTES = 2048

# Smoothing term added to every length so a one-byte difference cannot dominate on very short texts.
DAMPING_BYTES = 64

# Below this dictionary size there is too little data to train on, so the raw sample text is used.
_MIN_TRAINED_BYTES = 4096


@dataclass(frozen=True)
class QualityModel:
    """Per-label dictionaries and the calibration that maps compressed sizes to a probability."""

    bad: bytes
    good: bytes
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality.

        Null is scored as an empty string, which has the same size with both dictionaries.
        """

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = _compression_features(
                iter_utf8_bytes(texts), self.bad, self.good
            )
            return pa.array(self.calibration.probability(features))

        return quality_score(text.cast("string"))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_docs: int = 4000,
    max_bytes: int = 8_000_000,
) -> QualityModel:
    """Train a quality model on `docs` (`doc_id`, `text`) with `labels` of 1 (good) or 0 (bad).

    Samples up to `max_docs` untruncated texts per label, totalling at most `max_bytes` per label.
    If only one label is present, all scores skew towards it. With no examples, all scores are 0.5.
    """
    return fit_dictionaries(
        collect_labelled_sample(docs, labels, label, max_docs, max_bytes)
    )


def fit_dictionaries(sample: LabelledSample) -> QualityModel:
    """Train the dictionaries on half of each label's texts and calibrate on the held-out half.

    Training texts compress too well with their own dictionary to be representative of unseen data.
    """
    texts = [text.encode() for text in sample.texts]
    by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    lines = [
        b"\n".join(texts[index] for index in group[::2]).split(b"\n")
        for group in by_label
    ]
    # Drop boilerplate (lines found under both labels) so it cannot bias either dictionary.
    boilerplate = set(lines[0]) & set(lines[1])
    corpora = [
        b"\n".join(line for line in group if line not in boilerplate) for group in lines
    ]
    # Use the same size for both dictionaries so their results are comparable.
    dict_size = min(DICTIONARY_BYTES, *(len(corpus) // 4 for corpus in corpora))
    bad_dict, good_dict = (_train_dictionary(corpus, dict_size) for corpus in corpora)
    holdout = np.concatenate([group[1::2] for group in by_label])
    features = _compression_features(
        (texts[index] for index in holdout), bad_dict, good_dict
    )
    calibration = Calibration.fit(
        features, sample.labels[holdout], sample.weights[holdout]
    )
    return QualityModel(bad_dict, good_dict, calibration)


def _split_blocks(text: bytes, block_size: int) -> Sequence[bytes]:
    return [
        text[start : start + block_size] for start in range(0, len(text), block_size)
    ]


def _train_dictionary(corpus: bytes, dict_size: int) -> bytes:
    if dict_size < _MIN_TRAINED_BYTES:
        return corpus[: 4 * dict_size]
    samples = _split_blocks(corpus, BLOCK_BYTES // 2)
    return zstandard.train_dictionary(
        dict_size, samples, k=200, d=6, level=LEVEL
    ).as_bytes()


def _compression_features(
    texts: Iterable[bytes], bad_dict: bytes, good_dict: bytes
) -> np.ndarray:
    """Compute two length-normalised features per text.

    These are the bytes saved by `good_dict` over `bad_dict`, and the size with `good_dict`.
    """
    compressors = [
        zstandard.ZstdCompressor(
            LEVEL, dictionary, write_content_size=False, write_dict_id=False
        )
        for dictionary in map(zstandard.ZstdCompressionDict, (bad_dict, good_dict))
    ]
    features = []
    for text in texts:
        blocks = _split_blocks(text, BLOCK_BYTES)
        bad_size, good_size = (
            sum(map(len, map(zstd.compress, blocks))) for zstd in compressors
        )
        length = len(text) + DAMPING_BYTES
        features.append(
            ((bad_size - good_size) / length, (good_size + DAMPING_BYTES) / length)
        )
    return np.array(features).reshape(-1, 2)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and the quality `score` for every row, including duplicates.

    Null is scored as an empty string, and long texts are not truncated. Other columns are ignored.
    Empty input produces empty output.
    """
    return docs.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)
