"""Compression-based text quality scoring.

Good text compresses better with a dictionary trained on good text than with one trained on bad text. The difference of
the two compressed sizes, divided by their sum, is calibrated into a probability on out-of-fold labelled texts. Highly
repetitive text compresses well without either dictionary, so the calibration also uses the overall compression ratio.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.examples import sample_labelled_documents
from starmill.llm.logistic import Features, fit_logistic, predict
from starmill.llm.tables import text_bytes

DICTIONARY_BYTES = 2**18
COMPRESSION_LEVEL = 3
FOLDS = 3

# Texts are compressed in blocks of at most this size. Otherwise, back-references within a long text would soon outweigh
# the dictionary.
BLOCK_BYTES = 4096


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def meter(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function that computes each text's compressed size difference (%) and log compression ratio."""
        compressors = [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (self.bad, self.good)
        ]

        def extract_features(texts: Sequence[bytes]) -> np.ndarray:
            bad_sizes, good_sizes = (
                np.array([_compressed_size(text, compressor) for text in texts])
                for compressor in compressors
            )
            raw_sizes = np.array([len(text) for text in texts])
            return np.stack(
                [
                    100 * (bad_sizes - good_sizes) / (bad_sizes + good_sizes),
                    np.log(good_sizes / np.maximum(raw_sizes, good_sizes)),
                ],
                axis=1,
            )

        return extract_features


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_bytes: int = 48 * 2**20,
) -> QualityModel:
    """Fit a quality model on the documents whose ``quality`` in ``labels`` is 0 (bad) or 1 (good).

    The training sample is limited to ``max_examples`` texts and ``max_bytes`` of text. With no labels, every score is
    0.5. If the labels contain only one class, that class is predicted for every text.
    """
    sample = (
        sample_labelled_documents(docs, labels, ["quality"], max_examples, max_bytes)
        .toArrow()
        .sort_by("key")
    )
    texts = np.array(sample["text"].to_pylist(), object)
    targets = np.array(sample["labels"].to_pylist(), float).reshape(-1)
    features = np.zeros((len(texts), 2))
    folds = np.arange(len(texts)) % FOLDS
    for fold in range(FOLDS) if 0 < targets.sum() < len(targets) else ():
        held_out = folds == fold
        features[held_out] = _train_dictionaries(
            texts[~held_out], targets[~held_out]
        ).meter()(texts[held_out])
    calibration = fit_logistic(
        Features.dense(features), targets, np.ones(len(targets)), ridge=0.05
    )
    return QualityModel(_train_dictionaries(texts, targets), calibration)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the whole text is of good quality.

    Null texts are scored as empty. Each row is scored independently from its text, without a shuffle.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract_features = model.dictionaries.meter()
        for texts in batches:
            yield pa.array(
                predict(
                    Features.dense(extract_features(texts.to_pylist())),
                    model.calibration,
                )
            )

    return docs.withColumn(
        output_col, F.arrow_udf(score_batches, "double")(text_bytes())
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    num_blocks = len(text) // BLOCK_BYTES + 1
    bounds = (len(text) * block // num_blocks for block in range(num_blocks + 1))
    return sum(
        len(compressor.compress(text[start:end])) for start, end in pairwise(bounds)
    )


def _train_dictionaries(
    texts: np.ndarray, targets: np.ndarray
) -> CompressionDictionaries:
    return CompressionDictionaries(
        bad=_train_dictionary(list(texts[targets == 0])),
        good=_train_dictionary(list(texts[targets == 1])),
    )


def _train_dictionary(texts: list[bytes]) -> bytes:
    """Train a zstd dictionary, falling back to the concatenated texts if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, texts, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)
