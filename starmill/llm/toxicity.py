"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model over a text's words, word stems and length, plus the predicted probabilities of the
preceding categories. Training uses out-of-fold predictions for those probabilities, so later models weight them by how
reliable they are on unseen text.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import find_run_offsets
from starmill.llm.examples import sample_labelled_documents
from starmill.llm.logistic import Features, fit_logistic, predict
from starmill.llm.tables import store, text_bytes
from starmill.llm.words import NORMALIZATION_TABLE, Words, iter_chunks, hash_spans
from starmill.storage.scratch import working_folder

# Keywords for deriving abuse subcategories when the labels only say whether a text is toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "pathetic",
        "repulsive",
        "useless",
        "vile",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "garbage",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
    ),
}

TERM_BITS = 40
STEM_BYTES = (4, 5, 6, 7)

# Feature selection thresholds: a term must exceed this odds ratio for some category and pass a G-test at p = 0.01.
# In a large sample, common words would pass the significance test alone.
MIN_ODDS_RATIO = 3
MIN_CHI_SQUARED = 6.63


@dataclass(frozen=True)
class ToxicityChain:
    """Per-category weights for the sorted ``terms``, the text length, the preceding categories and the intercept."""

    terms: np.ndarray
    weights: dict[str, np.ndarray]

    def probabilities(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return one array per category with the predicted probability for each text."""
        features = _extract_features(texts, self.terms)
        predictions = []
        for weights in self.weights.values():
            predictions.append(predict(features, weights))
            features = features.with_column(predictions[-1])
        return predictions


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    folds: int = 4,
    max_examples: int = 40_000,
    max_bytes: int = 2**30,
) -> ToxicityChain:
    """Fit a classifier chain on the 0/1 ``categories`` columns of ``labels``, in order. Null means unlabelled.

    Each ``seed_words`` entry appends a derived category with no label column: an example is positive if it is positive
    for the first category and contains one of the words. The training sample is capped at ``max_examples`` texts and
    ``max_bytes``, and the models use all of its informative terms. A category with no labels always predicts 0.5.
    """
    seed_words = seed_words or {}
    names = [*categories, *seed_words]
    sample = sample_labelled_documents(
        docs, labels, categories, max_examples, max_bytes
    )
    weak_labels = (
        F.col("labels")[0] * _contains_any_word(words).cast("int")
        for words in seed_words.values()
    )
    sample = sample.withColumn("labels", F.concat("labels", F.array(*weak_labels)))
    with working_folder(docs.sparkSession, "toxicity") as work_dir:
        sample = store(sample, work_dir).rows
        label_table = sample.select("key", "labels").toArrow().sort_by("key")
        targets = np.array(label_table["labels"].to_pylist(), float).reshape(
            -1, len(names)
        )
        terms = _select_informative_terms(sample, targets)
        features = _collect_sample_features(
            sample, terms, label_table["key"].to_numpy()
        )
    return ToxicityChain(
        terms,
        dict(zip(names, _fit_chain(features, len(terms), targets, folds), strict=True)),
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, column: str = "toxicity"
) -> DataFrame:
    """Add or replace a struct column with the document-level probability of each category.

    Null text is scored as empty. Each row is scored independently from its text alone, without a shuffle.
    """

    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            chain.probabilities(chunk)
            for _, chunk in iter_chunks([pa.record_batch({"text": texts})])
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack(chunk_scores)), list(chain.weights)
        )

    schema = ", ".join(f"`{name}` double" for name in chain.weights)
    return docs.withColumn(column, F.arrow_udf(score, schema)(text_bytes()))


def _fit_chain(
    features: Features, n_terms: int, targets: np.ndarray, folds: int
) -> Iterator[np.ndarray]:
    fold_ids = np.arange(len(targets)) % folds
    for target in targets.T:
        labelled = ~np.isnan(target)
        labels = np.nan_to_num(target)
        out_of_fold = np.zeros(len(target))
        yield _fit_classifier(features, n_terms, labels, labelled)
        for fold in range(folds):
            holdout = fold_ids == fold
            out_of_fold[holdout] = predict(
                features,
                _fit_classifier(features, n_terms, labels, labelled & ~holdout),
            )[holdout]
        features = features.with_column(out_of_fold)


def _fit_classifier(
    features: Features, n_terms: int, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with terms scaled by their log-odds ratio (Wang and Manning, 2012).

    The scaling reduces the ridge penalty on informative terms.
    """
    presence = replace(features, values=np.ones(len(features.values)))
    pos_rate = _smoothed_positive_rate(labels[train_mask])
    pos_counts, neg_counts = (
        presence.transposed_times(train_mask * in_class)
        for in_class in (labels, 1 - labels)
    )
    scales = np.ones(features.shape[1] + 1)
    scales[:n_terms] = (
        np.log((pos_counts / pos_rate + 1) / (neg_counts / (1 - pos_rate) + 1))[
            :n_terms
        ]
        / 2
    )
    scaled = replace(features, values=features.values * scales[features.columns])
    return scales * fit_logistic(scaled, labels, train_mask, ridge=1)


def _smoothed_positive_rate(labels: np.ndarray) -> float:
    """Return the positive rate among non-missing labels, smoothed to avoid 0 and 1."""
    return float((np.nansum(labels) + 0.5) / (np.isfinite(labels).sum() + 1))


def _select_informative_terms(sample: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Return the sorted terms that have a significant positive association with at least one category."""

    def g_statistic(category_idx: int) -> Column:
        pos_rate = _smoothed_positive_rate(targets[:, category_idx])
        positives = F.sum(F.col("labels")[category_idx])
        total = F.count(F.col("labels")[category_idx])
        cells = (
            (positives, total * pos_rate),
            (total - positives, total * (1 - pos_rate)),
        )
        statistic = sum(
            F.when(obs > 0, 2 * obs * F.log(obs / expected)).otherwise(0)
            for obs, expected in cells
        )
        return F.when(
            positives * (1 - pos_rate)
            > MIN_ODDS_RATIO * (total - positives) * pos_rate,
            statistic,
        )

    doc_terms = sample.mapInArrow(
        _distinct_terms, "labels array<int>, terms array<long>"
    )
    exploded = doc_terms.select("labels", F.explode("terms").alias("term"))
    scored = exploded.groupBy("term").agg(
        F.array_max(F.array(*map(g_statistic, range(targets.shape[1])))).alias(
            "evidence"
        )
    )
    return np.sort(
        scored.where(F.col("evidence") >= MIN_CHI_SQUARED)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _collect_sample_features(
    sample: DataFrame, terms: np.ndarray, keys: np.ndarray
) -> Features:
    """Return the sample's sparse feature matrix with rows in ``keys`` order. Only nonzero entries are collected."""

    def extract_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches):
            coo = _extract_features(texts, terms)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(coo.rows),
                    "column": coo.columns,
                    "value": coo.values,
                }
            )

    entries = sample.mapInArrow(
        extract_entries, "key long, column long, value double"
    ).toArrow()
    key, column, value = map(
        np.asarray,
        entries.sort_by([("key", "ascending"), ("column", "ascending")]).columns,
    )
    return Features(
        (len(keys), len(terms) + 1), np.searchsorted(keys, key), column, value
    )


def _contains_any_word(words: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return F.col("text").cast("string").rlike(rf"(?i)\b(?:{alternatives})\b")


def _extract_features(texts: list[bytes], terms: np.ndarray) -> Features:
    """Return log-scaled term count and length features for each text."""
    text_idx, term_hashes = _terms(texts)
    term_idx = pc.index_in(term_hashes, pa.array(terms)).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (text_idx[term_idx >= 0] << 32) | term_idx[term_idx >= 0], return_counts=True
    )
    term_features = Features(
        (len(texts), len(terms)), *np.divmod(pairs, 2**32), np.log2(1 + counts)
    )
    return term_features.with_column(np.log1p([len(text) / 2048 for text in texts]))


def _distinct_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_chunks(batches):
        text_idx, terms = _terms(texts)
        pairs = np.sort((text_idx << TERM_BITS) | terms)
        text_idx, terms = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 2**TERM_BITS)
        term_lists = pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), terms
        )
        yield pa.record_batch({"labels": chunk["labels"], "terms": term_lists})


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and term hashes for each text's distinct words and their stems.

    Different words with the same stem each add to that stem's count, but repeating a word has no effect.
    """
    words = Words.split(texts, NORMALIZATION_TABLE)
    text_idx, hashes = words.owners, words.hashes()
    unique_idx = np.flatnonzero(
        ~pd.Index(hashes + text_idx.astype(np.uint64)).duplicated()
    )
    positions = [unique_idx]
    terms = [hashes[unique_idx]]
    for stem_len in STEM_BYTES:
        positions.append(
            unique_idx[words.ends[unique_idx] - words.starts[unique_idx] > stem_len]
        )
        terms.append(
            hash_spans(
                words.data,
                words.starts[positions[-1]],
                words.starts[positions[-1]] + stem_len,
            )
        )
    return text_idx[np.concatenate(positions)], (
        np.concatenate(terms) >> (64 - TERM_BITS)
    ).view(np.int64)
