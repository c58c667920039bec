"""Substring deduplication using seed-and-extend matching on winnowed anchors (Schleimer et al., 2003).

Each window of ``min_words`` words selects an anchor: the shorter word n-gram with the smallest hash in the window.
Identical windows select the same anchor, so every duplicate span of that length contains a seed: an anchor that occurs
more than once.

Each seed is joined only to the first occurrence of its anchor, avoiding an all-pairs join, and the match is extended
word by word in both directions. Windows that extend past the match may still duplicate each other, so they go through
another pass with the mismatching word added to the seed. Seeds grow with every pass, so few passes are needed and no
duplicate is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    lengths_to_offsets,
    sum_range_coverage,
    concat_ranges,
    find_run_offsets,
)
from starmill.llm.tables import doc_id, sparse_lookup_join, store, text_bytes
from starmill.llm.words import Words, iter_chunks, hash_ngrams, slice_spans
from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder

# ``version`` is a hash of the text, which distinguishes rows that share an id.
TEXT_KEY = ["doc_id", "version"]
REPEAT_ARRAY_TYPE = (
    "array<struct<start: int, end: int, source_id: long, source_start: int>>"
)


def remove_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs earlier, ordered by ``doc_id`` and then position.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: ``doc_id``,
    the remaining ``text``, ``n_words``, ``n_removed`` and ``repeats``, the maximal duplicate spans. Each span has
    ``start`` and exclusive ``end`` word offsets, plus the ``source_id`` and ``source_start`` of the earlier occurrence.
    Words are removed together with their trailing whitespace. Other input columns are ignored.

    Null text is returned as an empty string. Rows with the same id and text are not matched against each other,
    different texts with the same id are ordered by hash, and rows with a null id are excluded from matching.
    """
    winnower = Winnower(min_words)
    texts = docs.select(doc_id(), F.hash(text_bytes()).alias("version"), text_bytes())
    with working_folder(docs.sparkSession, "repeats") as work_dir:
        seeds = _seeds(texts.filter("doc_id IS NOT NULL"), winnower, work_dir)
        repeats = store(
            _merge_adjacent_matches(union_all(_find_matches(seeds, winnower, work_dir)))
        ).rows
    schema = f"doc_id long, text binary, n_words long, n_removed long, repeats {REPEAT_ARRAY_TYPE}"
    joined = sparse_lookup_join(texts, repeats, TEXT_KEY, "left").withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    return joined.mapInArrow(_remove_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


@dataclass(frozen=True)
class Winnower:
    """Selects anchor n-grams by winnowing. Runs on executors."""

    window: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A repeat needs at least one word")

    @property
    def anchor_words(self) -> int:
        """Anchor length in words: long enough to make chance matches rare, short enough for many windows to share."""
        return min((self.window + 1) // 2, 12)

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's anchor hashes in position order."""
        for chunk, texts in iter_chunks(batches):
            words = Words.split(texts)
            hashes, positions, _, _ = self._pick(words)
            anchors = pa.ListArray.from_arrays(
                np.searchsorted(positions, words.bounds), hashes
            )
            yield chunk.select(TEXT_KEY).append_column("anchors", anchors)

    def flanked(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per anchor index in ``numbers``, with the left and right context covered by its windows."""
        for chunk, texts in iter_chunks(batches):
            words = Words.split([b" ".join(text.split()) for text in texts])
            anchors = self._pick(words)
            text_idx = np.repeat(
                np.arange(len(texts)), chunk["numbers"].value_lengths()
            )
            anchor_idx = (
                np.searchsorted(anchors[1], words.bounds)[text_idx]
                + chunk["numbers"].flatten().to_numpy()
            )
            hashes, pos, first, last = (values[anchor_idx] for values in anchors)
            before = slice_spans(words.data, words.starts[first], words.starts[pos] - 1)
            after = slice_spans(
                words.data,
                words.ends[pos + self.anchor_words - 1] + 1,
                words.ends[last + self.window - 1],
            )
            positions = {"at": pos, "first": first, "last": last}
            yield pa.record_batch(
                {name: chunk[name].take(text_idx) for name in TEXT_KEY}
                | {
                    name: (word_idx - words.bounds[text_idx]).astype(np.int32)
                    for name, word_idx in positions.items()
                }
                | {
                    "seed": hashes,
                    "before": pa.array(before, pa.binary()),
                    "after": pa.array(after, pa.binary()),
                }
            )

    def _pick(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash and position, and the starts of the first and last windows that select it."""
        ngram_hashes = hash_ngrams(words.hashes(), self.anchor_words)
        # Pack the position into the low 32 bits so the minimum identifies its anchor and ties go to the leftmost.
        minima = (ngram_hashes << 32) | np.arange(len(ngram_hashes), dtype=np.uint64)
        width = 1
        ngrams_per_window = self.window - self.anchor_words + 1
        while step := min(width, ngrams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        window_anchors = minima[windows].astype(np.uint32)
        runs = find_run_offsets(window_anchors)
        positions = window_anchors[runs[:-1]].astype(np.int64)
        return (
            ngram_hashes[positions].view(np.int64),
            positions,
            windows[runs[:-1]],
            windows[runs[1:] - 1],
        )


def _seeds(texts: DataFrame, winnower: Winnower, work_dir: str) -> DataFrame:
    """Return every occurrence of a duplicated anchor, with its ``before`` and ``after`` context."""
    with working_folder(texts.sparkSession, "anchors") as tmp_dir:
        winnowed = store(
            texts.mapInArrow(
                winnower.anchors, "doc_id long, version int, anchors array<long>"
            ),
            tmp_dir,
        ).rows
        anchors = winnowed.select(
            *TEXT_KEY, F.posexplode("anchors").alias("number", "seed")
        )
        duplicate_hashes = store(
            anchors.groupBy("seed").count().filter("count > 1").select("seed"), tmp_dir
        ).rows
        by_text = lookup_join(anchors, duplicate_hashes, "seed", "semi").groupBy(
            TEXT_KEY
        )
        anchor_indices = store(
            by_text.agg(F.collect_set("number").alias("numbers")), work_dir
        ).rows
    schema = "doc_id long, version int, at int, first int, last int, seed long, before binary, after binary"
    seeds = sparse_lookup_join(texts, anchor_indices, TEXT_KEY, "inner").mapInArrow(
        winnower.flanked, schema
    )
    return store(
        seeds.withColumns(
            {side: F.col(side).cast("string") for side in ("before", "after")}
        ),
        work_dir,
    ).rows


def _find_matches(
    seeds: DataFrame, winnower: Winnower, work_dir: str
) -> Iterator[DataFrame]:
    """Yield the matches from each extension pass that span at least one full window."""
    while True:
        extended = store(
            _extend_seeds(seeds, winnower), work_dir, counting="size(unmatched) > 0"
        )
        yield extended.rows.filter(f"end - start >= {winnower.window}").drop(
            "unmatched"
        )
        if not extended.count:
            return
        seeds = extended.rows.select(*TEXT_KEY, F.inline("unmatched"))


def _extend_seeds(seeds: DataFrame, winnower: Winnower) -> DataFrame:
    """Extend each seed against its first occurrence, and build longer seeds for windows the match does not cover."""
    earliest = F.min(F.struct(*TEXT_KEY, "at", "before", "after")).alias("source")
    sources = (
        seeds.groupBy("seed")
        .agg(earliest, F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    joined = lookup_join(seeds, sources, "seed", "inner").filter(
        "doc_id != source.doc_id OR version != source.version OR at != source.at"
    )
    context_len = winnower.window - winnower.anchor_words
    left_words_sql = "reverse(split({}, ' '))"
    right_words_sql = "split({}, ' ')"

    def match_len_sql(side: str, template: str) -> str:
        eq = f"zip_with({template.format(side)}, {template.format(f'source.{side}')}, (own, other) -> own <=> other)"
        return f"if({side} = source.{side}, {context_len}, int(array_position(array_append({eq}, false), false)) - 1)"

    def next_seed_sql(extension: str, first: str, last: str) -> str:
        seed = f"struct(xxhash64(seed, {extension}) AS seed, at, {first} AS first, {last} AS last, before, after)"
        return f"if({first} <= {last}, array({seed}), array())"

    extended = joined.selectExpr(
        "*",
        f"{match_len_sql('before', left_words_sql)} AS back",
        f"{match_len_sql('after', right_words_sql)} AS ahead",
    ).selectExpr(
        "*",
        "greatest(first, at - back) AS start",
        f"least(last, at + ahead - {context_len}) AS last_start",
    )
    left_seed = next_seed_sql(
        f"-1 - back, get({left_words_sql.format('before')}, back)",
        "first",
        "least(last, start - 1)",
    )
    right_seed = next_seed_sql(
        f"ahead, get({right_words_sql.format('after')}, ahead)",
        "greatest(start, last_start + 1)",
        "last",
    )
    return extended.selectExpr(
        *TEXT_KEY,
        "start",
        f"last_start + {winnower.window} AS end",
        "source.doc_id AS source_id",
        "source.at - at AS shift",
        f"concat({left_seed}, {right_seed}) AS unmatched",
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches with the same source and shift, and collect them per text."""
    alignment_keys = [*TEXT_KEY, "source_id", "shift"]
    window_spec = Window.partitionBy(alignment_keys).orderBy("start")
    repeat = F.struct(
        "start",
        "end",
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start"),
    )
    return (
        matches.distinct()
        .repartition(*TEXT_KEY)
        .withColumn("after_gap", F.col("start") > F.lag("end").over(window_spec))
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*alignment_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(repeat)).alias("repeats"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_chunks(batches):
        words, repeats = Words.split(texts), chunk["repeats"].flatten()
        offsets = np.repeat(words.bounds[:-1], chunk["repeats"].value_lengths())
        starts, ends = (
            offsets + repeats.field(name).to_numpy() for name in ("start", "end")
        )
        is_removed = sum_range_coverage(len(words.starts), starts, ends) > 0
        removed_counts = np.diff(lengths_to_offsets(is_removed)[words.bounds])
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        for i in np.flatnonzero(removed_counts):
            word_slice = slice(*words.bounds[i : i + 2])
            transitions = (
                words.starts[word_slice][np.diff(is_removed[word_slice], prepend=False)]
                - text_offsets[i]
            )
            boundaries = [0, *transitions.tolist(), len(texts[i])]
            texts[i] = b"".join(
                texts[i][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.binary()),
                "n_words": words.counts,
                "n_removed": removed_counts,
                "repeats": chunk["repeats"],
            }
        )
