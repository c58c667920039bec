import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import minhash
from starmill.llm.linking import label_components_by_min_node
from starmill.llm.minhash import (
    MinHasher,
    drop_near_duplicates,
    estimate_jaccard,
    mark_near_duplicates,
)
from tests.llm.support import (
    CLASHING_NAMES,
    connected_components,
    documents,
    sorted_tuples,
    with_clashing_columns,
    words,
)


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force(texts: list[str | None], threshold: str) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    return sorted_tuples(
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in connected_components(range(len(shingle_sets)), edges).items()
    )


def apply_random_edits(
    rng: random.Random, base_words: list[str], num_edits: int
) -> str:
    edited = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited[index] = words(rng, 1)[0]
    return " ".join(edited)


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_components_match_brute_force(spark, threshold):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \t",
        "a b",
        "A\x0bB",
        "a b c",
        "É x",
        "é x",
        "a\xa0b",
        "x " * 50,
        "x x x x x",
        "y" * 200,
    ]
    for length in (30, 80, 200, 30_000):
        base_words = words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, i % 4)
            for i in range(25 if length < 1000 else 2)
        ]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    for length in (
        89,
        88,
        84,
        83,
    ):  # Jaccard similarity exactly at and just below each threshold.
        base_words = words(rng, 104)
        texts += [" ".join(base_words), " ".join(base_words[:length])]
    rng.shuffle(texts)
    marked_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), float(threshold)
    )
    assert sorted_tuples(marked_df) == brute_force(texts, threshold)


def test_groups_exceeding_block_size_lose_no_edges(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(minhash, "SIGNATURES_PER_BLOCK", 8)
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 8)
    rng = random.Random(3)
    base_words = words(rng, 150)
    texts = [
        apply_random_edits(rng, base_words, rng.choice((1, 1, 2, 3)))
        for _ in range(150)
    ]
    texts += [f"{text} more" for text in texts[:40]]
    expected = brute_force(texts, "0.85")
    assert 20 < len({row[2] for row in expected}) < 120
    assert (
        sorted_tuples(mark_near_duplicates(documents(spark, enumerate(texts)), 0.85))
        == expected
    )


@pytest.mark.parametrize("shared", [0, 500, 900, 1000])
def test_jaccard_estimate_corrects_for_hash_collisions(shared):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000)).encode()
        for start in (0, 1000 - shared)
    ]
    (sketches,) = MinHasher(0.8, shingle_words=1).sketch(
        [pa.record_batch({"doc_id": [1, 2], "text": texts})]
    )
    a, b = (
        np.frombuffer(signature, np.uint64).reshape(2, -1)
        for signature in sketches["signature"].to_pylist()
    )
    assert estimate_jaccard(a, b) == pytest.approx(shared / (2000 - shared), abs=0.1)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "A b"), (2, "c"), (3, "c")]
    docs = with_clashing_columns(documents(spark, rows))
    expected = (
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False)] * 2
        + [(3, 1, 1, False), (None, 1, None, True)]
    )
    assert sorted_tuples(mark_near_duplicates(docs)) == expected
    assert sorted_tuples(drop_near_duplicates(docs)) == [
        (doc_id, "a b", *CLASHING_NAMES) for doc_id in (1, 1, None)
    ]


def test_handles_empty_input_and_null_text(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0
    assert sorted_tuples(mark_near_duplicates(documents(spark, [(1, None)]))) == [
        (1, 0, 1, True)
    ]


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_are_independent_of_task_size(
    spark, tmp_path, links_per_task
):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    components_df = label_components_by_min_node(
        spark.createDataFrame(edges, "a long, b long"), str(tmp_path), links_per_task
    )
    assert dict(components_df.collect()) == connected_components(
        {node for edge in edges for node in edge}, edges
    )
