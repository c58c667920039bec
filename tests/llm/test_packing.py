import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.bm25 import (
    TERM_HASH_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
)
from starmill.llm.packing import pack_documents
from starmill.llm.vocabulary import Encoder, get_tokenizer_path
from starmill.llm.words import Words
from tests.llm.support import documents, sorted_tuples, with_clashing_columns, words


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_pieces(pieces, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


@pytest.mark.parametrize("window", [7, 1024])
def test_packing_is_lossless_and_fills_context_windows(
    spark, path, library_ids, window
):
    rng = random.Random(7)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "naïve 日本語 🙂\n\n",
        " ".join(words(rng, 60_000)),
        *["the same text"] * 200,
    ]
    texts += [" ".join(words(rng, rng.randrange(300))) for _ in range(200)]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), path, window, shard_bytes=40_000
    ).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        group, expected = pieces_by_doc[doc_id], [*library_ids(text), 0]
        assert (
            np.frombuffer(b"".join(piece["ids"] for piece in group), "<u4").tolist()
            == expected
        )
        assert [0, *accumulate(piece["length"] for piece in group)] == [
            *(p["start"] for p in group),
            group[0]["doc_tokens"],
        ]
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for sequence_id, group in sequences.items():
        *offsets, num_tokens = 0, *accumulate(piece["length"] for piece in group)
        assert offsets == [piece["offset"] for piece in group]
        assert (
            num_tokens == window
            if sequence_id + 1 in sequences
            else num_tokens <= window
        )
    assert (
        len({pieces_by_doc[doc_id][0]["sequence_id"] >> 32 for doc_id in range(5, 205)})
        > 1
    )


def test_packs_by_topic_regardless_of_input_partitioning(spark, path):
    rng = random.Random(8)
    texts = [
        " ".join(f"topic{i % 6}{word}" for word in words(rng, 12, 30))
        for i in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    pieces = pack_documents(docs, path, window=256).collect()
    topics_per_window = [
        {piece["doc_id"] % 6 for piece in group}
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert (
        len(topics_per_window) > 50
        and sum(len(topics) > 1 for topics in topics_per_window) <= 6
    )
    assert sorted_tuples(
        pack_documents(docs.repartition(7), path, window=256)
    ) == sorted_tuples(pieces)


def test_colocates_related_docs_when_all_share_the_min_hash_word(spark, path):
    vocabulary = [f"w{i}" for i in range(1200)]
    min_hash_word = vocabulary.pop(
        Words.split([" ".join(vocabulary).encode()]).hashes().argmin()
    )
    texts = [
        " ".join([min_hash_word, *vocabulary[i % 20 : 800 : 20], vocabulary[~i]])
        for i in range(200)
    ]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), path, shard_bytes=16_000
    ).collect()
    topic_shard_pairs = {
        (piece["doc_id"] % 20, piece["sequence_id"] >> 32) for piece in pieces
    }
    assert (
        len({shard for _, shard in topic_shard_pairs}) > 5
        and len(topic_shard_pairs) < 2 * 20
    )


def test_neighbours_are_ranked_by_bm25():
    rng = random.Random(9)
    tokenized_docs = [words(rng, rng.randint(5, 60), 120) for _ in range(60)]
    texts = [" ".join(tokens).encode() for tokens in tokenized_docs]
    total_tokens = sum(map(len, tokenized_docs))

    def bm25_score(doc_tokens: list[str]) -> float:
        doc_freqs = np.array(
            [
                sum(term in tokens for tokens in tokenized_docs)
                for term in sorted(set(tokenized_docs[0]))
            ]
        )
        term_freqs = np.array(
            [doc_tokens.count(term) for term in sorted(set(tokenized_docs[0]))]
        )
        idf = np.maximum(np.log((60 - doc_freqs + 0.5) / (doc_freqs + 0.5)), 0)
        return (
            idf
            * term_freqs
            * 2.2
            / (term_freqs + 1.2 * (0.25 + 0.75 * len(doc_tokens) * 60 / total_tokens))
        ).sum()

    bucket_doc_freqs = np.bincount(
        Postings.of(texts).terms % TERM_HASH_BUCKETS, minlength=TERM_HASH_BUCKETS
    )
    index = InvertedIndex(texts, CorpusStatistics(60, total_tokens, bucket_doc_freqs))
    for candidate_ids in (np.arange(1, 60), np.arange(40, 60)):
        scores = [
            bm25_score(tokenized_docs[doc_id])
            for doc_id in index.neighbours(0, candidate_ids)
        ]
        assert scores == pytest.approx(
            sorted(
                (bm25_score(tokenized_docs[doc_id]) for doc_id in candidate_ids),
                reverse=True,
            )
        )


@hypothesis_settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.text() | st.text("  \n\t\x1c\x85\xa0'stdeS1.é"), min_size=1))
@example(["a" + " " * 1_100_000 + "b c"])
def test_fast_encoder_matches_reference_tokenizer(encoder, library_ids, texts):
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == list(map(library_ids, texts))


def test_fast_encoder_matches_reference_across_code_points(encoder, library_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 4096):
        text = "".join(
            f"{character}'s {character}"
            for character in characters[start : start + 4096]
        )
        assert encoder.encode([text.encode()])[0].tolist() == library_ids(text)


def test_encoder_falls_back_to_library_for_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Mixed  Case, and spaces"
    [ids] = Encoder(path).encode([text.encode()])
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark, path):
    docs = with_clashing_columns(documents(spark, [(1, "a"), (1, "a"), (None, None)]))
    pieces_df = pack_documents(docs, path).select("doc_id", "length", "offset")
    assert sorted_tuples(pieces_df) == [(1, 2, 0), (1, 2, 2), (None, 1, 4)]
    assert pack_documents(documents(spark, []), path).count() == 0
