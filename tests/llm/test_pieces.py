import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from starmill.llm.piece_model import PieceModel
from starmill.llm.pieces import decode_pieces, encode_pieces
from starmill.llm.vocabulary import get_tokenizer_path
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    sorted_tuples,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(get_tokenizer_path("piece_bpe_32k.model"))


def encode_and_decode(
    spark, model: PieceModel, texts: list[str | None]
) -> tuple[list, list]:
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)), model, frequent_words=50
    )
    rows = decode_pieces(encoded_df, model).orderBy("doc_id").collect()
    assert [row["round_trip"] for row in rows] == [
        row["text"] == (texts[row["doc_id"]] or "") for row in rows
    ]
    return [row["ids"] for row in rows], [row["text"] for row in rows]


def test_bpe_model_matches_sentencepiece_and_round_trips(spark, model):
    rng = random.Random(10)
    pieces = [piece for piece, _, _ in model.pieces]
    texts = [
        None,
        "",
        " a",
        "a ",
        "<s> <0x41>",
        "\x00\r\n\t🜁 日本語 ﬁ",
        "=" * 5000,
        "a" * 99,
        "so long " * 50_000,
    ]
    texts += [f"{' ' * length}x" for length in range(50)]
    texts += [
        "".join(rng.choices(pieces[: rng.choice((500, 5000, None))], k=40))
        for _ in range(1500)
    ]
    texts += ["".join(rng.choices("aelnst -=", k=80)) for _ in range(300)]
    ids, decoded = encode_and_decode(spark, model, texts)
    assert ids == SentencePieceProcessor(model_proto=model.content).encode(
        [text or "" for text in texts]
    )
    assert decoded == [text or "" for text in texts]


def test_unigram_best_path_matches_sentencepiece(spark, tmp_path):
    def serialize_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, kind: int = 1) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    # Synthetic model, serialized to protobuf by hand. It has no byte fallback and collapses repeated spaces.
    rng = random.Random(11)
    subwords = {
        rng.choice(("", "▁")) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    scored_pieces = [
        serialize_piece(text, -rng.randrange(1, 4096) / 256)
        for text in sorted(subwords | set("▁abc"))
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join([serialize_piece("<unk>", 0, kind=2), *scored_pieces]))
    texts = [
        "",
        " ",
        "é",
        *("".join(rng.choices("aaabbcc é", k=60)) for _ in range(200)),
    ]
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    ids, decoded = encode_and_decode(spark, PieceModel.load(str(path)), texts)
    assert ids == reference_tokenizer.encode(texts)
    assert decoded == [reference_tokenizer.decode(token_ids) for token_ids in ids]


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    id_lists = [None, [], [1, 264, 2], [None], [99_999], [model.first_byte_id + 0xFF]]
    decoded_df = decode_pieces(
        spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>"), model
    )
    assert [row["text"] for row in decoded_df.orderBy("n").collect()] == [
        None,
        "",
        "a",
        "⁇ ",
        "⁇ ",
        "�",
    ]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(1, "a"), (1, "a"), (1, "the"), (None, "a")])
    )
    expected = [(1, *CLASHING_NAMES, [264])] * 2 + [
        (1, *CLASHING_NAMES, [272]),
        (None, *CLASHING_NAMES, [264]),
    ]
    assert (
        sorted_tuples(encode_pieces(docs, model, frequent_words=0).drop("round_trip"))
        == expected
    )
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0
