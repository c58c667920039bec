"""A SentencePiece model file: its table of pieces, and how it prepares and restores text inside tasks."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starmill.llm.arrays import lengths_to_offsets
from starmill.llm.words import split_texts

# Stands for a space in a model's pieces. Here spaces stay spaces, which saves two bytes each.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

# Appended to a model, this protocol buffer turns off add_dummy_prefix and remove_extra_whitespaces in normalizer_spec.
PRESERVE_WHITESPACE_SPEC = bytes([0x1A, 4, 0x18, 0, 0x20, 0])


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` has the text, id and score of each piece that may match, and ``surfaces`` what each id decodes to."""

    content: bytes
    pieces: list[tuple[str, int, float]]
    surfaces: pa.Array
    unknown_id: int
    first_byte_id: int | None
    is_unigram: bool
    keeps_text: bool
    adds_space: bool
    may_join: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model where the job is submitted. User-defined symbols count as ordinary pieces."""
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        ids = range(processor.vocab_size())
        special = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        surfaces = [_piece_to_bytes(processor, number) for number in ids]
        matching = [
            number
            for number in ids
            if not any(is_special(number) for is_special in special)
        ]
        may_join = np.zeros((256, 256), bool)
        may_join[:, 0x80:0xC0] = True  # Bytes that continue a character.
        for first, second in {
            pair for number in matching for pair in pairwise(surfaces[number])
        }:
            may_join[first, second] = True
        probe = f" {''.join(map(chr, range(1, 0xD800)))}  "
        return cls(
            content=content,
            pieces=[
                (surfaces[number].decode(), number, processor.get_score(number))
                for number in matching
            ],
            surfaces=pa.array(surfaces, pa.large_binary()),
            unknown_id=processor.unk_id(),
            first_byte_id=next(filter(processor.is_byte, ids), None),
            is_unigram=_is_unigram_model(processor),
            keeps_text=processor.normalize(probe)
            == f" {probe}".replace(" ", SPACE_MARK),
            adds_space=processor.normalize("a").startswith(SPACE_MARK),
            may_join=may_join,
        )

    def words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The normalised texts, cut between any two characters that no piece joins, and the bounds of each text."""
        return split_texts(
            self._normalised([text.decode(errors="replace") for text in texts]),
            self.may_join,
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids that the library gives words that are already normalised."""
        processor = SentencePieceProcessor(
            model_proto=self.content + PRESERVE_WHITESPACE_SPEC
        )
        return pa.array(
            processor.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )

    def decode(self, ids: pa.Array) -> list[str | None]:
        flat = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self.surfaces.take(
            np.where((flat >= 0) & (flat < len(self.surfaces)), flat, self.unknown_id)
        )
        _, offsets, data = surfaces.buffers()
        cuts = np.frombuffer(offsets, np.int64, len(flat) + 1)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            data[start:end].to_pybytes().decode(errors="replace")
            for start, end in pairwise(cuts.tolist())
        )
        prefix = " " * self.adds_space
        present = ids.is_valid().to_pylist()
        return [
            text.removeprefix(prefix) if valid else None
            for text, valid in zip(texts, present, strict=True)
        ]

    def _normalised(self, texts: list[str]) -> list[bytes]:
        if self.keeps_text:
            texts = [text and f" {text}" for text in texts]
        else:
            texts = SentencePieceProcessor(model_proto=self.content).normalize(texts)
        return [text.replace(SPACE_MARK, " ").encode() for text in texts]


def _piece_to_bytes(processor: SentencePieceProcessor, number: int) -> bytes:
    piece = processor.id_to_piece(number)
    if processor.is_byte(number):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(number):
        return b""
    return (
        UNKNOWN_TEXT if processor.is_unknown(number) else piece.replace(SPACE_MARK, " ")
    ).encode()


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """The library does not tell a model's kind, but only a unigram model can list the best segmentations."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
