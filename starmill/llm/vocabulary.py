"""Tokenizer file lookup, and text encoding on executors using a ``tokenizers`` JSON file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from starmill.llm.arrays import lengths_to_offsets, concat_ranges
from starmill.llm.words import split_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a run of about a million characters of the same class.
MAX_TIKTOKEN_LENGTH = 2**18

# The regex never groups a space with a preceding visible character, so it is safe to split between them.
_MERGEABLE_BYTE_PAIRS = np.ones((256, 256), bool)
_MERGEABLE_BYTE_PAIRS[ord("!") : ord("~") + 1, ord(" ")] = False


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise LookupError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Encodes text as token ids. No special tokens are added, and any in the input are treated as ordinary text.

    The tokenizer file is read once, on the driver. Plain byte-level BPE uses tiktoken and encodes only distinct words,
    which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self._fast = _as_tiktoken(json.loads(self._definition))
        self._general = None
        if self._fast:
            self._token_bytes = np.zeros(self._fast.n_vocab, np.int64)
            for token in self._fast.token_byte_values():
                self._token_bytes[self._fast.encode_single_token(token)] = len(token)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids as a uint32 array. Invalid UTF-8 is replaced with U+FFFD."""
        texts = [text.decode(errors="replace") for text in texts]
        if not self._fast:
            return [self._encode_one(text) for text in texts]
        words, bounds = split_texts(
            [text.encode() for text in texts], _MERGEABLE_BYTE_PAIRS
        )
        words = words.dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        idx = words.indices.to_numpy()
        return np.split(
            ids[concat_ranges(starts[idx], counts[idx])],
            lengths_to_offsets(counts[idx])[bounds[1:-1]],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each word's start offset and token count.

        Words with a split boundary at both ends can be concatenated in any order, so they are encoded in one call.
        """
        batchable = pc.match_substring_regex(words, r"(?s)\A .*[!-~]\z").to_numpy(
            zero_copy_only=False
        )
        sizes = pc.binary_length(words).to_numpy()
        batchable = batchable & (sizes <= MAX_TIKTOKEN_LENGTH)
        batch_text = b"".join(
            words.filter(batchable).to_numpy(zero_copy_only=False)
        ).decode()
        batch_ids = self._fast.encode_to_numpy(batch_text, disallowed_special=())
        unbatched_ids = [
            self._encode_one(word.decode())
            for word in words.filter(~batchable).to_pylist()
        ]
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batch_ids]),
            lengths_to_offsets(sizes[batchable]),
        )
        counts = np.append(np.diff(ends), [len(ids) for ids in unbatched_ids]).astype(
            np.int64
        )
        positions = (
            np.where(
                batchable, np.cumsum(batchable), batchable.sum() + np.cumsum(~batchable)
            )
            - 1
        )
        return (
            np.concatenate([batch_ids, *unbatched_ids]),
            lengths_to_offsets(counts)[positions],
            counts[positions],
        )

    def _encode_one(self, text: str) -> np.ndarray:
        if self._fast and len(text) <= MAX_TIKTOKEN_LENGTH:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.encode_special_tokens = True
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to tiktoken. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
