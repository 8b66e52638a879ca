"""Tokenizers that map each token to its bytes, so tokens can be aligned with the source text."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from nodeprop.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    to_python_list,
    get_string_buffers,
)
from nodeprop.llm.pretokens import ChunkCache
from nodeprop.llm.token_files import ChunkEncoder

_PIECE_SPACE = "▁"


class BaseTokenizer(Protocol):
    """A tokenizer that is serialized as its vocabulary file and loaded lazily on first use."""

    @property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, each a leading space plus at least one character, to token ids.

        Special token strings are treated as plain text.
        """


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer loaded from a `tokenizers` library JSON file."""

    definition: bytes

    @cached_property
    def _plain(self) -> dict:
        parsed = json.loads(self.definition)
        non_special_tokens = [
            token for token in parsed.get("added_tokens", []) if not token["special"]
        ]
        return parsed | {"added_tokens": non_special_tokens}

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        # Printable non-space bytes map to themselves; the rest map to code points from 256, in order.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        entries = self._plain["model"]["vocab"].items()
        bytes_by_id = {
            token_id: entry.translate(byte_decoder).encode("latin-1")
            for entry, token_id in entries
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode()
            for token in self._plain["added_tokens"]
        }
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        return ChunkEncoder(json.dumps(self._plain))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder.encode(texts)


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A tokenizer for SentencePiece models that automatically prepend a space to every text."""

    model: bytes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_PIECE_SPACE, " ").encode()

        return pa.array(
            map(id_to_bytes, range(self._processor.get_piece_size())), pa.binary()
        )

    @cached_property
    def _memory(self) -> ChunkCache | None:
        """The per-word encoding cache, or None if any piece spans a word and a following space."""
        if any(map(re.compile(b"[^ ] ").search, to_python_list(self.token_bytes))):
            return None
        return ChunkCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memory is None:
            return self._ask_library(texts.cast(pa.binary()))
        return self._memory.encode(*_split_after_words(texts), self._ask_library)

    def _ask_library(self, texts: pa.BinaryArray) -> pa.ListArray:
        unprefixed_texts = to_python_list(pc.binary_replace_slice(texts, 0, 1, ""))
        ids = (
            self._processor.encode(unprefixed_texts, num_threads=1)
            if unprefixed_texts
            else []
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return list_array(offsets, np.fromiter(chain.from_iterable(ids), np.int32))


def _split_after_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into chunks, each a leading space plus at least one character.

    Returns the dictionary-encoded chunks and the index of each text's first chunk.
    """
    data, offsets = get_string_buffers(texts)
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_chunk_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_chunk_start[offsets[1:] - 1] = False
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return binary_array(chunk_offsets, data).dictionary_encode(), np.searchsorted(
        chunk_offsets, offsets
    )
