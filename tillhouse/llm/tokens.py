"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    enumerate_groups,
    map_texts,
    sizes_to_offsets,
    to_utf8_bytes,
)
from tillhouse.llm.tables import select_text_columns

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 600_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
# Latin letters with an optional leading space, which a byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each text is tokenized in full and terminated with ``end_id``; null or empty text yields only that id. Only
    documents longer than ``max_tokens`` are split: the first piece holds the remainder and all others are full.
    Each row is a separate document regardless of its id. ``tokenizer_path`` is read on the driver and broadcast.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = _CachingEncoder(tokenizer_json.value)
        for batch in batches:
            ids, ends = encoder.encode(to_utf8_bytes(batch["text"]))
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, ends, end_id),
                np.diff(ends, prepend=0) + 1,
                max_tokens,
            )

    return map_texts(
        select_text_columns(docs).withColumn("text", make_valid_utf8("text")),
        tokenize_batches,
        PIECE_SCHEMA,
        BATCH_BYTES,
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer never merges across the end of a run of letters, or across the boundary before a space or
    newline that precedes a visible character, so text can be split there. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = set("".join(token.content for token in added_tokens).encode())
        self._is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and reserved_bytes.isdisjoint(b" \n")
            and all(
                token.content[0] in string.punctuation and not token.rstrip
                for token in added_tokens
            )
        )
        added_lead_bytes = {ord(token.content[0]) for token in added_tokens}
        self._is_visible = _build_byte_mask(
            set(range(ord("!"), 256)) - _UNICODE_SPACE_LEAD_BYTES - added_lead_bytes
        )
        self._is_letter = _build_byte_mask(set(string.ascii_letters.encode()))
        self._ends_letters = _build_byte_mask(
            set(string.punctuation.encode()) - reserved_bytes
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        boundaries = self._cuts(np.frombuffer(joined, np.uint8), text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        words = words.dictionary_encode()
        if len(self._known) > _WORD_CACHE_SIZE or not self._is_byte_level:
            self._known.clear()
        encoded_words = [
            self._known.get(word) or self._learn(word)
            for word in words.dictionary.to_numpy(False)
        ]
        _, offsets, ids = (
            pa.array(encoded_words, pa.large_binary()).take(words.indices).buffers()
        )
        ends = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets[1:])
            ]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, _TOKEN_ID_DTYPE, ends[-1]), ends

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._is_byte_level:
            before_visible = self._is_visible[data[1:]] & ~is_boundary[1:-1]
            line_break = (data[:-1] == ord("\n")) & before_visible
            is_boundary[:-2] |= line_break | (data[:-1] == ord(" ")) & before_visible
            is_boundary[1:-1] |= (
                line_break | self._is_letter[data[:-1]] & self._ends_letters[data[1:]]
            )
        return np.flatnonzero(is_boundary)

    def _learn(self, word: str) -> bytes:
        if self._is_byte_level and _PLAIN_WORD.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        self._known[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _build_byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_index, piece_index = enumerate_groups(-(-sizes // max_tokens))
    lengths = np.where(
        piece_index == 0, (sizes[doc_index] - 1) % max_tokens + 1, max_tokens
    )
    offsets = sizes_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer((offsets * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": offsets[:-1] - sizes_to_offsets(sizes)[doc_index],
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
