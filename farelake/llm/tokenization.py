"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from farelake.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    build_byte_mask,
    sizes_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)
from farelake.llm.frames import text_or_empty
from farelake.llm.shipping import ship_library

ID_TYPE = np.dtype("<u4")
"""Token ids are packed into one binary value per row. Decode them with ``np.frombuffer(ids, ID_TYPE)``."""

# Normaliser and pre-tokenizer configs of the two common BPE tokenizer families that never cross word boundaries.
BYTE_LEVEL_STEPS = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
LOWER_CASE_WORD_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)

REMEMBERED_BYTES = 24 << 20
_SLICE_BYTES = 3 << 20
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
_NON_SPACE_LEAD_BYTES = ~build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER_BYTES = build_byte_mask(
    bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1))
)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    *,
    text: str = "text",
    special_as_text: bool = False
) -> DataFrame:
    """Replace the text column with ``ids`` (token ids followed by ``eos_id``, see :data:`ID_TYPE`) and ``n_tokens``.

    The tokenizer adds no special tokens. With ``special_as_text``, special token strings in the input are encoded as
    ordinary text. A null or empty text yields just the EOS id. Executors do not need access to the tokenizer file.
    """
    ship_library(documents.sparkSession)
    encoder = Encoder.from_file(tokenizer_file, special_as_text)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in encoder.encode_rows(batches, text, eos_id):
            with_ids = rows.append_column(
                "ids", to_binary_array(ids, offsets).cast(pa.binary())
            )
            yield with_ids.append_column(
                "n_tokens", pa.array(np.diff(offsets))
            ).drop_columns(text)

    texts = documents.drop("ids", "n_tokens").withColumn(text, text_or_empty(text))
    return texts.mapInArrow(
        encode_batches,
        StructType(
            [*texts.drop(text).schema, *StructType.fromDDL("ids binary, n_tokens long")]
        ),
    )


class Encoder:
    """Caching tokenizer wrapper that produces identical ids, several times faster for word-by-word tokenizers.

    For those tokenizers, texts are split at guaranteed token boundaries, and each distinct segment is encoded once.
    Each task caches up to :data:`REMEMBERED_BYTES` of segments. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._definition = tokenizer_json
        self._special_as_text = special_as_text
        config = json.loads(tokenizer_json)
        steps = (config["normalizer"], config["pre_tokenizer"])
        self._lower_case = steps == LOWER_CASE_WORD_STEPS
        self._by_word = (
            steps in (BYTE_LEVEL_STEPS, LOWER_CASE_WORD_STEPS)
            and not config["model"].get("dropout")
            and all(_is_atomic_token(token) for token in config["added_tokens"])
        )
        self._forget()

    @classmethod
    def from_file(cls, path: str, special_as_text: bool = False) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"), special_as_text)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = get_utf8_buffers(texts)
        split_points = (
            _find_safe_split_points(data, text_offsets)
            if self._by_word
            else text_offsets
        )
        segments = to_binary_array(data, split_points).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)
        codes = segments.indices.to_numpy()
        starts = self._offsets[cache_indices][codes]
        sizes = (self._offsets[cache_indices + 1] - self._offsets[cache_indices])[codes]
        ids = self._ids[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        return ids, (
            offsets[np.searchsorted(split_points, text_offsets)]
            if self._by_word
            else offsets
        )

    def encode_rows(
        self, batches: Iterable[pa.RecordBatch], text: str, eos_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(rows, ids, offsets)`` for a few megabytes of rows at a time, appending ``eos_id`` to each text."""
        for batch in batches:
            for row_slice in slice_by_bytes(batch[text], _SLICE_BYTES):
                ids, offsets = self.encode(batch[text][row_slice])
                yield batch[row_slice], np.insert(
                    ids, offsets[1:], eos_id
                ), offsets + np.arange(len(offsets))
                pa.default_memory_pool().release_unused()

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, encoding and caching any misses."""
        if self._pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(segments), -1)
        matches = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids, sizes = [self._ids], [np.diff(self._offsets)]
        for segment_slice in slice_by_bytes(misses, 1 << 16):
            encoded = list(
                map(
                    self._encode_piece,
                    misses[segment_slice]
                    .cast(pa.large_string())
                    .to_numpy(zero_copy_only=False),
                )
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            sizes.append(np.fromiter(map(len, encoded), np.int64))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids, self._offsets = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )
        return cache_indices

    def _encode_piece(self, segment: str) -> list[int]:
        if not (self._by_word and _PLAIN_WORD_PATTERN.fullmatch(segment)):
            return self._tokenizer.encode(segment, add_special_tokens=False).ids
        # Fast path: the pre-tokenizer never splits a plain word, so call the model directly at a third of the cost.
        word = segment.lstrip().lower() if self._lower_case else segment
        return [
            token.id
            for token in self._merge(
                word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        ]

    @cached_property
    def _merge(self):
        return self._tokenizer.model.tokenize


# Byte-level vocabularies map non-printable bytes to code points starting at U+0100, and all others to themselves.
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 0x100 + rank
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def _is_atomic_token(added_token: dict) -> bool:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(re.fullmatch(r"<[\w|/]+>", added_token["content"])) and not any(
        added_token[flag] for flag in flags
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, before a word's leading space, and between a letter and ``.`` or ``,``."""
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    split_mask[spaces] = _NON_SPACE_LEAD_BYTES[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_mask[before_punctuation + 1] = _LETTER_BYTES[data[before_punctuation]]
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
