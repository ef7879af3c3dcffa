"""Byte-level BPE using dynamic programming over prefixes.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Each byte prefix
therefore has exactly one valid last token, a table of last tokens determines the encoding of every
prefix, and appending a byte only adds an entry. Encoding is linear in the text length, even for
very long runs of letters.

Each chunk of documents is pre-tokenized into pieces, which are deduplicated and encoded with
vectorized operations. Rows are independent: there is no shuffle, and only the vocabulary is
broadcast.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm.batches import counts_to_offsets, flatten_bytes, apply_in_chunks

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Large chunks deduplicate better. The few longest pieces in a chunk are encoded sequentially.
CHUNK_SCALE = 8
MIN_PIECES_SIDE_BY_SIDE = 128
ALWAYS_SIDE_BY_SIDE_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def pretokenize_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return ``SPLIT_PATTERN`` match starts in a :func:`flatten_bytes` buffer, and the last end."""
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != 0x20)

    # If more text follows a whitespace run, split before its last character (up to three bytes).
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:])
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_split[last_spaces] = True

    apostrophes = np.flatnonzero(is_split & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            starts = starts[
                (data[starts + offset] == byte) & ~is_text_boundary[starts + offset]
            ]
        is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_split)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    class_table = _build_char_class_table()
    char_classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = class_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to ``SPLIT_PATTERN`` character class."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


class Vocabulary:
    """A BPE vocabulary of ranked tokens and merge rules, with a prefix-table encoder."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges: dict[int, int] = {}
        self._right_halves = [-1] * (max(self.tokens) + 1)
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                pair = self.trace(self.extend([], token))
                if len(pair) != 2:
                    raise ValueError(
                        f"token {rank} is no merge of two tokens of lower rank"
                    )
                self._merges[pair[0] << 32 | pair[1]] = rank
                self._right_halves[rank] = pair[1]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file with one base64 token and its rank per line."""
        lines = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Extend a piece's last-token table in place with new bytes, keeping existing entries.

        Each new byte is merged leftward until it forms a token that can follow the preceding prefix.
        """
        for end, byte in enumerate(data, len(last_tokens) + 1):
            token, start = self._byte_ids[byte], end - 1
            while (
                start
                and (merged := self._merge(last_tokens[start - 1], token)) != _NO_MERGE
            ):
                token = merged
                start = end - len(self.tokens[merged])
            last_tokens.append(token)
        return last_tokens

    def trace(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table and return the token IDs of its longest prefix."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token IDs."""
        tables = (
            self.extend([], piece.encode()) for piece in SPLIT_PATTERN.findall(text)
        )
        return [token for table in tables for token in self.trace(table)]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token IDs, encoding each distinct piece only once."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = pretokenize_offsets(data, text_offsets)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return _concat_lists(ids, piece_offsets.searchsorted(text_offsets))

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ID lists to bytes; null lists and lists with unknown IDs decode to null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def splice(
        self, ids: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the IDs after replacing bytes ``[start, end)``, re-encoding only nearby words."""
        tokens = [self.tokens[token_id] for token_id in ids]
        offsets = [0, *accumulate(map(len, tokens))]
        start = min(max(start, 0), offsets[-1])
        end = min(max(end, start), offsets[-1])

        def is_safe_boundary(index: int) -> bool:
            """Check for a text boundary or a space that follows a visible ASCII character.

            No pre-tokenizer match or lookahead crosses these positions.
            """
            if index in (0, len(ids)):
                return True
            return 0x20 < tokens[index - 1][-1] < 0x7F and tokens[index][0] == 0x20

        first = next(
            filter(
                is_safe_boundary, range(max(bisect_left(offsets, start) - 1, 0), -1, -1)
            )
        )
        last = next(
            filter(
                is_safe_boundary,
                range(min(bisect_right(offsets, end), len(ids)), len(ids) + 1),
            )
        )
        original = b"".join(tokens[first:last])
        base_offset = offsets[first]
        edited = (
            original[: start - base_offset]
            + replacement.encode()
            + original[end - base_offset :]
        )
        return [
            *ids[:first],
            *self.encode(edited.decode(errors="replace")),
            *ids[last:],
        ]

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing null for out-of-range IDs."""
        return pa.array(map(self.tokens.get, range(max(self.tokens) + 2)), pa.binary())

    def _merge(self, left: int, right: int) -> int:
        """Return the earliest merge of ``right`` with ``left`` or a suffix of it, or ``_NO_MERGE``.

        A suffix only qualifies if it would merge with ``right`` before merging into its parent.
        """
        best_rank = parent_rank = _NO_MERGE
        while left >= 0:
            if (rank := self._merges.get(left << 32 | right, _NO_MERGE)) < parent_rank:
                best_rank = rank
            parent_rank, left = left, self._right_halves[left]
        return best_rank

    def _merge_all(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_merge` that looks up each distinct pair only once."""
        pair_index, merge_ranks, right_halves = self._merge_arrays
        codes, unique_pairs = pd.factorize(left_ids << 32 | right_ids, size_hint=1024)
        left_ids = unique_pairs >> 32
        right_ids = unique_pairs & 0xFFFFFFFF
        best_ranks = np.full(len(left_ids), _NO_MERGE)
        rows = np.arange(len(left_ids))
        parent_ranks = _NO_MERGE
        while len(rows):
            ranks = merge_ranks[
                pair_index.get_indexer(left_ids << 32 | right_ids[rows])
            ]
            best_ranks[rows[ranks < parent_ranks]] = ranks[ranks < parent_ranks]
            active = np.flatnonzero(right_halves[left_ids] >= 0)
            rows = rows[active]
            parent_ranks = left_ids[active]
            left_ids = right_halves[left_ids[active]]
        return best_ranks[codes]

    @cached_property
    def _merge_arrays(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        merge_ranks = np.array([*self._merges.values(), _NO_MERGE])
        return pd.Index(self._merges), merge_ranks, np.array(self._right_halves)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Vectorized :meth:`extend` and :meth:`trace`, with all last-token tables in one array."""
        data, offsets = flatten_bytes(pieces)
        token_lengths = pc.binary_length(self._spellings).fill_null(0).to_numpy()
        table = np.array(self._byte_ids)[data]
        lengths = np.diff(offsets)
        long_pieces = np.flatnonzero(lengths > ALWAYS_SIDE_BY_SIDE_BYTES)
        for piece in long_pieces[
            np.argsort(lengths[long_pieces])[-MIN_PIECES_SIDE_BY_SIDE:]
        ]:
            span, lengths[piece] = slice(*offsets[piece : piece + 2]), 0
            table[span] = self.extend([], data[span].tobytes())
        starts = offsets[:-1]
        for position in range(1, lengths.max(initial=0)):
            starts = starts[lengths > position]
            lengths = lengths[lengths > position]
            active = starts + position
            while len(active):
                merged = self._merge_all(
                    table[active - token_lengths[table[active]]], table[active]
                )
                mergeable = np.flatnonzero(merged != _NO_MERGE)
                active = active[mergeable]
                merged = merged[mergeable]
                table[active] = merged
                active = active[token_lengths[merged] <= position]

        is_token_end = np.zeros(len(data), bool)
        piece_starts = offsets[:-1]
        ends = offsets[1:]
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - token_lengths[table[ends - 1]]
            piece_starts, ends = (
                piece_starts[ends > piece_starts],
                ends[ends > piece_starts],
            )
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_token_end)[offsets],
            table[is_token_end].astype(np.int32),
        )


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class Tokenizer:
    """Spark column functions for a BPE vocabulary, without special tokens.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | Path | None = None):
        path = ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.read(path))

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token IDs. Empty or null text produces an empty array."""
        vocabulary = self._vocabulary

        def encode_chunk(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode_all(texts.fill_null(""))

        return apply_in_chunks(
            encode_chunk, F.make_valid_utf8(text), "array<int>", CHUNK_SCALE
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes, or to null if the array is null or has an unknown or null ID."""
        vocabulary = self._vocabulary

        def decode_chunk(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode_all(id_lists)

        return apply_in_chunks(decode_chunk, ids, "binary")

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded`` bytes.

        If ``packed`` is true, the IDs are stored as little-endian 32-bit integers in a single
        binary value, the format that training jobs read.
        """
        vocabulary = self._vocabulary

        def round_trip_chunk(texts: pa.Array) -> dict:
            ids = vocabulary.value.encode_all(texts.fill_null(""))
            decoded = vocabulary.value.decode_all(ids)
            if packed:
                ids = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            return {"token_ids": ids, "decoded": decoded}

        return_type = (
            f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
        )
        return apply_in_chunks(
            round_trip_chunk, F.make_valid_utf8(text), return_type, CHUNK_SCALE
        )

    def splice(
        self, ids: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Return the token IDs of an encoded text after replacing bytes ``[start, end)``.

        The result matches encoding the edited text from scratch. Offsets are clamped to the text,
        and a null offset means the end of the text. Null ID arrays and replacements are treated as
        empty. If an offset splits a character, its remaining bytes become U+FFFD.
        """
        vocabulary = self._vocabulary

        def splice_chunk(edits: pa.Array) -> list[list[int]]:
            return [vocabulary.value.splice(**edit) for edit in edits.to_pylist()]

        edit = F.struct(
            F.coalesce(ids, F.array()).alias("ids"),
            F.coalesce(start, F.lit(1 << 31)).alias("start"),
            F.coalesce(end, F.lit(1 << 31)).alias("end"),
            F.coalesce(replacement, F.lit("")).alias("replacement"),
        )
        return apply_in_chunks(splice_chunk, edit, "array<int>")

    def append(self, ids: Column, text: Column) -> Column:
        """Return the token IDs of an encoded text after appending ``text``."""
        return self.splice(ids, F.lit(None), F.lit(None), text)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    Duplicate rows are kept, text is never truncated, and empty or null text produces no IDs.
    Merges of equal rank are applied left to right.
    """
    encoded = tokenizer.round_trip(F.col("text"), packed).alias("encoded")
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")
