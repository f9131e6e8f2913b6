"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Each batch of texts is pre-tokenized into pieces with vectorized operations. Distinct pieces are looked up in a
per-task cache, and cache misses are merged together. Long texts are encoded in chunks and long pieces in windows,
without affecting the token ids. No shuffle is required.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from thermotrail.llm.pair_table import PairTable
from thermotrail.llm.pretokenizer import (
    Pretokenizer,
    compile_pretokenizer,
    split_at_safe_boundaries,
)
from thermotrail.llm.texts import BATCH_BYTES, bounded_batches, select_ids_and_texts

PACKED_DTYPE = np.dtype("<u4")
"""The dtype of ids and offsets in binary columns. Read a value with ``numpy.frombuffer(value, PACKED_DTYPE)``."""

_NO_MERGE = 2**31 - 1
_CACHED_PIECES = 200_000
_SHORT_PIECE_BYTES = 64
_CACHED_WINDOWS = 256
_REOPENED_TOKENS = 4


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and lower-ranked merges are applied first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.merges = PairTable(merges, _NO_MERGE)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]


class Encoder:
    """A batch BPE encoder with a bounded cache of token ids for short pieces.

    ``part_chars`` and ``window_bytes`` limit memory use for long texts and long pieces. Neither affects the output.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        pretokenizer: Pretokenizer,
        part_chars: int = BATCH_BYTES,
        window_bytes: int = 1024,
    ):
        self._vocabulary = vocabulary
        self._pretokenizer = pretokenizer
        self._part_chars = part_chars
        self._window_bytes = window_bytes
        self._merge_window = lru_cache(_CACHED_WINDOWS)(
            partial(_merge_by_heap, ranks=vocabulary.ranks)
        )
        # Seed the cache so that a piece already in the vocabulary maps to one token, regardless of the merge rules.
        self._cache = {
            token: rank.to_bytes(PACKED_DTYPE.itemsize, "little")
            for token, rank in vocabulary.ranks.items()
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Pass a long text in its own batch."""
        if len(texts) != 1:
            return self._encode_at_once(texts)
        chunks = split_at_safe_boundaries(texts[0].as_py(), self._part_chars)
        ids = np.concatenate(
            [self._encode_at_once(pa.array([chunk]))[0] for chunk in chunks]
        )
        return ids, np.array([0, len(ids)])

    def _encode_at_once(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._pretokenizer.split(texts)
        packed, byte_offsets = flatten_bytes(
            self._packed_ids(pieces.distinct).take(pieces.indices)
        )
        return (
            packed.view(PACKED_DTYPE),
            byte_offsets[pieces.offsets] // PACKED_DTYPE.itemsize,
        )

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        pieces = distinct.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._cache.get, pieces), object, len(pieces))
        is_miss = ~packed.astype(bool)
        is_long = np.diff(flatten_bytes(distinct)[1]) > _SHORT_PIECE_BYTES
        short_misses = np.flatnonzero(is_miss & ~is_long)
        packed[short_misses] = _merge_vectorized(
            distinct.take(short_misses), self._vocabulary
        ).to_numpy(zero_copy_only=False)
        for index in np.flatnonzero(is_miss & is_long):
            packed[index] = self._merge_in_windows(pieces[index])
        # Frequent pieces appear early, so a full cache needs no eviction.
        to_cache = short_misses[
            : max(0, len(self._vocabulary.ranks) + _CACHED_PIECES - len(self._cache))
        ]
        self._cache.update(zip(pieces[to_cache], packed[to_cache], strict=True))
        return pa.array(packed, pa.large_binary())

    def _merge_in_windows(self, piece: bytes) -> bytes:
        """Encode a long piece incrementally, using overlapping windows.

        A token sequence is the correct encoding of its text if and only if every adjacent pair is. Each window
        therefore re-encodes the last few tokens and is accepted if the first of them is unchanged. Otherwise it is
        retried with twice as many tokens of overlap.
        """
        ids = array("I")
        for start in range(0, len(piece), self._window_bytes):
            overlap_tokens = _REOPENED_TOKENS
            while True:
                prefix_len = max(len(ids) - overlap_tokens, 0)
                overlap_bytes = int(
                    self._vocabulary.lengths.take(ids[prefix_len:]).sum()
                )
                window_ids = self._merge_window(
                    piece[start - overlap_bytes : start + self._window_bytes]
                )
                if not prefix_len or window_ids[0] == ids[prefix_len]:
                    break
                overlap_tokens *= 2
            ids[prefix_len:] = window_ids
        return np.asarray(ids, PACKED_DTYPE).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the submitting machine. Each line holds a base64-encoded token and its rank."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each document, treating special tokens as ordinary text.

    Returns one row per row of ``docs``, with ``doc_id``, ``n_tokens``, ``token_ids`` and ``token_offsets`` (each token's
    byte offset in the UTF-8 text). The last two are binary columns of `PACKED_DTYPE` values, as training loaders expect.

    Null or empty texts have no tokens. Null ids and duplicate rows pass through. Texts and pieces are never
    truncated. Merges of equal rank are applied leftmost first. Empty input produces an empty result.
    """
    vocabulary = Vocabulary(read_ranks(ranks_path))
    pretokenizer = compile_pretokenizer()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, pretokenizer)
        for batch in bounded_batches(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            token_offsets = _relative_offsets(
                lengths_to_offsets(vocabulary.lengths[ids]), doc_offsets
            )
            columns = [
                batch["doc_id"],
                np.diff(doc_offsets),
                _pack(ids, doc_offsets),
                _pack(token_offsets, doc_offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "token_ids", "token_offsets"]
            )

    return select_ids_and_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, n_tokens long, token_ids binary, token_offsets binary",
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``token_ids`` and ``decoded``. Null ids are treated as empty.

    If a row has ``token_offsets``, the decoded offsets are validated against them. This detects a wrong rank file,
    which would otherwise silently corrupt the output. An offset mismatch or an unknown id fails the job.
    """
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "token_ids"):
            packed, byte_offsets = flatten_bytes(batch["token_ids"])
            decoded_tokens = tokens.take(packed.view(PACKED_DTYPE))
            doc_offsets = byte_offsets // PACKED_DTYPE.itemsize
            data, token_starts = flatten_bytes(decoded_tokens)
            actual_offsets = _pack(
                _relative_offsets(token_starts, doc_offsets), doc_offsets
            )
            if (
                decoded_tokens.null_count
                or batch["token_offsets"].fill_null(actual_offsets) != actual_offsets
            ):
                raise ValueError(f"these ids were not encoded with {ranks_path}")
            decoded = binary_array(data, token_starts[doc_offsets]).cast(pa.binary())
            yield batch.select(["doc_id", "token_ids"]).append_column(
                "decoded", decoded
            )

    expected_offsets = (
        F.col("token_offsets")
        if "token_offsets" in encoded_df.columns
        else F.lit(None).cast("binary")
    )
    ids = F.coalesce("token_ids", F.lit(b""))
    input_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        ids.alias("token_ids"),
        expected_offsets.alias("token_offsets"),
    )
    return input_df.mapInArrow(
        decode_batches, "doc_id long, token_ids binary, decoded binary"
    )


def _relative_offsets(token_starts: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    return token_starts[:-1] - np.repeat(
        token_starts[doc_offsets[:-1]], np.diff(doc_offsets)
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        values.astype(PACKED_DTYPE, copy=False), offsets * PACKED_DTYPE.itemsize
    ).cast(pa.binary())


def _merge_vectorized(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply BPE merges to a batch of short pieces.

    Pieces with the same token count form the rows of a matrix. At each step, a piece either applies its lowest-ranked
    merge and moves to the group with one token fewer, or is finished because no merge applies.
    """
    data, offsets = flatten_bytes(pieces)
    result = vocabulary.byte_ids[data]
    sizes = np.diff(offsets)
    merges = vocabulary.merges
    counts = sizes.copy()
    max_width = sizes.max(initial=0)
    active, ids, ranks = (
        np.empty(0, np.int64),
        np.empty((0, max_width), np.int32),
        np.empty((0, max_width), np.int32),
    )
    for width in range(max_width, 0, -1):
        new_pieces = np.flatnonzero(sizes == width)
        new_ids = result[offsets[new_pieces, None] + np.arange(width)]
        new_ranks = np.full_like(new_ids, _NO_MERGE)
        new_ranks[:, :-1] = merges.get(new_ids[:, :-1], new_ids[:, 1:])
        active, ids, ranks = (
            np.append(active, new_pieces),
            np.vstack([ids, new_ids]),
            np.vstack([ranks, new_ranks]),
        )

        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
        done = merged_ids == _NO_MERGE
        result[offsets[active[done], None] + np.arange(width)], counts[active[done]] = (
            ids[done],
            width,
        )

        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
        active, merge_pos, merged_ids = (
            active[~done],
            merge_pos[~done],
            merged_ids[~done],
        )
        ids, ranks = (
            matrix[keep_mask].reshape(len(merge_pos), width - 1)
            for matrix in (ids, ranks)
        )
        ids[np.arange(len(merge_pos)), merge_pos] = merged_ids
        for left in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((left >= 0) & (left < width - 2))
            ranks[rows, left[rows]] = merges.get(
                ids[rows, left[rows]], ids[rows, left[rows] + 1]
            )
    return _pack(
        result[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def _merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> array:
    """Encode one byte string to token ids in O(n log n). Tokens are indexed by their starting byte offset."""
    size = len(piece)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (ranks[piece[i : i + 2]], i, i + 2)
        for i in range(size - 1)
        if piece[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := next_start[start]) is None or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, None, start
        for left, right in ((prev_start[start], end), (start, next_start[end])):
            if (
                left >= 0
                and right <= size
                and (rank := ranks.get(piece[left:right])) is not None
            ):
                heapq.heappush(heap, (rank, left, right))
    return array(
        "I",
        (
            ranks[piece[start:end]]
            for start, end in enumerate(next_start[:size])
            if end is not None
        ),
    )
