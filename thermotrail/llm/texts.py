"""Helpers for processing texts in size-bounded batches and storing their words as flat arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotrail.llm.arrays import (
    binary_array,
    segment_counts,
    flatten_bytes,
    batch_by_budget,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 2**20
_ROW_BYTES = 256
_SPACE = 0x20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a non-null join key that sorts documents by id, nulls last, and distinguishes texts that share an id."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.isnull(doc_id).alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has either at most ``BATCH_BYTES`` in ``column`` or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in batch_by_budget(sizes + _ROW_BYTES, BATCH_BYTES):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches, so that its memory usage does not depend on partition size."""
    return df.mapInArrow(
        lambda batches: map(batch_fn, bounded_batches(batches)), schema
    )


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(utf8.data, "utf-8").encode("utf-32-le"), "<u4")


def is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (utf8 & 0xC0) == 0x80


class Words:
    """The words in a batch of texts, indexed across the whole batch. A word is a match of ``WORD_PATTERN``.

    ``spaced`` holds the bytes of all words, each followed by a space. ``bounds`` holds the words' byte offsets in
    ``spaced``, and ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        data, text_bounds = terminated_bytes(texts)
        is_whitespace = (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))
        is_word_end = is_whitespace.copy()
        is_word_end[:1] = False
        is_word_end[1:] &= ~is_whitespace[:-1]
        self.spaced = np.where(is_whitespace, np.uint8(_SPACE), data)[
            ~is_whitespace | is_word_end
        ]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.spaced == _SPACE) + 1])
        self.offsets = np.searchsorted(np.flatnonzero(is_word_end), text_bounds)
        self._encoded = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def characters(self) -> np.ndarray:
        """The number of code points per text in ``spaced``."""
        byte_offsets = self.bounds[self.offsets]
        return np.diff(byte_offsets) - segment_counts(
            is_continuation_byte(self.spaced), byte_offsets
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``size`` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    @property
    def encoded(self) -> pa.DictionaryArray:
        """The batch's words, dictionary-encoded with their trailing spaces."""
        if self._encoded is None:
            self._encoded = binary_array(self.spaced, self.bounds).dictionary_encode()
        return self._encoded

    def hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each word, as two rows of 64-bit integers."""
        encoded = self.encoded
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into one space-separated string per text."""
        lengths = np.diff(self.bounds)
        filtered = binary_array(
            self.spaced[np.repeat(mask, lengths)],
            lengths_to_offsets(lengths * mask)[self.offsets],
        )
        return pc.ascii_rtrim(filtered.cast(pa.string()), " ")
