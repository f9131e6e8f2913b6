"""Substring deduplication: remove passages that already appear in an earlier document.

1. *Find candidates.* Recompression assigns each word window a high-level symbol shared by equal windows. Adjacent
   windows usually have the same symbol, so one record covers several. Windows whose symbol occurs in only one document
   are pruned.
2. *Verify.* Candidate windows are compared by a 128-bit fingerprint of their words.
3. *Remove.* Words are removed if their window also occurs in a document with a smaller id.

Both shuffles resolve what they can on the map side, within a batch of texts, and forward only one document's records
per hash for further matching. This limits skew: a passage shared by a third of all documents sends its reducer one
record per batch, and the reducer merges them incrementally. Records are packed into one row per batch and bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    GOLDEN_GAMMA,
    segment_counts,
    coverage_mask,
    flatten_lists,
    list_array,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
)
from thermotrail.llm.packets import PACKET_SCHEMA, map_buckets, pack, unpack
from thermotrail.llm.recompression import top_symbols
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.texts import (
    Words,
    bounded_batches,
    select_ids_and_texts,
    map_texts,
)

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_WINDOWS_PER_CHUNK = 2**18
_MAX_RANK = 2**63 - 1

# A record covers ``windows`` consecutive windows starting at word ``first``. ``name`` and ``check`` hold its hash,
# ``rank`` orders the documents, and ``variant`` distinguishes different texts with the same id.
_RECORD_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u8"),
        ("rank", "<i8"),
        ("variant", "<i4"),
        ("first", "<i4"),
        ("windows", "<i4"),
    ]
)
_DOCUMENT_KEY = ["rank", "variant"]

ExtractFn = Callable[[pa.RecordBatch], Iterator[np.ndarray]]
"""Extract records from a batch of texts, in chunks of bounded size."""

MatchFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Return the confirmed hits and the pending records that must still be compared with the rest of the corpus."""


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Returns, for every row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words
    joined by single spaces. Windows are matched against the original input, and repeats within a document are kept.

    A null or empty text has no words. Rows with the same id are never deduplicated against each other, and null ids
    sort last. Texts are never truncated. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_ids_and_texts(docs).selectExpr(
        "*", f"coalesce(doc_id, {_MAX_RANK}) AS rank", "hash(text) AS variant"
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )

    candidates = _shuffle_and_match(
        texts, partial(_symbol_records, window=window), _match_shared, n_buckets
    )
    candidate_texts = texts.join(candidates, _DOCUMENT_KEY)
    duplicates = _shuffle_and_match(
        candidate_texts,
        partial(_window_records, window=window),
        _match_earlier,
        n_buckets,
    )
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_texts(
        texts.join(duplicates, _DOCUMENT_KEY, "left"),
        partial(_remove_marked_words, window=window),
        schema,
    )


def _symbol_records(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Emit one record per run of consecutive windows with the same top symbol.

    Short symbols recur by chance, so each is hashed together with half a window of context. The context begins at the
    symbol's start or, if that would overrun the window, ends at the symbol's end.
    """
    words = Words(batch["text"])
    word_hashes = words.hashes()[0]
    half_window = (window + 1) // 2
    for chunk in _chunk_windows(words.windows(window)[0]):
        hashes = word_hashes[chunk[0] : chunk[-1] + window]
        starts = chunk - chunk[0]
        top = top_symbols(hashes, starts, window)
        context_starts = np.where(
            top.start + half_window <= starts + window, top.start, top.end - half_window
        )

        run_bounds = run_offsets(top.name, context_starts)
        run_starts = run_bounds[:-1]
        records = _build_records(batch, words, chunk[run_starts], np.diff(run_bounds))
        records["name"] = mix64(
            top.name[run_starts]
            + _fingerprints(hashes, context_starts[run_starts], half_window)
        )
        yield records


def _window_records(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Emit one record per candidate window, keyed by a fingerprint of its words."""
    words = Words(batch["text"])
    word_hashes = words.hashes()
    for chunk in _chunk_windows(np.flatnonzero(_marked_words(batch, words, reach=1))):
        records = _build_records(batch, words, chunk, 1)
        records["name"], records["check"] = (
            _fingerprints(hashes, chunk, window) for hashes in word_hashes
        )
        yield records


def _chunk_windows(window_starts: np.ndarray) -> Iterator[np.ndarray]:
    """Split windows into bounded chunks. A window's hashes depend only on its own words, so chunks are independent."""
    for offset in range(0, len(window_starts), _WINDOWS_PER_CHUNK):
        yield window_starts[offset : offset + _WINDOWS_PER_CHUNK]


def _remove_marked_words(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    is_removed = _marked_words(batch, words, reach=window)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_counts(is_removed, words.offsets),
            "kept_text": words.joined(~is_removed),
        }
    )


def _build_records(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, n_windows: np.ndarray | int
) -> np.ndarray:
    row_indices = offsets_to_segment_ids(np.searchsorted(starts, words.offsets))
    records = np.zeros(len(starts), _RECORD_DTYPE)
    for field in _DOCUMENT_KEY:
        records[field] = batch[field].to_numpy()[row_indices]
    records["first"], records["windows"] = (
        starts - words.offsets[row_indices],
        n_windows,
    )
    return records


def _fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    acc = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        acc = (acc ^ (acc >> 29)) * GOLDEN_GAMMA + word_hashes[offset:][starts]
    return acc


def _marked_words(batch: pa.RecordBatch, words: Words, reach: int) -> np.ndarray:
    """Return a mask of the first ``reach`` words of each window listed in the ``stretches`` column."""
    values, offsets = flatten_lists(batch["stretches"])
    starts = values[0::2] + words.offsets[offsets_to_segment_ids(offsets // 2)]
    return coverage_mask(starts, starts + values[1::2] + reach - 1, len(words))


def _match_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hits, pending)``, where hits are all records whose hash occurs in more than one document."""
    records, offsets, is_later = _compare_with_earliest(records)
    return records.compress(
        np.repeat(segment_counts(is_later, offsets) > 0, np.diff(offsets))
    ), records.compress(~is_later)


def _match_earlier(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hits, pending)``, where hits are the records whose hash occurs in an earlier document."""
    records, _, is_later = _compare_with_earliest(records)
    return records.compress(is_later), records.compress(~is_later)


def _compare_with_earliest(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    records = records.take(np.lexsort((records["check"], records["name"])))
    offsets = run_offsets(records["name"], records["check"])
    min_ranks = np.minimum.reduceat(records["rank"], offsets[:-1])
    return records, offsets, records["rank"] > np.repeat(min_ranks, np.diff(offsets))


def _shuffle_and_match(
    texts: DataFrame, extract_fn: ExtractFn, match_fn: MatchFn, n_buckets: int
) -> DataFrame:
    """Shuffle records by hash and return each document's hits as ``stretches``: flattened (first word, count) pairs."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            for hits, pending in map(match_fn, extract_fn(batch)):
                yield _pack_records(hits, n_buckets, settled=True)
                yield _pack_records(pending, n_buckets, settled=False)

    def reduce_bucket(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, _RECORD_DTYPE)
        for batch in packets:
            is_hit = batch["settled"].to_numpy(zero_copy_only=False)
            hits, pending = match_fn(
                np.concatenate([pending, unpack(batch.filter(~is_hit), _RECORD_DTYPE)])
            )
            yield _pack_records(
                np.concatenate([hits, unpack(batch.filter(is_hit), _RECORD_DTYPE)]),
                n_buckets,
                settled=True,
            )

    schema = f"{PACKET_SCHEMA}, settled boolean"
    hits = map_buckets(
        texts.mapInArrow(map_partition, schema), n_buckets, reduce_bucket, schema
    )
    hits_by_doc = map_buckets(
        hits,
        n_buckets,
        _group_hits_by_document,
        "rank long, variant int, stretches array<int>",
    )
    return finish_pass(hits_by_doc, "passages")


def _pack_records(records: np.ndarray, n_buckets: int, settled: bool) -> pa.RecordBatch:
    """Bucket pending records by hash and hits by document. Records are sorted by document for better compression."""
    records = records.take(np.argsort(records["rank"]))
    if settled:
        records["name"], records["check"] = (
            mix64((records["rank"] ^ records["variant"]).astype(np.uint64)),
            0,
        )
    return pack(records, records["name"] % np.uint64(n_buckets), settled=settled)


def _group_hits_by_document(
    packets: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = np.concatenate(
        [
            np.empty(0, _RECORD_DTYPE),
            *(unpack(batch, _RECORD_DTYPE) for batch in packets),
        ]
    )
    records = records.take(np.lexsort((records["variant"], records["rank"])))
    offsets = run_offsets(records["rank"], records["variant"])
    window_runs = list_array(
        np.column_stack([records["first"], records["windows"]]).ravel(), 2 * offsets
    )
    yield pa.record_batch(
        {
            **{field: records[field][offsets[:-1]] for field in _DOCUMENT_KEY},
            "stretches": window_runs,
        }
    )
