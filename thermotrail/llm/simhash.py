"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints on the map side. Fingerprints are deduplicated before the search, so its cost
does not depend on the number of exact duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import concat_ranges
from thermotrail.llm.hamming import link_close_codes
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.texts import Words, map_texts, row_key, text_or_empty
from thermotrail.operators.components import with_components
from thermotrail.operators.lookup import salted_join

SHINGLE_SEED = 42


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits, as a long) and ``component_id`` for every row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component.

    A text shorter than a shingle counts as one shingle. A null or empty text has fingerprint 0 and is linked like any
    other. A bit that is set in exactly half of the hashes is 0. Texts are never truncated. Duplicate rows are
    preserved. ``component_id`` is null only if all ids in the group are null. Empty input returns an empty result.
    """
    fingerprinted = _materialize_fingerprints(
        docs, F.col("doc_id").cast("long"), shingle_words
    )
    components = finish_pass(
        _find_components(fingerprinted, max_distance), "components"
    )
    lookup = salted_join(
        components,
        _component_representatives(components),
        "component",
        spread_by="code",
    ).select("code", "keeper")
    groups = salted_join(fingerprinted, lookup, "code", spread_by="key")
    return groups.selectExpr(
        "key AS doc_id", "code AS fingerprint", "keeper AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one full row with the smallest id per `group_near_duplicates` group."""
    components = _find_components(
        _materialize_fingerprints(docs, row_key(), shingle_words), max_distance
    )
    representatives = finish_pass(
        _component_representatives(components).selectExpr("keeper AS key"), "keepers"
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its ASCII-lowercased shingles."""
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first = concat_ranges(words.offsets[:-1], n_shingles)
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    starts = words.bounds[first]
    ends = (
        words.bounds[np.minimum(first + shingle_words, words.offsets[text_ids + 1])] - 1
    )
    buffer = words.spaced.tobytes()
    spans = zip(starts.data, ends.data, strict=True)
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(buffer[start:end], SHINGLE_SEED)
            for start, end in spans
        ),
        np.uint64,
    )

    # Count byte values first to avoid unpacking every hash into bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)


def _materialize_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    """Materialize a table with each row's ``key`` and its fingerprint as ``code``."""
    texts = docs.select(key.alias("key"), text_or_empty().alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, code long"
    return finish_pass(
        map_texts(texts, partial(_fingerprint_batch, shingle_words), schema),
        "fingerprints",
    )


def _find_components(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``code`` with its smallest key (``first``) and its connected ``component``."""
    codes = finish_pass(
        fingerprinted.groupBy("code").agg(F.min("key").alias("first")), "codes"
    )
    return with_components(codes, "code", link_close_codes(codes, max_distance))


def _component_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("first").alias("keeper"))


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": batch["key"], "code": fingerprints(batch["text"], shingle_words)}
    )
