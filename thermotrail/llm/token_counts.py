"""Count tokens with a byte-level BPE tokenizer compiled into deterministic transducers.

The first transducer pre-tokenizes a text into pieces. The merge list is compiled into a cascade of further transducers:
its rules are grouped into layers so that one left-to-right pass applies all rules of a layer correctly. Each transition
outputs the number of tokens it emits, and these sum to the text's token count. The cascade is not composed into a
single transducer, because that would need a state for every pair of tokens.

Each transducer runs as a prefix scan over chunk state maps. Long texts are also split into fixed-size chunks, which are
summarised independently and then composed in the same way. Memory usage therefore scales with the longest word rather
than with the text length.
"""

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thermotrail.llm.arrays import flatten_bytes, segment_sums
from thermotrail.llm.automata import Transducer
from thermotrail.llm.pair_table import PairTable
from thermotrail.llm.pretokenizer import (
    SAFE_SPLIT_PATTERN,
    Pretokenizer,
    compile_pretokenizer,
)
from thermotrail.llm.texts import select_ids_and_texts, map_texts

# Bytes that map to their own code point in tokenizer.json. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# A reset is a position where every transducer is back in its initial state.
_UP_TO_FIRST_RESET = re.compile(f".*?{SAFE_SPLIT_PATTERN}", re.DOTALL)
_UP_TO_LAST_RESET = re.compile(f".*{SAFE_SPLIT_PATTERN}", re.DOTALL)

_HOLDING, _SPENT = 0, 1


class MergeCascade:
    """A BPE merge list compiled into layers of two-state transducers.

    In each layer, the previous token is either buffered (``_HOLDING``) or was just consumed by a merge (``_SPENT``).
    A token that merges with the buffered token emits 0 additional tokens; any other emits 1 and is buffered. Only
    tokens that match one of the layer's rules can deviate from that default, so only those are fed to the transducer.
    """

    def __init__(self, byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int]]):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._separator = np.iinfo(np.int32).max
        self._rules = PairTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(rules)},
            len(rules),
        )
        self._products = np.array([merged for _, _, merged in rules], np.int32)
        layers = [*_assign_layers(byte_ids, rules), 0]
        self.layers = max(layers)
        self._layer_of = np.array(layers, np.min_scalar_type(self.layers))
        self._layer = Transducer(2, 2, _layer_transition)

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece after the last merge layer."""
        data, bounds = flatten_bytes(pieces)
        tokens = np.insert(self._byte_ids[data], bounds, self._separator)
        emitted = (tokens != self._separator).view(np.uint8)
        prev_index = np.arange(-1, len(tokens) - 1)
        next_index = np.arange(1, len(tokens) + 1)
        ranks = self._rules.get(tokens[:-1], tokens[1:])
        merge_layers = self._layer_of[ranks]
        for layer in range(1, self.layers + 1):
            if not len(left := np.flatnonzero(merge_layers == layer)):
                continue
            right = next_index[left]
            emitted[right] = counts = self._layer.run(
                np.append(False, left[1:] == right[:-1])
            )

            left = left[counts == 0]
            right = right[counts == 0]
            tokens[left], merge_layers[right] = self._products[ranks[left]], 0
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            changed = np.concatenate([prev_index[left], left])
            ranks[changed] = new_ranks = self._rules.get(
                tokens[changed], tokens[next_index[changed]]
            )
            merge_layers[changed] = self._layer_of[new_ranks]
        return segment_sums(emitted, bounds + np.arange(len(bounds)))


class ChunkMap(NamedTuple):
    """The state transition of all transducers over one chunk, where the state is the text since the last reset.

    The chunk appends ``head`` to the state, resets, emits ``tokens`` more tokens and ends in state ``tail``. If the
    chunk contains no reset, ``tail`` is None and the chunk only appends to the state.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter:
    """A compiled tokenizer. Each string in ``special_tokens`` counts as one token and acts as a delimiter."""

    def __init__(
        self,
        pretokenizer: Pretokenizer,
        cascade: MergeCascade,
        special_tokens: Sequence[str],
    ):
        self._pretokenizer = pretokenizer
        self._cascade = cascade
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    def count(self, texts: pa.Array, chunk_chars: int) -> np.ndarray:
        """Return the number of tokens in each text. Texts must not be null."""
        is_long = pc.greater(pc.binary_length(texts), chunk_chars)
        counts = self._count_whole(pc.if_else(is_long, "", texts))
        for row in np.flatnonzero(is_long):
            counts[row] = self._count_in_chunks(texts[row].as_py(), chunk_chars)
        return counts

    def _count_whole(self, texts: pa.Array | Sequence[str]) -> np.ndarray:
        parts = pa.array(texts, pa.string())
        offsets = np.arange(len(texts) + 1)
        if self._special:
            split = pc.split_pattern_regex(parts, self._special)
            parts = split.flatten()
            offsets = split.offsets.to_numpy()
        pieces = self._pretokenizer.split(parts)
        bpe_counts = segment_sums(
            self._cascade.count(pieces.distinct)[pieces.indices],
            pieces.offsets[offsets],
        )
        return bpe_counts + np.diff(offsets) - 1

    def _count_in_chunks(self, text: str, chunk_chars: int) -> int:
        maps = [
            self._summarise(text[start : start + chunk_chars])
            for start in range(0, len(text), chunk_chars)
        ]
        while len(maps) > 1:
            maps = self._compose(
                list(zip(maps[0::2], [*maps[1::2], ChunkMap("")], strict=False))
            )
        return (
            maps[0].tokens + self._count_whole([maps[0].head, maps[0].tail or ""]).sum()
        )

    def _summarise(self, chunk: str) -> ChunkMap:
        if not (first := _UP_TO_FIRST_RESET.match(chunk)):
            return ChunkMap(chunk)
        last = _UP_TO_LAST_RESET.match(chunk)
        return ChunkMap(
            first[0],
            self._count_whole([chunk[first.end() : last.end()]])[0],
            chunk[last.end() :],
        )

    def _compose(self, pairs: Sequence[tuple[ChunkMap, ChunkMap]]) -> list[ChunkMap]:
        """Compose one level of the reduction tree, tokenizing the spans that cross chunk boundaries in one batch."""
        spans = [
            "" if None in (left.tail, right.tail) else left.tail + right.head
            for left, right in pairs
        ]
        return [
            _compose_chunk_maps(*pair, count)
            for pair, count in zip(pairs, self._count_whole(spans), strict=True)
        ]


def compile_tokenizer(path: str) -> TokenCounter:
    """Compile a ``tokenizer.json`` file on the driver. Raise ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text("utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = spec["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    unprintable = [value for value in range(256) if value not in _PRINTABLE_BYTES]
    byte_ids = [
        vocab[chr(256 + unprintable.index(value) if value in unprintable else value)]
        for value in range(256)
    ]
    special_tokens = [token["content"] for token in spec["added_tokens"]]
    return TokenCounter(
        compile_pretokenizer(), MergeCascade(byte_ids, rules), special_tokens
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 2**18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``, without a shuffle.

    No BOS or EOS token is added, and nothing is truncated. ``chunk_chars`` limits memory usage without affecting the
    counts. A null or empty text has 0 bytes and 0 tokens. Null ids and duplicate rows pass through. Empty input
    returns an empty result.
    """
    counter = compile_tokenizer(tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        byte_counts = pc.binary_length(batch["text"]).cast(pa.int64())
        token_counts = counter.count(batch["text"], chunk_chars)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_counts,
                "n_tokens": token_counts,
            }
        )

    return map_texts(
        select_ids_and_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _compose_chunk_maps(
    left: ChunkMap, right: ChunkMap, boundary_tokens: int
) -> ChunkMap:
    if left.tail is None:
        return right._replace(head=left.head + right.head)
    if right.tail is None:
        return left._replace(tail=left.tail + right.head)
    return ChunkMap(left.head, left.tokens + boundary_tokens + right.tokens, right.tail)


def _layer_transition(state: int, follows_fed_token: int) -> tuple[int, int]:
    return (_HOLDING, 1) if follows_fed_token and state == _SPENT else (_SPENT, 0)


def _assign_layers(
    byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int]]
) -> list[int]:
    """Assign each merge rule to the earliest valid layer.

    A rule must run after the rules that produce its tokens, and after earlier rules that could consume its right token.
    It may share a layer with earlier rules that could consume its left token, as a left-to-right pass hits those first.
    """
    depths = dict.fromkeys(byte_ids, 0)
    used_left = Counter()
    used_right = Counter()
    layers = []
    for left, right, merged in rules:
        if left not in depths or right not in depths or merged in depths:
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        depths[merged] = layer = max(
            depths[left] + 1, depths[right] + 1, used_left[right] + 1, used_right[left]
        )
        used_left[left], used_right[right] = max(used_left[left], layer), max(
            used_right[right], layer
        )
        layers.append(layer)
    return layers


def _is_plain_byte_level(spec: Mapping[str, Any]) -> bool:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in spec["added_tokens"]),
    ]
    return (
        model["type"] == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
