"""Count byte-level BPE tokens by looking up pre-tokens, the substrings whose boundaries BPE merges never cross."""

import json
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from inkledger.llm.kernels.hashing import GOLDEN_GAMMA, pack_prefix_bytes, mix
from inkledger.llm.kernels.ragged import segment_sums
from inkledger.llm.kernels.texts import Texts

_UNKNOWN, _LETTER, _DIGIT, _MARK, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _MARK: "!"}

# A pre-token of up to this many bytes is packed with its length into two uint64s, so lookups have no false positives.
_KEY_BYTES = 15
_MAX_CACHED_LENGTH = 64

PRETOKEN_COUNT_SCHEMA = pa.schema([("piece", pa.binary()), ("count", pa.int64())])


class PreTokenizer:
    """Vectorized pre-tokenizer that splits texts at a byte-level tokenizer's boundaries and encodes the pre-tokens."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = (
            pre_config.get("type") == "ByteLevel"
            and pre_config["use_regex"]
            and not pre_config["add_prefix_space"]
        )
        if (
            not is_supported
            or config["normalizer"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
        ):
            raise ValueError(
                "the tokenizer must be byte-level, without a normalizer, a prefix space or stripping"
            )
        self._definition = tokenizer_json
        self._special = "|".join(
            map(
                re.escape,
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                ),
            )
        )

    def __reduce__(self):
        return PreTokenizer, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_classes(self) -> np.ndarray:
        return np.zeros(0x110000, np.uint8)

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer, whose Unicode tables may differ from Python's."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._known_classes[code_points] == _UNKNOWN]
        ):
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._known_classes[code_point] = next(matches, _SPACE)
        return self._known_classes[code_points]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._classes(np.arange(256)).tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        classes = self._byte_classes(texts.data)
        class_changes = np.zeros(len(data) + 1, bool)
        class_changes[1:-1] = classes[1:] != classes[:-1]
        class_changes[texts.bounds] = False
        is_boundary = class_changes.copy()
        # A space attaches to the next pre-token. Don't split letters from a preceding apostrophe; the tokenizer handles contractions.
        is_boundary[1:-1] &= (data[:-1] != ord(" ")) & (
            (data[:-1] != ord("'")) | (classes[1:] != _LETTER)
        )
        is_last_space = class_changes[1:] & (classes == _SPACE)
        is_continuation_byte = (data & 0xC0) == 0x80
        while is_last_space.any():
            is_boundary[:-1] |= is_last_space & ~is_continuation_byte
            is_last_space = np.roll(is_last_space & is_continuation_byte, -1)
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def split(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return the pre-tokens, each text's offsets into them, and each text's special token count."""
        segments = texts
        text_offsets = np.arange(texts.n_texts + 1)
        if self._special:
            parts = pc.split_pattern_regex(
                texts.to_arrow().cast(pa.large_string()), self._special
            )
            segments = Texts.of(parts.values)
            text_offsets = parts.offsets.to_numpy()
        boundaries = self._cuts(segments)
        return (
            Texts(segments.data, boundaries),
            np.searchsorted(boundaries, segments.bounds[text_offsets]),
            np.diff(text_offsets) - 1,
        )

    def encoded_lengths(self, pretokens: list[bytes]) -> np.ndarray:
        words = [pretoken.decode() for pretoken in pretokens]
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pretokens)
        )


def count_pretokens(pretokens: Texts) -> pa.Table:
    """Count the occurrences of each pre-token that is short enough for the lookup table."""
    counts = pa.table(
        pc.value_counts(pretokens.to_arrow()).flatten(), schema=PRETOKEN_COUNT_SCHEMA
    )
    return counts.filter(pc.less_equal(pc.binary_length(counts["piece"]), _KEY_BYTES))


def merge_top_counts(partial_counts: Iterable[pa.Table], max_rows: int) -> pa.Table:
    """Merge count tables into at most ``max_rows`` rows, periodically pruning the rarest entries to bound memory."""

    def aggregate_top_k(rows: pa.Table, k: int) -> pa.Table:
        pretokens = pc.dictionary_encode(rows["piece"].combine_chunks())
        counts = np.bincount(
            pretokens.indices.to_numpy(), rows["count"].to_numpy()
        ).astype(np.int64)
        top_indices = np.argsort(-counts)[:k]
        return pa.table(
            [pretokens.dictionary.take(top_indices), counts[top_indices]],
            schema=PRETOKEN_COUNT_SCHEMA,
        )

    merged = PRETOKEN_COUNT_SCHEMA.empty_table()
    for partial in partial_counts:
        merged = pa.concat_tables([merged, partial.cast(PRETOKEN_COUNT_SCHEMA)])
        if len(merged) > 8 * max_rows:
            merged = aggregate_top_k(merged, 2 * max_rows)
    return aggregate_top_k(merged, max_rows)


def _build_lookup_keys(
    pretokens: Texts, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = pretokens.bounds[:-1]
    lengths = np.minimum(np.diff(pretokens.bounds), _KEY_BYTES + 1)
    heads = pack_prefix_bytes(pretokens.data, starts, lengths)
    tails = pack_prefix_bytes(
        pretokens.data, starts + 8, lengths - 8
    ) << 8 | lengths.astype(np.uint64)
    return (
        heads,
        tails,
        (mix(heads + tails * GOLDEN_GAMMA) & (num_slots - 1)).view(np.int64),
    )


class LengthTable(NamedTuple):
    """Direct-mapped hash table from pre-token to token count, with 17 bytes per slot and one probe per lookup."""

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, pretokens: pa.ChunkedArray, pre_tokenizer: PreTokenizer
    ) -> "LengthTable":
        """Build from pre-tokens in descending frequency order. On a collision, the rarer one falls back to the worker caches."""
        num_slots = 2 << len(pretokens).bit_length()
        heads, tails, hashed_slots = _build_lookup_keys(Texts.of(pretokens), num_slots)
        slots, first_indices = np.unique(hashed_slots, return_index=True)
        table = cls(
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint64),
            np.zeros(num_slots, np.uint8),
        )
        table.heads[slots], table.tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        table.lengths[slots] = pre_tokenizer.encoded_lengths(
            pretokens.take(first_indices).to_pylist()
        )
        return table

    def look_up(self, pretokens: Texts) -> np.ndarray:
        """Return each pre-token's token count, or 0 if it is not in the table."""
        heads, tails, slots = _build_lookup_keys(pretokens, len(self.lengths))
        return (
            self.lengths[slots]
            * ((self.heads[slots] == heads) & (self.tails[slots] == tails))
        ).astype(np.int64)


class TokenCounter:
    """Counts tokens using a shared lookup table, with a per-worker cache for misses. Spark reuses a broadcast instance across tasks."""

    def __init__(
        self, pre_tokenizer: PreTokenizer, table: LengthTable, cache_size: int
    ):
        self._splitter = pre_tokenizer
        self._table = table
        self._cache_size = cache_size
        self._cache: dict[bytes, int] = {}

    def _through_cache(self, pretokens: np.ndarray) -> np.ndarray:
        lengths = np.fromiter(
            map(self._cache.get, pretokens, repeat(0)), np.int64, len(pretokens)
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._splitter.encoded_lengths(pretokens[misses])
        if len(self._cache) + len(misses) > self._cache_size:
            self._cache.clear()
        self._cache.update(
            entry
            for entry in zip(pretokens[misses], lengths[misses].tolist())
            if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return lengths

    def count(self, texts: Texts) -> np.ndarray:
        pretokens, offsets, special_counts = self._splitter.split(texts)
        lengths = self._table.look_up(pretokens)
        misses = np.flatnonzero(lengths == 0)
        distinct = pc.dictionary_encode(pretokens.to_arrow().take(misses))
        lengths[misses] = self._through_cache(distinct.dictionary.to_numpy(False))[
            distinct.indices.to_numpy()
        ]
        return segment_sums(lengths, offsets) + special_counts
