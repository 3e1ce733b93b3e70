"""Request and response sides of the shuffle that detects duplicate windows across shards.

Each shard keys its windows by a hash (the ``name`` column) and partitions the keys into buckets, sending one row
per bucket. Each bucket responds with the positions of the keys it received more than once. Shards deduplicate
locally first, which limits skew: even the most frequent key reaches its bucket at most once per shard.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkledger.llm.kernels.hashing import mix
from inkledger.llm.kernels.ragged import to_list_array, run_offsets
from inkledger.llm.kernels.texts import Texts


class Shard(NamedTuple):
    """A batch of complete documents, sorted by ``doc_id`` (nulls last) and then by text ``fingerprint``."""

    number: int
    doc_ids: pa.ChunkedArray
    fingerprints: np.ndarray
    texts: Texts

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        table = table.sort_by([("doc_id", "ascending"), ("fingerprint", "ascending")])
        return cls(
            table["shard"][0].as_py(),
            table["doc_id"],
            table["fingerprint"].to_numpy(),
            Texts.of(table["text"]),
        )


def flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _first_occurrence_indices(key_columns: Sequence[np.ndarray]) -> np.ndarray:
    """For each entry, return the index of the first entry with the same key, which may span multiple columns."""
    order = np.argsort(key_columns[0])
    group_offsets = run_offsets(*(column[order] for column in key_columns))
    if len(key_columns) > 1 and len(group_offsets) > len(
        run_offsets(key_columns[0][order])
    ):
        order = np.lexsort(key_columns)
        group_offsets = run_offsets(*(column[order] for column in key_columns))
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, group_offsets[:-1]), np.diff(group_offsets)
    )
    return first_idx


def _flag_duplicates(
    entries: Mapping[str, np.ndarray], keep_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each key, and the entries to mark as duplicates."""
    first_idx = _first_occurrence_indices(
        [entries[column] for column in ("name", "check") if column in entries]
    )
    is_first = first_idx == np.arange(len(first_idx))
    is_duplicate = ~is_first
    if not keep_first:
        is_duplicate[first_idx[is_duplicate]] = True
    return is_first, is_duplicate


def build_bucket_requests(
    shard: Shard, entries: Mapping[str, np.ndarray], n_buckets: int, keep_first: bool
) -> pa.Table:
    """Build one request row per target bucket. The first also carries local duplicate positions in ``settled``."""
    is_first, is_duplicate = _flag_duplicates(entries, keep_first)
    unique_idx = np.flatnonzero(is_first)
    # Rotate the bucket order by shard number to spread the larger first rows across buckets and avoid skew.
    rotated_buckets = (
        (mix(entries["name"][unique_idx]) >> 1).view(np.int64) - shard.number
    ) % n_buckets
    bucket_order = np.argsort(
        rotated_buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    unique_idx, rotated_buckets = (
        unique_idx[bucket_order],
        rotated_buckets[bucket_order],
    )
    row_offsets = run_offsets(rotated_buckets)
    local_duplicates = entries["place"][is_duplicate]
    columns = {
        "bucket": (rotated_buckets[row_offsets[:-1]] + shard.number) % n_buckets,
        "shard": np.full(len(row_offsets) - 1, shard.number),
        "settled": to_list_array(
            local_duplicates, np.sign(row_offsets) * len(local_duplicates)
        ),
    }
    list_columns = {
        name: to_list_array(values[unique_idx].view(f"i{values.itemsize}"), row_offsets)
        for name, values in entries.items()
    }
    return pa.table(columns | list_columns)


def resolve_bucket_requests(requests: pa.Table, keep_first: bool) -> pa.Table:
    """Resolve a bucket's requests into one row per shard, listing the positions to mark as duplicates in ``places``.

    With ``keep_first``, the entry with the lowest ``doc_id`` and ``fingerprint`` for each key is left unmarked.
    """
    requests = requests.sort_by("shard")
    source_shards = requests["shard"].to_numpy()
    shard_ids = np.repeat(source_shards, pc.list_value_length(requests["place"]))
    order = np.arange(len(shard_ids))
    if keep_first:
        order = np.lexsort(
            [
                flatten_list_column(requests, "fingerprint"),
                flatten_list_column(requests, "doc_id"),
            ]
        )
    keys = {
        column: flatten_list_column(requests, column)[order]
        for column in ("name", "check")
        if column in requests.column_names
    }
    duplicate_idx = order[_flag_duplicates(keys, keep_first)[1]]
    shard_ids = np.concatenate(
        [
            shard_ids[duplicate_idx],
            np.repeat(source_shards, pc.list_value_length(requests["settled"])),
        ]
    )
    positions = np.concatenate(
        [
            flatten_list_column(requests, "place")[duplicate_idx],
            flatten_list_column(requests, "settled"),
        ]
    )
    shard_order = np.argsort(shard_ids, kind="stable")
    row_offsets = run_offsets(shard_ids[shard_order])
    return pa.table(
        {
            "shard": shard_ids[shard_order][row_offsets[:-1]],
            "places": to_list_array(positions[shard_order], row_offsets),
        }
    )
