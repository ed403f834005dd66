"""An index of the serial numbers and row numbers already used in a warehouse.

Merges and streams query this narrow table instead of the fact table. They read only the hash
buckets that contain their keys and use a broadcast join against the stored keys. A batch with too
many keys to pass through the driver falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod

from yieldline.operators.checks import key_values, union_by_name
from yieldline.plans.loading.cleaning import DUPLICATE_SERIAL, KeyHistory, has_reason
from yieldline.schema import REJECTS, TESTS, Table
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse, partition_expr

# ``kept`` is false for the serial number of a unit whose first row was rejected.
USED_KEYS = Table(
    "used_keys",
    {"key_name": "string", "key_value": "string", "kept": "boolean"},
    bucket_of="key_value",
)

MAX_BROADCAST_BYTES = 64 << 20

# Every broadcast passes through the driver, so the total size of a lookup's blocks is capped too.
MAX_LOOKUP_BYTES = 128 << 20

_INDEXED_MARKER = "keys_indexed"
_BYTES_PER_KEY = 64


def build_key_rows(tests: DataFrame, rejects: DataFrame) -> DataFrame:
    """Build the index rows for new tests and rejects."""
    accepted = key_values(tests, {key: col(key) for key in TESTS.unique})
    non_duplicate_rejects = rejects.filter(~has_reason(DUPLICATE_SERIAL))
    rejected = key_values(
        non_duplicate_rejects, {"serial_number": col("serial_number")}
    )
    return accepted.withColumn("kept", lit(True)).union(
        rejected.withColumn("kept", lit(False))
    )


def invalidate(warehouse: Warehouse) -> None:
    """Force the next lookup to rebuild the index, as it does after a fact table overwrite."""
    warehouse.marks(TESTS).pop(_INDEXED_MARKER, None)


def look_up_used_keys(
    warehouse: Warehouse, rows: DataFrame, kept_only: bool = False
) -> KeyHistory:
    """Return used serial numbers and row numbers for the caller to join against ``rows``.

    A small batch gets only its matching keys. A large batch gets all keys with a sort-merge join
    hint: prefiltering would need the same shuffle as the caller's join, and the matches would then
    be broadcast.
    """
    if _INDEXED_MARKER not in warehouse.marks(TESTS):
        warehouse.replace(
            {USED_KEYS: build_key_rows(*map(warehouse.read_or_empty, (TESTS, REJECTS)))}
        )
        warehouse.marks(TESTS)[_INDEXED_MARKER] = 1

    lookup_keys = key_values(rows, {key: col(key) for key in TESTS.unique})
    if _can_broadcast(rows, lookup_keys):
        stored_keys = _broadcast_lookup(warehouse, lookup_keys)
    else:
        stored_keys = warehouse.read(USED_KEYS).hint("merge")
    used_keys = stored_keys.filter(col("kept") | lit(not kept_only))

    def select_key_values(key: str) -> DataFrame:
        key_rows = used_keys.filter(col("key_name") == key)
        return key_rows.select(col("key_value").try_cast(TESTS.columns[key]).alias(key))

    return KeyHistory(
        select_key_values("serial_number"), select_key_values("source_row_number")
    )


def _key_bytes() -> Column:
    return octet_length("key_value") + _BYTES_PER_KEY


def _can_broadcast(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether the keys of ``rows`` are small enough to broadcast.

    The row count is checked first to rule out a large batch without measuring its keys.
    """
    if rows.count() * len(TESTS.unique) * _BYTES_PER_KEY > MAX_LOOKUP_BYTES:
        return False
    return (keys.agg(F.sum(_key_bytes())).first()[0] or 0) <= MAX_LOOKUP_BYTES


def _broadcast_lookup(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Return the index rows that match a small set of ``keys``, without shuffling the index."""
    matches = [warehouse.read(USED_KEYS, ())]
    for buckets, block in _split_broadcast_blocks(materialize(keys.distinct())):
        stored = warehouse.read(USED_KEYS, buckets)
        matches.append(
            materialize(stored.join(broadcast(block), block.columns, "left_semi"))
        )
    return union_by_name(*matches)


def _split_broadcast_blocks(keys: DataFrame) -> Iterator[tuple[list[str], DataFrame]]:
    """Split distinct keys, by their measured size, into blocks small enough to broadcast.

    A block is either a group of whole buckets or an even hash split of one bucket. Yields each
    block's bucket names and keys.
    """
    bucket = partition_expr(USED_KEYS)
    size = _key_bytes()
    bucket_sizes = dict(keys.groupBy(bucket).agg(F.sum(size)).collect())
    bucket_names = sorted(bucket_sizes)
    max_size = max(bucket_sizes.values(), default=1)
    buckets_per_block = max(MAX_BROADCAST_BYTES // max_size, 1)
    num_splits = ceil(max_size / MAX_BROADCAST_BYTES)
    for start in range(0, len(bucket_names), buckets_per_block):
        buckets = bucket_names[start : start + buckets_per_block]
        for split in range(num_splits):
            in_block = bucket.isin(buckets) & (
                pmod(F.hash("key_value"), num_splits) == split
            )
            yield buckets, keys.filter(in_block)
