"""Rows packed into blocks of NumPy arrays, for iterative training that repeatedly scans and updates them.

This is the library's only use of an RDD: training runs hundreds of short scans, and planning a query for each
would take longer than running it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from calibrant.session import get_shared_folder

Block = dict[str, Any]

FAN_IN = 128
DRIVER_BYTES = 32 * 2**20
BLOCK_ROWS = 250_000
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 2_000_000
# Recomputing a lost block takes one Python worker for each block update since the last checkpoint.
SCANS_PER_CHECKPOINT = 10


class Scanner(Protocol):
    """The update and aggregation callbacks for a scan. ``request`` is plain data describing what to compute."""

    def advance(self, request: Any, block: Block) -> Block:
        """Return the updated block, which is used in this scan and later ones."""

    def pieces(self, request: Any, block: Block) -> Iterable[tuple[int, Any]]:
        """Return the updated block's partial aggregates as key-value pairs."""

    def merge(self, one: Any, other: Any) -> Any:
        """Merge two partial aggregates with the same key."""

    def finish(self, request: Any, key: int, piece: Any) -> Any:
        """Convert a key's fully merged aggregate into the result for the driver."""


class RowBlocks:
    """A cached RDD of row blocks. Blocks lost with an executor are recomputed from the last checkpoint."""

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        to_block: Callable[[pa.RecordBatch], Block],
        scanner: Scanner,
        min_partition_rows: int = MIN_PARTITION_ROWS,
    ):
        """Repartition the rows evenly and convert them with ``to_block`` in batches of about ``BLOCK_ROWS``."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"packed": [pickle.dumps(to_block(batch))]})
                for batch in _coalesce_batches(batches)
            )

        get_shared_folder(rows.sparkSession)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            2,
            min(n_cores, n_rows // min_partition_rows),
            math.ceil(n_rows / MAX_PARTITION_ROWS),
        )
        serialized_df = rows.repartition(n_partitions).mapInArrow(
            serialize_blocks, "packed binary"
        )
        self._blocks = self._cached = serialized_df.rdd.map(
            lambda row: pickle.loads(row.packed)
        )
        self._scanner = scanner
        self._shipped = _PickledOnce(scanner)
        self._n_partitions = n_partitions
        self._most_tasks = max(n_cores, n_partitions)
        self._n_scans = 0

    def scan(
        self,
        request: Any,
        n_keys: int,
        update_blocks: bool = True,
        n_bytes: int | None = None,
    ) -> list:
        """Update every block and return the scanner's result for each key in ``range(n_keys)`` that has data.

        If ``update_blocks`` is false, the scan is read-only. Partial aggregates are merged by tree reduction, so no
        task receives more than ``FAN_IN`` per key. If their total size across all keys stays constant under merging,
        pass it as ``n_bytes``: the final merge then runs on the driver as soon as its input fits in ``DRIVER_BYTES``.
        """
        scanner = self._shipped
        previous_rdd = self._cached
        if update_blocks:
            self._advance(request)

        def compute_partials(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterable[tuple[int, Any]]:
            partials = (
                entry for block in blocks for entry in scanner.pieces(request, block)
            )
            partials = _merged(scanner, partials).items() if n_bytes else partials
            return ((partition_id * n_keys + key, value) for key, value in partials)

        def rekey_to_parent_group(entry: tuple[int, Any]) -> tuple[int, Any]:
            group, key = divmod(entry[0], n_keys)
            return group // FAN_IN * n_keys + key, entry[1]

        partials_rdd, n_groups = (
            self._cached.mapPartitionsWithIndex(compute_partials),
            self._n_partitions,
        )
        while n_groups > max(1, DRIVER_BYTES // n_bytes if n_bytes else 1):
            n_groups = math.ceil(n_groups / FAN_IN)
            n_tasks = min(n_groups * n_keys, self._most_tasks)
            partials_rdd = partials_rdd.map(rekey_to_parent_group).reduceByKey(
                lambda *pair: scanner.merge(*pair), n_tasks
            )
        if n_bytes:
            totals = _merged(
                self._scanner,
                (
                    (group_key % n_keys, value)
                    for group_key, value in partials_rdd.collect()
                ),
            )
            results = [
                self._scanner.finish(request, *entry) for entry in totals.items()
            ]
        else:
            results = partials_rdd.map(
                lambda entry: scanner.finish(request, *entry)
            ).collect()
        if update_blocks:
            previous_rdd.unpersist()
        return results

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._cached.unpersist()

    def _advance(self, request: Any) -> None:
        scanner = self._shipped
        updated_rdd = self._blocks.map(lambda block: scanner.advance(request, block))
        # Blocks are already pickled. Any other storage level would compress them, then decompress them on every scan.
        self._blocks = self._cached = updated_rdd.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if self._n_scans % SCANS_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()
            # A union holds no Python reference to earlier scans, so Spark can clean up their files.
            self._blocks = updated_rdd.context.union([updated_rdd])
        self._n_scans += 1


class _PickledOnce:
    """A wrapper that unpickles as the wrapped value. Re-pickling its code for every scan would slow short scans."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _merged(scanner: Scanner, partials: Iterable[tuple[int, Any]]) -> dict[int, Any]:
    merged = {}
    for key, value in partials:
        merged[key] = scanner.merge(merged[key], value) if key in merged else value
    return merged


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
