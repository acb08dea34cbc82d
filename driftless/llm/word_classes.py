"""Exchange clustering (Kneser and Ney, 1993) on a distributed table of bigram counts.

The clustered items are *units*, identified by integer ids. Unit 0 marks text boundaries and is
the only member of class 0. The objective is the log-likelihood of a class bigram model, which up
to a constant is ``sum(f(M)) - 2 * sum(f(class sizes))`` for ``f(x) = x log x`` and class bigram
counts ``M``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftless.llm.tasks import broadcast_model, map_slices
from driftless.llm.words import mix64
from driftless.workspace import Workspace

# Counts are serialised as packed arrays because every pass rereads all of them.
PACKED_CONTEXTS_SCHEMA = "block int, contexts binary"

# Left and right neighbours are separate columns, so each step reads only the side it needs.
CONTEXT_SIDES_SCHEMA = "before binary, after binary"

# Number of buffered word or bigram counts at which a task merges them.
MERGE_THRESHOLD = 1 << 20

# Number of units whose neighbours are packed into one row.
UNITS_PER_ROW = 8192

# Number of units per batch when computing gains, chosen so the gains fit in the CPU cache.
UNITS_PER_STEP = 1024

Bigrams = tuple[np.ndarray, np.ndarray, np.ndarray]
KeyCounts = tuple[np.ndarray, np.ndarray]


class Clustering(NamedTuple):
    """The class assignment of each unit and the class bigram count matrix."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The objective that exchange clustering maximises."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


class _Neighbours(NamedTuple):
    """Sparse left or right neighbour counts for a set of units.

    ``units[i]`` has ``lengths[i]`` consecutive entries in ``neighbour`` and ``n``.
    """

    units: np.ndarray
    lengths: np.ndarray
    neighbour: np.ndarray
    n: np.ndarray

    def in_steps(self, unit_mask: np.ndarray) -> Iterator[_Neighbours]:
        """Split the units selected by ``unit_mask`` into batches of ``UNITS_PER_STEP``."""
        entry_mask = np.repeat(unit_mask, self.lengths)
        units = self.units[unit_mask]
        lengths = self.lengths[unit_mask]
        splits = np.arange(UNITS_PER_STEP, len(units), UNITS_PER_STEP)
        ends = np.cumsum(lengths)[splits - 1]
        entries = (
            np.split(values[entry_mask], ends) for values in (self.neighbour, self.n)
        )
        return map(
            _Neighbours, np.split(units, splits), np.split(lengths, splits), *entries
        )

    def by_class(
        self, unit_classes: np.ndarray, rows: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Sum counts into a matrix indexed by (the unit's entry in ``rows``, neighbour class)."""
        flat_idx = np.repeat(rows.astype(np.int64) * shape[1], self.lengths)
        flat_idx += unit_classes.take(self.neighbour)
        return np.bincount(flat_idx, self.n, shape[0] * shape[1]).reshape(shape)

    def repeats(self) -> np.ndarray:
        """Count how often each unit is its own neighbour."""
        idx = np.flatnonzero(self.neighbour == np.repeat(self.units, self.lengths))
        return np.bincount(
            self.units.searchsorted(self.neighbour[idx]), self.n[idx], len(self.units)
        )


def pack_bigrams(first: np.ndarray, second: np.ndarray) -> bytes:
    """Count the given unit pairs and serialise the counts for ``unpack_bigrams``."""
    return _pack(*np.unique(_encode_key(first, 1, second), return_counts=True))


def unpack_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Bigrams]:
    """Deserialise each value of the ``contexts`` column into (first, second, n) arrays."""
    return ((first, second, n) for first, _, second, n in _unpack(batches))


def pack_contexts(bigrams: Iterable[Bigrams], num_blocks: int) -> Iterator[dict]:
    """Pre-aggregate (first, second, n) arrays under both units, as ``PACKED_CONTEXTS_SCHEMA``."""

    def pack_blocks(keys: np.ndarray, n: np.ndarray) -> dict:
        block_ids = ((keys >> 32) % num_blocks).astype(np.min_scalar_type(num_blocks))
        order = np.argsort(block_ids, kind="stable")
        starts = _run_starts(block_ids[order])
        contexts = [_pack(keys[idx], n[idx]) for idx in np.split(order, starts[1:])]
        return {"block": block_ids[order[starts]], "contexts": contexts}

    def flush_both_directions(buffer: list[KeyCounts]) -> Iterator[dict]:
        keys, n = _sum_by_key(buffer)
        yield pack_blocks(keys, n)
        first, _, second = _key_parts(keys)
        order = np.argsort(keys := _encode_key(second, 0, first))
        keys, n = keys[order], n[order]
        yield pack_blocks(keys, n)

    buffer = []
    for first, second, n in bigrams:
        if len(n):
            buffer.append((_encode_key(first, 1, second), _downcast_counts(n)))
        if sum(len(n) for _, n in buffer) >= MERGE_THRESHOLD:
            yield from flush_both_directions(buffer)
    if buffer:
        yield from flush_both_directions(buffer)


def gather_contexts(
    packed_df: DataFrame, num_blocks: int, work: Workspace
) -> DataFrame:
    """Sum the partial counts from ``pack_contexts`` so each unit's neighbours are in one row."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, unmerged = [], 0
        for unit, follows, neighbour, n in _unpack(batches):
            buffer.append((_encode_key(unit, follows, neighbour), n))
            if (unmerged := unmerged + len(n)) >= max(
                2 * MERGE_THRESHOLD, len(buffer[0][0])
            ):
                buffer, unmerged = [_sum_by_key(buffer)], 0
        if buffer:
            keys, n = _sum_by_key(buffer)
            for start, end in pairwise(
                [*_run_starts(keys >> 32)[::UNITS_PER_ROW], len(keys)]
            ):
                yield _pack_sides(keys[start:end], n[start:end])

    merged_df = map_slices(
        packed_df.repartitionById(num_blocks, "block"),
        merge_counts,
        CONTEXT_SIDES_SCHEMA,
    )
    return work.store(merged_df, "contexts").coalesce(
        work.spark.sparkContext.defaultParallelism
    )


def exchange_clustering(
    contexts: DataFrame, units: int, classes: int, tolerance: float
) -> Clustering:
    """Cluster the units from ``gather_contexts``, holding only each unit's class in memory.

    Each pass evaluates every unit, in two random halves. Iteration stops when a pass improves
    the log-likelihood by at most ``tolerance`` nats per token.
    """
    initial = np.append(0, 1 + np.arange(units - 1) % classes).astype(
        np.min_scalar_type(classes)
    )
    best = _count_class_bigrams(contexts, initial, classes + 1)
    iteration = 0
    while True:
        prev_likelihood = best.log_likelihood
        iteration = iteration + 1
        for half in 0, 1:
            find_moves = partial(_best_moves, iteration, half)
            best = _apply_moves(
                contexts,
                best,
                _collect(contexts, find_moves, best, "unit int, target int"),
            )
        if (
            best.log_likelihood - prev_likelihood
            <= max(tolerance, 0) * best.transitions.sum()
        ):
            return best


def _apply_moves(
    contexts: DataFrame, current: Clustering, moves: pa.Table
) -> Clustering:
    """Apply moves that were all evaluated against the same class counts.

    Such moves can conflict, so the set is halved until the likelihood improves or none remain.
    """
    units, targets = (values.to_numpy() for values in moves.sort_by("unit").columns)
    while len(units):
        proposed = current.classes.copy()
        proposed[units] = targets
        candidate = _count_class_bigrams(contexts, proposed, len(current.transitions))
        if candidate.log_likelihood > current.log_likelihood:
            return candidate
        units, targets = units[1::2], targets[1::2]
    return current


def _encode_key(
    unit: np.ndarray, follows: np.ndarray | int, neighbour: np.ndarray
) -> np.ndarray:
    """Encode a unit, a neighbour and whether the neighbour follows the unit as one int64 key."""
    return (2 * unit.astype(np.int64) + follows) << 31 | neighbour


def _key_parts(keys: np.ndarray) -> list[np.ndarray]:
    low_bits = keys.astype(np.int32)
    return [(keys >> 32).astype(np.int32), low_bits < 0, low_bits & (1 << 31) - 1]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _sum_by_key(buffer: list[KeyCounts]) -> KeyCounts:
    """Return the sorted distinct keys and their summed counts. Clears ``buffer`` to free memory."""
    keys, n = map(np.concatenate, zip(*buffer, strict=True))
    buffer.clear()
    n = n[np.argsort(keys)]
    keys.sort()
    starts = _run_starts(keys)
    n = _downcast_counts(np.add.reduceat(n, starts, dtype=np.uint64))
    return keys[starts], n


def _to_bytes(**columns: np.ndarray | pa.Array) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _from_bytes(packed: pa.BinaryScalar) -> list[pa.Array]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_next_batch().columns


def _downcast_counts(n: np.ndarray) -> np.ndarray:
    return n.astype(np.min_scalar_type(n.max(initial=0)))


def _pack(keys: np.ndarray, n: np.ndarray) -> bytes:
    unit, follows, neighbour = _key_parts(keys)
    return _to_bytes(
        unit=unit, follows=follows, neighbour=neighbour, n=_downcast_counts(n)
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Deserialise each row into (unit, follows, neighbour, n) arrays, sorted by unit."""
    for batch in batches:
        for packed in batch["contexts"]:
            yield [
                values.to_numpy(zero_copy_only=False) for values in _from_bytes(packed)
            ]


def _pack_sides(keys: np.ndarray, n: np.ndarray) -> dict:
    """Build one ``CONTEXT_SIDES_SCHEMA`` row.

    Both sides list the same units, because every token has a left and a right neighbour.
    """
    unit, follows, neighbour = _key_parts(keys)

    def pack_side(idx: np.ndarray) -> bytes:
        starts = _run_starts(unit[idx])
        to_lists = partial(pa.LargeListArray.from_arrays, np.append(starts, len(idx)))
        return _to_bytes(
            units=unit[idx[starts]],
            neighbour=to_lists(neighbour[idx]),
            n=to_lists(_downcast_counts(n[idx])),
        )

    side_masks = {"before": ~follows, "after": follows}
    return {
        name: [pack_side(np.flatnonzero(mask))] for name, mask in side_masks.items()
    }


def _unpack_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Neighbours, ...]]:
    """Deserialise the selected ``CONTEXT_SIDES_SCHEMA`` columns of each row."""

    def unpack_side(packed: pa.BinaryScalar) -> _Neighbours:
        units, neighbour, n = _from_bytes(packed)
        arrays = units, n.value_lengths(), neighbour.values, n.values
        return _Neighbours(*(values.to_numpy() for values in arrays))

    for batch in batches:
        yield from zip(*(map(unpack_side, side) for side in batch.columns), strict=True)


def _collect(
    contexts: DataFrame, compute: Callable, state: object, returns: str
) -> pa.Table:
    """Broadcast ``state``, run ``compute`` on each task's unpacked contexts and collect results."""
    broadcast_state = broadcast_model(contexts.sparkSession, state)
    try:
        return map_slices(
            contexts,
            lambda rows: compute(broadcast_state.value, _unpack_sides(rows)),
            returns,
        ).toArrow()
    finally:
        broadcast_state.destroy()


def _count_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, size: int
) -> Clustering:
    """Count class bigrams. The count matrix has a fixed size, so task results are bounded."""

    def count_partition(
        unit_classes: np.ndarray, rows: Iterator[tuple[_Neighbours]]
    ) -> Iterator[dict]:
        transitions = np.zeros((size, size))
        for (after,) in rows:
            transitions += after.by_class(
                unit_classes, unit_classes[after.units], transitions.shape
            )
        yield {"n": transitions.ravel()}

    partial_counts = _collect(
        contexts.select("after"), count_partition, classes, "n double"
    )["n"].to_numpy()
    return Clustering(classes, partial_counts.reshape(-1, size, size).sum(axis=0))


def _best_moves(
    seed: int,
    half: int,
    current: Clustering,
    rows: Iterator[tuple[_Neighbours, _Neighbours]],
) -> Iterator[dict]:
    """Split the units into two random halves and yield the best improving moves for ``half``."""

    def find_batch_moves(before: _Neighbours, after: _Neighbours) -> np.ndarray:
        row_idx = np.arange(len(after.units))
        current_class = current.classes[after.units]
        shape = len(row_idx), len(current.transitions)
        counts = (
            side.by_class(current.classes, row_idx, shape) for side in (before, after)
        )
        gains = exchange_gains(
            current.transitions, current_class, *counts, after.repeats()
        )
        targets = 1 + gains[:, 1:].argmax(axis=1)
        # Keep the current class on ties, allowing for floating-point error.
        improves = gains[row_idx, targets] > gains[row_idx, current_class] + 1e-6
        return np.array([after.units[improves], targets[improves]])

    for before, after in rows:
        units = after.units
        mask = (units > 0) & (mix64(units.astype(np.uint64) + (seed << 32)) % 2 == half)
        unit, target = np.hstack(
            list(map(find_batch_moves, before.in_steps(mask), after.in_steps(mask)))
        )
        yield {"unit": unit, "target": target}


def exchange_gains(
    transitions: np.ndarray,
    current_class: np.ndarray | int,
    before: np.ndarray,
    after: np.ndarray,
    repeats: np.ndarray | float,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding a unit to each class.

    Gains are relative to the model with the unit removed from ``current_class``. ``before`` and
    ``after`` are its neighbour counts by class, including ``repeats`` occurrences of the unit
    itself. Accepts a batch with one unit per row; each is scored as if no other unit moved.
    """
    shape = before.shape
    classes = len(transitions)
    current_class = np.atleast_1d(current_class).astype(np.int64)
    before, after = (np.array(side, float, ndmin=2) for side in (before, after))
    unit_counts = after.sum(axis=1)
    current_idx = (np.arange(len(current_class)), current_class)
    before[current_idx] -= repeats
    after[current_idx] -= repeats
    gains = np.zeros(after.shape)
    current_gains = np.zeros(len(current_class))
    for counts, side, other_side in (transitions, after, before), (
        transitions.T,
        before,
        after,
    ):
        other_class_mask = side > 0
        other_class_mask[current_idx] = False
        flat_idx, rows, cols = _nonzero_indices(other_class_mask)
        added = side.take(flat_idx)
        # Most units share a few small counts, so compute logarithms once per (count, class) pair.
        uniques, codes = _factorize(added.astype(np.int64) * classes + cols)
        increments, neighbour = np.divmod(uniques, classes)
        deltas = (
            _x_log_x(counts.T[neighbour] + increments[:, None])
            - _x_log_x(counts.T)[neighbour]
        )
        deltas[np.arange(len(deltas)), neighbour] = 0
        _add_runs(gains, np.bincount(rows, minlength=len(current_class)), deltas, codes)
        base_counts = counts.take(current_class.take(rows) * classes + cols) - added
        current_gains += np.bincount(
            rows, _x_log_x_delta(base_counts, added), len(current_class)
        )
        rows = np.flatnonzero(added := side[current_idx])
        gains[rows] += _x_log_x_delta(
            counts.T[current_class[rows]] - other_side[rows], added[rows, None]
        )
    gains[current_idx] = current_gains

    intra_class = before + after + np.reshape(repeats, (-1, 1))
    current_intra = intra_class[current_idx]
    intra_class[current_idx] = 0
    flat_idx, _, cols = _nonzero_indices(intra_class > 0)
    gains.ravel()[flat_idx] += _x_log_x_delta(
        transitions.diagonal().take(cols), intra_class.take(flat_idx)
    )
    gains[current_idx] += _x_log_x_delta(
        transitions.diagonal()[current_class] - current_intra, current_intra
    )

    class_sizes = transitions.sum(axis=1)
    uniques, codes = _factorize(unit_counts.astype(np.int64))
    size_penalty = (2 * _x_log_x_delta(class_sizes, uniques[:, None])).take(
        codes, axis=0
    )
    size_penalty[current_idx] = 2 * _x_log_x_delta(
        class_sizes[current_class] - unit_counts, unit_counts
    )
    gains -= size_penalty
    return gains.reshape(shape)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat, row and column indices of the true elements, in row-major order."""
    flat_idx = np.flatnonzero(mask)
    rows = flat_idx // mask.shape[1]
    return flat_idx, rows, flat_idx - rows * mask.shape[1]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, avoiding a sort when the values are small."""
    if values.max(initial=0) > 8 * len(values):
        return np.unique(values, return_inverse=True)
    present = np.bincount(values) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1).take(values)


def _add_runs(
    sums: np.ndarray, lengths: np.ndarray, table: np.ndarray, indices: np.ndarray
) -> None:
    """Add to each row of ``sums``, in place, the ``table`` rows in its segment of ``indices``.

    Segments are sorted longest first, so the rows with terms left always form a contiguous slice.
    """
    order = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    sorted_sums = sums.take(order, axis=0)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    for offset, num_active in enumerate(active_counts.tolist()):
        sorted_sums[:num_active] += table.take(
            indices[offset:].take(starts[:num_active]), axis=0
        )
    sums[order] = sorted_sums


def _x_log_x_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + added) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(values, out=values), out=values)
