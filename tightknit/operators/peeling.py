"""Distributed peeling for k-core and k-truss decomposition.

*Items* are connected by *cells* (hyperedges): vertices by edges, or edges by triangles. An item's
*level* is the largest ``k`` for which it belongs to a set in which every item has at least ``k``
cells inside the set.

All levels are computed together by lowering upper bounds until convergence. A cell's level is the
minimum level of its items, and it *supports* the items at that level. An item's level is lowered
when it exceeds the number of supporting cells. Cells stay in their blocks and each item keeps a
histogram of its cells' levels, so a *pass* shuffles only the item and cell levels that decreased in
the previous pass.

Passes alone converge to the exact result, but they can end in long chains in which each decrement
triggers just one more. Such a *cascade* stays within one level and propagates through items with no
surplus support. If one of these items is lowered, so are those that share a cell with it. Their
connected components are therefore computed periodically, and any component that contains an item
with insufficient support is lowered in a single step.
"""

import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    length,
    monotonically_increasing_id,
    when,
)

from tightknit.functions.columns import total
from tightknit.operators.components import connected_components
from tightknit.plans.blocks import (
    STATE_SENDER,
    MESSAGE_SCHEMA,
    Block,
    Blocks,
    BucketedTable,
    pack,
    decode_messages,
    encode_messages,
)
from tightknit.plans.lookups import KeyProfile, with_group_totals
from tightknit.plans.scratch import Checkpoint, materialize

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_CELLS = 1_000_000
# Computing connected components costs about this many passes, so neither dominates the runtime.
_PASSES_PER_CASCADE = 5
# Unlike a pass, it also shuffles the cells, which costs one pass per this many cells, up to a cap.
_CELLS_PER_PASS = 5_000
_MAX_PASSES_PER_CASCADE = 300
# Maximum local iterations per pass. A block's remaining messages to itself wait for the next pass.
_ITERATIONS_PER_PASS = 3
# Sentinel sender ID for level decrements caused by a cascade.
_CASCADE = -2


def peel(
    cells: DataFrame, size: int, only_level: int | None = None, run_bits: int = 0
) -> DataFrame:
    """Compute ``item, level, backing`` for the items in the columns of ``cells``.

    Args:
        cells: One row per cell and one bigint column per member. The first column must not be
            heavily skewed, and any two items may share at most one cell.
        size: The number of cells.
        only_level: Return only the items that reach this level, which is cheaper to compute.
        run_bits: IDs that differ only in this many low bits are co-located.
    """
    peeling = _PeelingSteps(
        Blocks(cells, size, _BLOCK_CELLS, run_bits), size, only_level
    )
    cascade_interval = min(
        _PASSES_PER_CASCADE + size // _CELLS_PER_PASS, _MAX_PASSES_PER_CASCADE
    )
    is_state_row = F.col("sender") == STATE_SENDER
    state = Checkpoint(peeling.start())
    bytes_since_save = 0
    for num_passes in count(1):
        state_bytes_expr = total(when(is_state_row, length("data")))
        num_pending, state_bytes = state.rows.agg(
            count_if(~is_state_row), state_bytes_expr
        ).first()
        log.info("%d parcels unsettled after %d passes", num_pending, num_passes)
        if not num_pending:
            levels = state.replace(peeling.levels(state.rows).drop("size"))
            peeling.release()
            return levels.rows
        if num_passes % cascade_interval == 0:
            state.advance(lambda df: peeling.follow_cascades(df, cells))
        messages = state.rows
        bytes_since_save = bytes_since_save + state_bytes
        # A full snapshot takes about a byte per cell, so save one once the deltas have cost more.
        if bytes_since_save > size:
            messages = peeling.save(messages)
            bytes_since_save = 0
        state = state.replace(peeling.run_pass(messages))


class _PeelingSteps:
    """State transitions for peeling. Each state is a DataFrame of messages."""

    def __init__(self, blocks: Blocks, size: int, only_level: int | None):
        self._blocks, self._saved = blocks, None
        # A set of level k has more than k * k / 2 cells.
        self._range = (only_level or 1, only_level or isqrt(2 * size))

    def start(self) -> DataFrame:
        """Run the first pass, treating every item as just lowered to its initial upper bound."""
        return self.run_pass(self._blocks.nothing)

    def run_pass(self, state: DataFrame) -> DataFrame:
        """Propagate the latest level decreases to items that share a cell with a lowered item."""
        return self._step(state, _LevelCounts.run_pass)

    def levels(self, state: DataFrame) -> DataFrame:
        """Return ``item, level, backing, size`` for the items with a nonzero level."""
        return self._step(
            state, _LevelCounts.listed, "item long, level long, backing long, size long"
        )

    def save(self, state: DataFrame) -> DataFrame:
        """Persist a snapshot alongside the blocks and return the state without its deltas."""
        snapshot = self._step(state, _LevelCounts.packed, "block int, saved binary")
        previous, self._saved = self._saved, BucketedTable(snapshot, self._blocks.count)
        if previous:
            previous.release()
        return state.filter(F.col("sender") != STATE_SENDER)

    def follow_cascades(self, state: DataFrame, cells: DataFrame) -> DataFrame:
        """Add decrements for the items that the latest decreases cascade to within their level."""

        def encode_decrements(block: Block, table: pa.Table) -> pa.Table:
            indices = np.searchsorted(block.items, table["item"].to_numpy())
            return encode_messages(
                block.keys, [(block.number, _CASCADE, pack(indices))]
            )

        affected = _find_cascading_items(cells, materialize(self.levels(state)))
        return state.union(
            self._blocks.step(self._blocks.dealt(affected, "item"), encode_decrements)
        )

    def release(self) -> None:
        """Release the stored blocks and snapshot."""
        self._blocks.release()
        if self._saved:
            self._saved.release()

    def _step(
        self, state: DataFrame, func: Callable, schema: str = MESSAGE_SCHEMA
    ) -> DataFrame:
        min_level, max_level = self._range

        def process_block(block: Block, messages: pa.Table) -> pa.Table:
            return func(
                _LevelCounts(block, decode_messages(messages), min_level, max_level)
            )

        return self._blocks.step(state, process_block, schema, self._saved)


class _LevelCounts:
    """A block's levels within one task. Levels below ``min_level`` are set to 0.

    Each item has a histogram of its cells' levels, clipped to its own level. Between passes, a
    block keeps only the delta from its last ``saved`` snapshot.
    """

    def __init__(
        self, block: Block, messages: Sequence[tuple], min_level: int, max_level: int
    ):
        self._block = block
        self._least = min_level
        self._most = max_level
        degrees = block.strengths.astype(np.int64)
        bounds = np.where(degrees < min_level, 0, np.minimum(degrees, max_level))
        self._starts = np.cumsum(bounds + 1) - bounds - 1
        offsets = np.cumsum([len(degrees), block.mirror_cuts[-1], (bounds + 1).sum()])
        self._is_new = not hasattr(block, "saved")
        if self._is_new:
            block.saved = np.zeros(
                offsets[2], np.int32 if degrees.max(initial=0) < 2**31 else np.int64
            )
            block.saved[: offsets[0]], block.saved[offsets[0] : offsets[1]] = (
                bounds,
                max_level,
            )
            block.saved[offsets[1] + self._starts + bounds] = degrees
        self._numbers = block.saved.copy()
        self._levels, self._mirrors, self._counts = np.split(self._numbers, offsets[:2])
        self._news = [message for message in messages if message[0] != STATE_SENDER]
        for gaps, values in (
            payload for sender, payload in messages if sender == STATE_SENDER
        ):
            self._numbers[np.cumsum(gaps)], self._is_new = values, False

    def run_pass(self) -> pa.Table:
        """Process incoming messages and return the state delta and outgoing messages."""
        block_id = self._block.number
        incoming = self._news
        outgoing = []
        for iteration in range(1, _ITERATIONS_PER_PASS + 1):
            if not (incoming or self._is_new):
                break
            updates, incoming = dict(self._turn(incoming)), []
            if block_id in updates and iteration < _ITERATIONS_PER_PASS:
                incoming = [(block_id, updates.pop(block_id))]
            outgoing += [
                (dst, block_id, pack(payload)) for dst, payload in updates.items()
            ]
        changed = np.flatnonzero(self._numbers != self._block.saved)
        delta = pack(
            (np.diff(changed, prepend=0).astype(np.int32), self._numbers[changed])
        )
        return encode_messages(
            self._block.keys, [(block_id, STATE_SENDER, delta), *outgoing]
        )

    def listed(self) -> pa.Table:
        """Return one row per item with a nonzero level."""
        values = (
            self._levels,
            self._counts[self._starts + self._levels],
            self._block.strengths,
        )
        columns = [
            col[self._levels > 0].astype(np.int64)
            for col in (self._block.items, *values)
        ]
        return pa.table(columns, names=["item", "level", "backing", "size"])

    def packed(self) -> pa.Table:
        """Serialize the block's full state into a single row."""
        key = self._block.keys[[self._block.number]]
        return pa.table({"block": key, "saved": [pack(self._numbers)]})

    def _turn(self, messages: Sequence[tuple]) -> Iterator[tuple[int, tuple]]:
        """Run one local iteration and yield an update for each affected block.

        An update holds the decreased levels of that block's mirrors and of its items' cells.
        """
        block = self._block
        levels = self._levels
        mirrors = self._mirrors
        prev_levels = levels.copy()
        limits = levels.copy()
        old = self._floors()
        if self._is_new:
            old.fill(self._most)
        for sender, payload in messages:
            if sender == _CASCADE:
                limits[payload] -= 1
                continue
            (mirror_gaps, mirror_levels), (item_gaps, *count_updates) = payload
            np.minimum.at(
                mirrors,
                block.mirror_cuts[sender] + np.cumsum(mirror_gaps),
                mirror_levels,
            )
            self._move(
                block.copies[block.copy_cuts[sender] + np.cumsum(item_gaps)],
                *count_updates,
            )
        new = self._floors()
        changed = np.flatnonzero(new < old)
        self._move(
            block.homes[changed],
            old[changed],
            new[changed],
            np.ones(len(changed), levels.dtype),
        )
        self._drop(limits)
        new = np.minimum(new, levels[block.homes])

        # A cell only changes an item's histogram if its level is below the item's level.
        changed = np.flatnonzero(new < old)
        slots, old, new = np.broadcast_arrays(
            block.slots[:, changed], old[changed], new[changed]
        )
        needs_update = new < mirrors[slots]
        shape = (len(mirrors) + 1, self._most + 1, self._most + 1)
        keys = np.ravel_multi_index(
            (slots[needs_update], old[needs_update], new[needs_update]), shape
        )
        keys, counts = np.unique(keys, return_counts=True)
        count_updates = _delta_encode_by_block(
            block.mirror_cuts, *np.unravel_index(keys, shape), counts
        )
        stale_copies = np.flatnonzero(
            ((levels < prev_levels) | self._is_new)[block.copies]
        )
        level_updates = _delta_encode_by_block(
            block.copy_cuts, stale_copies, levels[block.copies[stale_copies]]
        )
        self._is_new = False
        for dst, payload in enumerate(zip(level_updates, count_updates)):
            if payload[0].size or payload[1].size:
                yield dst, payload

    def _floors(self) -> np.ndarray:
        min_mirror_levels = self._mirrors.take(self._block.slots).min(axis=0)
        return np.minimum(self._levels.take(self._block.homes), min_mirror_levels)

    def _move(
        self, items: np.ndarray, old: np.ndarray, new: np.ndarray, counts: np.ndarray
    ) -> None:
        starts = self._starts[items]
        levels = self._levels[items]
        np.subtract.at(self._counts, starts + np.minimum(old, levels), counts)
        np.add.at(self._counts, starts + np.minimum(new, levels), counts)

    def _drop(self, limits: np.ndarray) -> None:
        """Lower each item's level to the h-index of its cells' levels, capped at its limit."""
        levels, counts = self._levels, self._counts
        items = np.flatnonzero(
            np.minimum(counts[self._starts + levels], limits) < levels
        )
        starts = self._starts[items]
        lengths = levels[items] + 1
        offsets = np.cumsum(lengths) - lengths
        bins = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        indices = np.repeat(starts, lengths) + bins
        prefix_sums = np.cumsum(counts[indices])
        support = (
            np.repeat(prefix_sums[offsets + lengths - 1], lengths)
            - prefix_sums
            + counts[indices]
        )
        h_index = np.maximum.reduceat(np.minimum(support, bins), offsets)
        new_levels = np.minimum(h_index, limits[items])
        new_levels[new_levels < self._least] = 0
        counts[indices[bins > np.repeat(new_levels, lengths)]] = 0
        counts[starts + new_levels], levels[items] = (
            support[offsets + new_levels],
            new_levels,
        )


def _delta_encode_by_block(
    offsets: np.ndarray, indices: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Split sorted indices and their values at ``offsets``, delta-encoding each block's indices."""
    starts = offsets[np.searchsorted(offsets, indices, "right") - 1]
    gaps = np.minimum(np.diff(indices, prepend=0), indices - starts)
    return np.split(
        np.array([gaps, *values], np.int32), np.searchsorted(indices, offsets[1:-1]), 1
    )


def _find_cascading_items(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each ``item`` linked to an under-supported item via items with no surplus support."""
    members = cells.columns
    profile = KeyProfile(levels, "size", "item")
    cell_level = least(*(f"level_{member}" for member in members))
    supported = array(
        *(when(F.col(f"level_{name}") == cell_level, F.col(name)) for name in members)
    )
    incidences = materialize(
        profile.lookup(cells, levels.select("item", "level"), *members)
        .withColumn("cell", monotonically_increasing_id())
        .select("cell", cell_level.alias("level"), explode(supported).alias("item"))
        .dropna()
    )
    support_counts = (
        incidences.groupBy("item", "level").count().filter("count <= level")
    )
    critical_items = materialize(
        support_counts.select("item", expr("count < level").alias("short"))
    )
    edges = materialize(
        profile.join(incidences, critical_items, "item", "semi")
        .groupBy("cell")
        .agg(F.min("item").alias("a"), collect_list("item").alias("chained"))
        .select("a", explode("chained").alias("b"))
        .filter("a < b")
    )
    components = materialize(
        connected_components(edges)
        .toDF("item", "component")
        .join(critical_items, "item")
    )
    flagged = with_group_totals(
        components, profile.count, "component", bool_or("short").alias("falls")
    )
    return flagged.filter("falls").select("item")
