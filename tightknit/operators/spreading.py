"""Propagate values along the edges of a block-partitioned graph, one hop at a time.

In each hop, vertices send their values to their mirrors, and the mirrors reply with the values
merged from their neighbours. Replies contain only deltas, and edges are never reshuffled.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tightknit.plans.blocks import (
    STATE_SENDER,
    Block,
    Blocks,
    pack,
    decode_messages,
    encode_messages,
)
from tightknit.plans.scratch import iterate

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PropagationSpec:
    """Defines how vertex values are propagated and how the output is computed from them.

    Attributes:
        columns: Names of the value columns stored for each vertex.
        merge: Combines two values. Must be idempotent.
        neutral: The identity element of ``merge``.
        measure: Computes metrics from a block's values (one row per vertex) after each hop.
        result: Builds the output rows from a block's vertices and its per-hop metrics.
        schema: Schema of the output rows.
    """

    columns: Sequence[str]
    merge: np.ufunc
    neutral: np.generic
    measure: Callable[[np.ndarray], np.ndarray]
    result: Callable[[np.ndarray, list[np.ndarray]], pa.Table]
    schema: str

    def run(self, blocks: Blocks, initial_values: DataFrame, hops: int) -> DataFrame:
        """Propagate ``initial_values``, keyed by ``vertex``; other vertices start as ``neutral``."""

        def run_hop(replies: DataFrame) -> DataFrame:
            return blocks.step(blocks.step(replies, self._pass_on), self._cross)

        initial_messages = blocks.step(
            blocks.dealt(initial_values, "vertex"), self._begin
        )
        replies = iterate(blocks.step(initial_messages, self._cross), run_hop, hops - 1)
        return blocks.step(replies, self._finish, self.schema)

    def _begin(self, block: Block, initial_values: pa.Table) -> pa.Table:
        values = self._blank(len(block.items))
        indices = np.searchsorted(block.items, initial_values["vertex"].to_numpy())
        values[indices] = np.column_stack(
            [initial_values[name].to_numpy() for name in self.columns]
        )
        return self._post(block, (values, []), values, block.copies, block.copy_cuts)

    def _cross(self, block: Block, messages: pa.Table) -> pa.Table:
        (_, (values, metrics)), *incoming = decode_messages(messages)
        mirror_values = self._blank(block.mirror_cuts[-1])
        for sender, (mask, updates) in incoming:
            mirror_values[
                block.mirror_cuts[sender] + np.flatnonzero(np.unpackbits(mask))
            ] = updates
        local_deltas = self._blank(len(values))
        slots = block.slots[0]
        for col in range(len(self.columns)):
            local = values[:, col].copy()
            mirrored = mirror_values[:, col].copy()
            to_local = mirrored[slots]
            to_mirrors = local[block.homes]
            self.merge.at(local, block.homes, to_local)
            self.merge.at(mirrored, slots, to_mirrors)
            local_deltas[:, col] = self._news(local, values[:, col])
            mirror_values[:, col] = self._news(mirrored, mirror_values[:, col])
        state = values, local_deltas, metrics
        return self._post(
            block,
            state,
            mirror_values,
            np.arange(len(mirror_values)),
            block.mirror_cuts,
        )

    def _pass_on(self, block: Block, messages: pa.Table) -> pa.Table:
        values, metrics = self._settled(block, messages)
        return self._post(
            block, (values, metrics), values, block.copies, block.copy_cuts
        )

    def _finish(self, block: Block, messages: pa.Table) -> pa.Table:
        return self.result(block.items, self._settled(block, messages)[1])

    def _settled(
        self, block: Block, messages: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        (_, (values, local_deltas, metrics)), *incoming = decode_messages(messages)
        values = self.merge(values, local_deltas)
        for sender, (mask, updates) in incoming:
            indices = block.copies[
                block.copy_cuts[sender] + np.flatnonzero(np.unpackbits(mask))
            ]
            values[indices] = self.merge(values[indices], updates)
        return values, [*metrics, self.measure(values)]

    def _post(
        self,
        block: Block,
        state: tuple,
        values: np.ndarray,
        indices: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        """Send each block the non-neutral values at its slice of ``indices``."""
        messages = [(block.number, STATE_SENDER, pack(state))]
        has_value = (values != self.neutral).any(axis=1)
        for receiver, chunk in enumerate(np.split(indices, offsets[1:-1])):
            payload = np.packbits(has_value[chunk]), values[chunk[has_value[chunk]]]
            messages.append((receiver, block.number, pack(payload)))
        return encode_messages(block.keys, messages)

    def _news(self, current: np.ndarray, previous: np.ndarray) -> np.ndarray:
        if self.merge is np.bitwise_or:
            return current ^ previous
        return np.where(current == previous, self.neutral, current)

    def _blank(self, num_vertices: int) -> np.ndarray:
        return np.full((num_vertices, len(self.columns)), self.neutral)
