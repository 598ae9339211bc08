"""Louvain local moves on a graph that is partitioned into blocks once.

Each iteration takes three exchanges of serialized arrays. Vertices send their strength to the block
that owns their community and receive its volume in response. Each vertex then sends its community
and that volume to the blocks that contain an active neighbour.

No block holds all the arcs of a hub. Instead, its neighbours send their edge weight to the hub
along with their strength, and the blocks that own the communities forward only the best candidate
moves and the hub's current community.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tightknit.plans.blocks import (
    STATE_SENDER,
    MESSAGE_SCHEMA,
    Block,
    owners,
    pack,
    decode_messages,
    encode_messages,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIE_BREAK = 1e-6
MOVES_SCHEMA = f"{MESSAGE_SCHEMA}, gain double, standing double"

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_HASH_SEED = 42


@dataclass(frozen=True)
class LocalMoveSteps:
    """Local move steps over blocks of arcs. A hub's outgoing arcs are limited to those to hubs.

    Attributes:
        weight: Total weight of all arcs.
        hubs: Hub vertex IDs in ascending order.
        hub_strengths: Total weight of each hub's arcs.
        seed: Random seed for splitting the vertices into two halves.
    """

    weight: float
    hubs: np.ndarray
    hub_strengths: np.ndarray
    seed: int

    def introduce(self, block: Block, vertices: pa.Table) -> pa.Table:
        """Store the ``strength`` of each ``vertex`` and notify each block of its hub mirrors."""
        mirror_ids = np.split(block.items[block.copies], block.copy_cuts[1:-1])
        hub_indices = (np.flatnonzero(np.isin(ids, self.hubs)) for ids in mirror_ids)
        strength = vertices.sort_by("vertex")["strength"].to_numpy()
        return _post(
            block,
            strength,
            [(idx, ids[idx]) for ids, idx in zip(mirror_ids, hub_indices)],
        )

    def begin(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Assign each vertex to a singleton community."""
        (_, strength), *messages = decode_messages(parcels)
        slots, ids = _concat_parts(
            (block.mirror_cuts[sender] + idx, ids) for sender, (idx, ids) in messages
        )
        state = {
            "strength": strength,
            "community": block.items,
            "hub_mirrors": (slots, ids),
        }
        return self._report(block, state, 0)

    def total(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Reply with the volumes of this block's communities and the candidate moves for hubs."""
        (_, state), *messages = decode_messages(parcels)
        senders, (partials, hub_weights, requests) = dict(messages), zip(
            *dict(messages).values()
        )
        labels, strengths = _concat_parts(partials)
        labels, inverse = np.unique(labels, return_inverse=True)
        volumes = np.bincount(inverse, strengths).astype(np.int64)
        hub, community, edge_weight, is_current = _concat_parts(hub_weights)
        volume = volumes[np.searchsorted(labels, community)]
        candidates = _aggregate_offers(hub, community, edge_weight, is_current, volume)
        score, priority = self._judge(candidates, self.hub_strengths)
        keep_mask = candidates[3].copy()
        keep_mask[_argmax_per_vertex(candidates[0], score)] = keep_mask[
            _argmax_per_vertex(candidates[0], priority)
        ] = True
        hub, *hub_fields = (values[keep_mask] for values in candidates)
        by_owner = _partition_by_block(
            block, self.hubs[hub], self.hubs[hub], *hub_fields
        )
        offsets = np.cumsum([len(sender_labels) for sender_labels, _ in partials])[:-1]
        sender_volumes = dict(zip(senders, np.split(volumes[inverse], offsets)))
        replies = [
            (sender_volumes.get(dst, volumes[:0]), moves)
            for dst, moves in enumerate(by_owner)
        ]
        return _post(block, (state, dict(zip(senders, requests))), replies)

    def announce(self, block: Block, parcels: pa.Table) -> pa.Table:
        """Send the community and its volume to each requested mirror."""
        (_, (state, requests)), *messages = decode_messages(parcels)
        replies, candidates = zip(*dict(messages).values())
        labels, inverse = np.unique(state["community"], return_inverse=True)
        volumes = np.empty(len(labels), np.int64)
        volumes[np.argsort(owners(labels, len(block.keys)), kind="stable")] = (
            np.concatenate(replies)
        )
        updates = []
        for dst, mirrored in enumerate(np.split(block.copies, block.copy_cuts[1:-1])):
            if len(mirrored):
                mirrored = mirrored[
                    np.unpackbits(requests[dst], count=len(mirrored)).view(bool)
                ]
            updates.append((labels[inverse[mirrored]], volumes[inverse[mirrored]]))
        return _post(
            block, (state, volumes[inverse], _concat_parts(candidates)), updates
        )

    def move(self, iteration: int, block: Block, parcels: pa.Table) -> pa.Table:
        """Move the active half and return the next iteration's messages in ``MOVES_SCHEMA``."""
        (_, (state, volume, (hub, *hub_fields))), *messages = decode_messages(parcels)
        arc_idx, is_requested = self._listening(block, iteration)
        update_idx = (np.cumsum(is_requested) - 1)[block.slots[0, arc_idx]]
        labels, volumes = (
            values[update_idx] for values in _concat_parts(dict(messages).values())
        )
        local_idx = np.arange(len(volume))
        current_mask = np.ones(len(volume), bool)
        current = (
            local_idx,
            state["community"],
            np.zeros_like(local_idx),
            current_mask,
            volume,
        )
        adjacent = (
            block.homes[arc_idx],
            labels,
            block.weights[arc_idx],
            update_idx < 0,
            volumes,
        )
        candidates = _aggregate_offers(
            *_concat_parts(
                [current, adjacent, (np.searchsorted(block.items, hub), *hub_fields)]
            )
        )
        vertex, community, _, is_current, _ = candidates
        score, priority = self._judge(candidates, state["strength"])
        contribution = score[is_current].sum() / self.weight
        gain = (
            2
            * (score[_argmax_per_vertex(vertex, score)] - score[is_current]).sum()
            / self.weight
        )
        state["community"] = community[_argmax_per_vertex(vertex, priority)]
        outgoing = self._report(block, state, iteration + 1)
        is_state_row = outgoing["sender"].to_numpy() == STATE_SENDER
        outgoing = outgoing.append_column("gain", [is_state_row * gain])
        return outgoing.append_column("standing", [is_state_row * contribution])

    def _report(self, block: Block, state: dict, iteration: int) -> pa.Table:
        community, (slots, ids) = state["community"], state["hub_mirrors"]
        labels, inverse = np.unique(community, return_inverse=True)
        strengths = np.bincount(inverse, state["strength"]).astype(np.int64)
        slot_to_hub = np.full(block.mirror_cuts[-1], -1)
        slot_to_hub[slots] = np.where(
            self._may_move(ids, iteration), np.searchsorted(self.hubs, ids), -1
        )
        arc_idx = np.flatnonzero(slot_to_hub[block.slots[0]] >= 0)
        hub_idx = slot_to_hub[block.slots[0, arc_idx]]
        adjacent = (
            hub_idx,
            community[block.homes[arc_idx]],
            block.weights[arc_idx],
            hub_idx < 0,
        )
        local_hubs = np.flatnonzero(np.isin(block.items, self.hubs))
        current = (
            np.searchsorted(self.hubs, block.items[local_hubs]),
            community[local_hubs],
            0 * local_hubs,
            local_hubs >= 0,
        )
        hub_weights = _aggregate_offers(*_concat_parts([adjacent, current]))
        requests = map(
            np.packbits,
            np.split(self._listening(block, iteration)[1], block.mirror_cuts[1:-1]),
        )
        payloads = zip(
            _partition_by_block(block, labels, labels, strengths),
            _partition_by_block(block, hub_weights[1], *hub_weights),
            requests,
        )
        return _post(block, state, list(payloads))

    def _listening(self, block: Block, iteration: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc indices of active non-hub vertices and a mask of their target mirrors."""
        is_active = self._may_move(block.items, iteration) & ~np.isin(
            block.items, self.hubs
        )
        arc_idx = np.flatnonzero(is_active[block.homes] & (block.weights > 0))
        is_requested = np.zeros(block.mirror_cuts[-1], bool)
        is_requested[block.slots[0, arc_idx]] = True
        return arc_idx, is_requested

    def _may_move(self, ids: np.ndarray, iteration: int) -> np.ndarray:
        sweep, half = divmod(iteration, 2)
        return (_uniform(self.seed, ids, np.int32([sweep])) >= 0.5) == half

    def _judge(
        self, candidates: tuple, strengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate move's modularity score, before and after tie-breaking."""
        vertex, community, edge_weight, is_current, volume = candidates
        strength = strengths[vertex]
        score = edge_weight - strength / self.weight * (volume - is_current * strength)
        return score, score + TIE_BREAK * np.where(
            is_current, 1, _uniform(0, community)
        )


def placement(block: Block, parcels: pa.Table) -> pa.Table:
    """Extract the ``vertex, community`` assignment from a block's state after a move."""
    return pa.table(
        {
            "vertex": block.items,
            "community": decode_messages(parcels)[0][1]["community"],
        }
    )


def _post(block: Block, state: object, payloads: list) -> pa.Table:
    messages = (
        (dst, block.number, pack(payload)) for dst, payload in enumerate(payloads)
    )
    return encode_messages(
        block.keys, [(block.number, STATE_SENDER, pack(state)), *messages]
    )


def _concat_parts(parts) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts)))


def _partition_by_block(
    block: Block, ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple]:
    """Partition the columns by the block that owns each of the ``ids``, in block order."""
    block_ids = owners(ids, len(block.keys))
    order = np.argsort(block_ids, kind="stable")
    offsets = np.searchsorted(block_ids[order], range(1, len(block.keys)))
    return zip(*(np.split(values[order], offsets) for values in columns))


def _aggregate_offers(
    vertex: np.ndarray,
    community: np.ndarray,
    weight: np.ndarray,
    is_current: np.ndarray,
    *extra_cols,
) -> tuple[np.ndarray, ...]:
    """Group and sort candidate moves by vertex and community, summing their edge weights."""
    labels, inverse = np.unique(community, return_inverse=True)
    keys = vertex.astype(np.int64) * len(labels) + inverse
    order = np.argsort(keys)
    starts = _starts(keys[order])
    first_idx = order[starts]
    aggs = np.add.reduceat(weight[order], starts), np.logical_or.reduceat(
        is_current[order], starts
    )
    return (
        vertex[first_idx],
        community[first_idx],
        *aggs,
        *(values[first_idx] for values in extra_cols),
    )


def _argmax_per_vertex(vertex: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each contiguous group of equal vertices."""
    starts = _starts(vertex)
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(vertex))
    )
    max_idx = np.flatnonzero(values == group_max)
    return max_idx[_starts(vertex[max_idx])]


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _uniform(seed: int, *values: np.ndarray) -> np.ndarray:
    """Reproduce ``functions.draws.uniform`` by chaining XXH64 over 32- and 64-bit integers."""

    def rotate_left(bits: np.ndarray, num_bits: int) -> np.ndarray:
        return bits << num_bits | bits >> 64 - num_bits

    (p1, p2, p3, p4, p5), acc = _XXH64_PRIMES, np.uint64([_HASH_SEED])
    for value in (np.int32([seed]), *values):
        acc, bits = acc + p5 + value.itemsize, value.view(f"u{value.itemsize}").astype(
            np.uint64
        )
        if value.itemsize == 4:
            acc = rotate_left(acc ^ bits * p1, 23) * p2 + p3
        else:
            acc = rotate_left(acc ^ rotate_left(bits * p2, 31) * p1, 27) * p1 + p4
        for shift, factor in ((33, p2), (29, p3), (32, 1)):
            acc = (acc ^ acc >> shift) * factor
    return (acc >> 11) / 2.0**53
