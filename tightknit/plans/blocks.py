"""Iterative graph computation that shuffles the edges only once.

*Cells*, such as edges, connect *items*, such as vertices. Items are hash-partitioned into blocks.
A cell is stored in the block of its first member, and no item may be first in many cells. That
block holds *mirrors* (replicas) of the other members, so a hub is mirrored in every block and
skews none of them (Chen et al., 2015).

The blocks are a bucketed table. A step cogroups it with the *messages* sent between blocks, and
only the messages are shuffled. Both sides know the order of the mirrors, so messages omit the ids.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from types import SimpleNamespace
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, shiftright

from tightknit.plans.literals import literal_table
from tightknit.plans.scratch import Checkpoint, shuffle_cleanup

# Pickle by value so that the graph operators do not need this package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = SimpleNamespace

MESSAGE_SCHEMA = "block int, sender int, data binary"
# Sentinel sender for the state that a block passes to its own next step.
STATE_SENDER = -1

_LAYOUT_SCHEMA = "block int, layout binary"
_PRIME, _MULTIPLIER = 2**31 - 1, 950_706_376
_KEYS_TRIED_PER_BLOCK = 64


class BucketedTable(Checkpoint):
    """A checkpoint bucketed by ``block``, so joining or grouping on it needs no shuffle."""

    def __init__(self, rows: DataFrame, num_buckets: int):
        self._buckets = num_buckets
        super().__init__(rows)

    def _store(self, rows: DataFrame, new_path: str) -> None:
        spark = rows.sparkSession
        table_name = f"tightknit_{uuid4().hex}"
        with shuffle_cleanup(spark):
            writer = rows.write.bucketBy(self._buckets, "block")
            writer.saveAsTable(table_name, "parquet", path=new_path)
        self.rows, self._path = spark.table(table_name), new_path
        # The table is external, so its files and the DataFrame remain readable after the drop.
        spark.sql(f"DROP TABLE {table_name}")


class Blocks:
    """Cells partitioned into blocks. A step receives a block as an object with these attributes:

    - ``number`` and ``keys``: the block's index, and the bucket key of every block;
    - ``items`` and ``strengths``: the ids it owns, ascending, and the total weight of their cells;
    - ``homes`` and ``weights``: each cell's first member, as an index of ``items``, and its weight;
    - ``slots``: each cell's mirror indices, with one row per member after the first;
    - ``mirror_cuts``: the offsets at which the mirrors of each block's items start;
    - ``copies`` and ``copy_cuts``: which ``items`` each block mirrors, and each block's offset.

    Args:
        cells: One bigint column per member, and an optional ``weight`` that defaults to 1.
        count: Approximate number of cells.
        cells_per_block: Approximate number of cells that fit in one task.
        run_bits: Ids that differ only in this many low bits share a block.
    """

    def __init__(
        self, cells: DataFrame, count: int, cells_per_block: int, run_bits: int = 0
    ):
        spark = cells.sparkSession
        cores = spark.sparkContext.defaultParallelism
        self.count = cores * max(1, ceil(count / cells_per_block / cores))
        self._run_bits = run_bits
        self._keys = keys = bucket_keys(spark, self.count)

        member_cols = [name for name in cells.columns if name != "weight"]
        messages = self.dealt(cells, member_cols[0]).groupBy("block")
        messages = messages.applyInArrow(
            lambda group: _index_mirrors(group, member_cols, keys, run_bits),
            MESSAGE_SCHEMA,
        )
        blocks = messages.repartition(self.count, "block").groupBy("block")
        blocks = blocks.applyInArrow(
            lambda group: _build_layout(group, len(member_cols), keys), _LAYOUT_SCHEMA
        )
        self._stored = BucketedTable(blocks, self.count)

    @property
    def nothing(self) -> DataFrame:
        """An empty message DataFrame, for a step that needs only the blocks."""
        return literal_table(self._stored.rows.sparkSession, [], MESSAGE_SCHEMA)

    def dealt(self, df: DataFrame, item_col: str) -> DataFrame:
        """Add the ``block`` that owns each row's ``item_col`` and repartition by it."""
        id_prefix = pmod(
            shiftright(col(item_col).cast("bigint"), self._run_bits), lit(_PRIME)
        )
        block_index = (id_prefix * _MULTIPLIER % _PRIME % self.count).cast("int")
        keys = expr(f"array({', '.join(map(str, self._keys))})")
        return df.withColumn("block", get(keys, block_index)).repartition(
            self.count, "block"
        )

    def step(
        self,
        df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
        side_table: BucketedTable | None = None,
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` and apply ``func`` to each block and its rows.

        Each serialized column of ``side_table`` becomes an additional attribute of the block.
        """

        def apply_to_block(block_table: pa.Table, group: pa.Table) -> pa.Table:
            attrs = {
                name: unpack(block_table[name][0])
                for name in block_table.column_names[1:]
            }
            return func(Block(**attrs.pop("layout"), **attrs), group)

        blocks = self._stored.rows
        if side_table:
            blocks = blocks.join(side_table.rows.hint("merge"), "block")
        grouped = df.repartition(self.count, "block").groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(apply_to_block, schema)
        )

    def release(self) -> None:
        """Delete the checkpointed blocks."""
        self._stored.release()


def bucket_keys(spark: SparkSession, count: int) -> np.ndarray:
    """Find a key that Spark hashes to each of ``count`` buckets, so each task gets one key."""
    key = col("id").cast("int")
    candidates = spark.range(_KEYS_TRIED_PER_BLOCK * count, numPartitions=1)
    key_per_bucket = candidates.groupBy(pmod(F.hash(key), lit(count))).agg(F.min(key))
    return np.array([key for _, key in sorted(key_per_bucket.collect())], np.int32)


def owners(ids: np.ndarray, blocks: int, run_bits: int = 0) -> np.ndarray:
    """Return the index of the block that owns each item."""
    return (ids >> run_bits) % _PRIME * _MULTIPLIER % _PRIME % blocks


def pack(value: Any, compress: bool = True) -> bytes:
    """Serialize a value, typically arrays, for a binary column, with optional compression."""
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    if not compress:
        return bytes(8) + pickled
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def unpack(packed: pa.Scalar) -> Any:
    """Deserialize a value serialized by :func:`pack`."""
    buffer = packed.as_buffer()
    size = int.from_bytes(buffer[:8].to_pybytes())
    return pickle.loads(pa.decompress(buffer[8:], size, "zstd") if size else buffer[8:])


def encode_messages(
    keys: np.ndarray, messages: Iterable[tuple[int, int, bytes]]
) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` table from (target block index, sender, payload) tuples."""
    blocks, senders, payloads = zip(*messages)
    columns = [
        keys[list(blocks)],
        np.array(senders, np.int32),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, names=["block", "sender", "data"])


def decode_messages(messages: pa.Table) -> list[tuple[int, Any]]:
    """Return each message's sender and deserialized payload, sorted by sender."""
    senders = messages["sender"].to_pylist()
    return [
        (senders[i], unpack(messages["data"][i])) for i in np.argsort(senders).tolist()
    ]


def _index_mirrors(
    cells: pa.Table, member_cols: Sequence[str], keys: np.ndarray, run_bits: int
) -> pa.Table:
    """Index a block's mirrors and notify every block which of its items are mirrored."""
    get_owners = partial(owners, blocks=len(keys), run_bits=run_bits)
    # Sort the cells so that a retried task sums its values in the same order.
    cells = cells.sort_by([(name, "ascending") for name in member_cols])
    first_ids, *other_ids = (
        cells[name].to_numpy().astype(np.int64) for name in member_cols
    )
    is_weighted = "weight" in cells.column_names
    weights = (
        cells["weight"].to_numpy() if is_weighted else np.ones(len(cells), np.int8)
    )
    ids, slots = np.unique(np.concatenate(other_ids), return_inverse=True)
    strengths = np.bincount(slots, np.tile(weights, len(other_ids)))
    order = np.argsort(get_owners(ids), kind="stable")
    ids, strengths, slots = (
        ids[order],
        strengths[order],
        np.argsort(order).astype(np.int32)[slots],
    )
    offsets = np.searchsorted(get_owners(ids), range(len(keys) + 1))
    block_index = int(get_owners(first_ids[0]))
    state_message = (
        block_index,
        STATE_SENDER,
        pack((first_ids, weights, slots, offsets)),
    )
    mirror_messages = (
        (owner, block_index, pack((ids[start:end], strengths[start:end])))
        for owner, (start, end) in enumerate(pairwise(offsets))
    )
    return encode_messages(keys, [state_message, *mirror_messages])


def _build_layout(messages: pa.Table, num_members: int, keys: np.ndarray) -> pa.Table:
    """Build a block's layout from its messages. A block may own items but have no cells."""
    payloads = dict(decode_messages(messages))
    empty = np.zeros(0, np.int32)
    first_ids, weights, slots, offsets = payloads.pop(
        STATE_SENDER, (empty, empty, empty, np.zeros(len(keys) + 1, int))
    )
    mirrored_ids, strengths = map(np.concatenate, zip(*payloads.values()))
    items, item_indices = np.unique(
        np.concatenate([first_ids, mirrored_ids]), return_inverse=True
    )
    sizes = [
        len(payloads[sender][0]) if sender in payloads else 0
        for sender in range(len(keys))
    ]
    layout = {
        "number": keys.tolist().index(messages["block"][0].as_py()),
        "keys": keys,
        "items": items,
        "strengths": np.bincount(item_indices, np.concatenate([weights, strengths])),
        "homes": item_indices[: len(first_ids)].astype(np.int32),
        "weights": weights,
        "slots": slots.reshape(num_members - 1, len(first_ids)),
        "mirror_cuts": offsets,
        "copies": item_indices[len(first_ids) :].astype(np.int32),
        "copy_cuts": np.cumsum([0, *sizes]),
    }
    return pa.table({"block": messages["block"][:1], "layout": [pack(layout)]})
