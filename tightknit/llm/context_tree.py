"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions, and each bit prefix has a context tree over the
preceding bytes. A node's weighted probability is the average of its Krichevsky-Trofimov (KT)
probability and the product of its children's. A prediction thus mixes the estimates of all depths by
how well each fits the training data. The model depends only on counts, so input order is irrelevant.

A gram is a byte n-gram packed into a bigint: the current byte in the lowest bits, its context above.
"""

from math import ceil, lgamma, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, log10, shiftright

from tightknit.functions.draws import random_index
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import Tokens, ranges

MAX_DEPTH = 6
# Never occurs in valid UTF-8. Pads each text's initial context and is encoded once as its end marker.
BOUNDARY = b"\xff"

_BITS = 8
# Tasks process whole subtrees of this height. Each has at most 256^3 grams, regardless of skew.
_SUBTREE_HEIGHT = 2
_GRAMS_PER_GROUP = 50_000


def byte_grams(texts: pa.Array, depth: int) -> Tokens:
    """Tokenize texts into one gram per byte and end marker, each with ``depth`` bytes of context."""
    encoded = texts.cast(pa.binary()).to_pylist()
    counts = np.array([len(text) + 1 for text in encoded])
    stream = b"".join(BOUNDARY * (_BITS - 1) + text + BOUNDARY for text in encoded)
    windows = np.ndarray(len(stream) - _BITS + 1, ">i8", stream, strides=1).astype(
        np.int64
    )
    offsets = np.r_[0, np.cumsum(counts)]
    positions = ranges(offsets[:-1] + (_BITS - 1) * np.arange(len(counts)), counts)
    grams = pa.array(windows[positions] & _gram_mask(depth)).dictionary_encode()
    return Tokens(grams.dictionary, grams.indices.to_numpy(), offsets)


def gram_probabilities(counts: StagedTable, depth: int) -> DataFrame:
    """Return ``token, seen, log10_p``: the log probability of each gram's byte given its context.

    ``counts`` holds the grams as ``token, seen, trained``; the tree is fitted on ``trained``.
    """
    leaves = counts.rows.withColumn("below", lit(None).cast("array<double>"))
    mixed = _mix_to_root(leaves, counts.count, depth, is_bottom=True)
    log10_p = sum(log10(col("own")[bit]) for bit in range(_BITS))
    return mixed.select("token", "seen", log10_p.alias("log10_p"))


def _gram_mask(depth: int) -> int:
    return (1 << _BITS * (depth + 1)) - 1


def _mix_to_root(
    grams: DataFrame, count: int, depth: int, is_bottom: bool
) -> DataFrame:
    """Recursively mix each gram's per-bit predictions from ``depth`` up to the root.

    Given a prediction ``p`` at ``depth``, the root predicts ``own + passed * p``. At the leaf level
    ``own`` is the full prediction. At higher levels, ``below`` holds the weighted log probability
    of the node at ``depth`` for each of the gram's bits.
    """
    top_depth = max(0, depth - _SUBTREE_HEIGHT)
    stem = col("token").bitwiseAND(_gram_mask(top_depth))
    num_groups = lit(max(1, ceil(count / _GRAMS_PER_GROUP)))

    def mix_group(subtrees: pa.Table) -> pa.Table:
        return _weigh_subtrees(subtrees, top_depth, depth, is_bottom)

    schema = (
        "token bigint, seen bigint, own array<double>, passed array<double>,"
        " is_first boolean, trained bigint, below array<double>"
    )
    grouped = grams.withColumn(
        "group", random_index(0, num_groups, shiftright(stem, _BITS))
    )
    mixed = StagedTable(grouped.groupBy("group").applyInArrow(mix_group, schema)).rows
    if top_depth == 0:
        return mixed
    stems = mixed.filter("is_first").select(
        stem.alias("token"), "seen", "trained", "below"
    )
    upper = _mix_to_root(stems, stems.count(), top_depth, is_bottom=False)
    upper = StagedTable(
        upper.select("token", "own", "passed").toDF("stem", "own_above", "passed_above")
    )
    return upper.lookup(mixed.withColumn("stem", stem), "stem").withColumns(
        {
            "own": _per_bit_array("own_above[{0}] + passed_above[{0}] * own[{0}]"),
            "passed": _per_bit_array("passed_above[{0}] * passed[{0}]"),
        }
    )


def _per_bit_array(expr_template: str) -> Column:
    return array(*(expr(expr_template.format(bit)) for bit in range(_BITS)))


def _weigh_subtrees(
    subtrees: pa.Table, top_depth: int, depth: int, is_bottom: bool
) -> pa.Table:
    """Mix the predictions of the levels from ``depth`` up to ``top_depth``.

    A stem is a gram truncated to ``top_depth`` bytes of context. The first gram of each stem carries
    the stem's total training count and the weighted log probabilities of its nodes.
    """
    grams = subtrees["token"].to_numpy()
    counts = subtrees["trained"].to_numpy()
    probs, weights, log_weighted = (
        np.full((_BITS, len(grams)), fill) for fill in (0.0, 1.0, 0.0)
    )
    if not is_bottom:
        log_weighted[:] = (
            subtrees["below"].combine_chunks().flatten().to_numpy().reshape(-1, _BITS).T
        )

    for bit in range(_BITS):
        outcomes = (grams >> (_BITS - 1 - bit)) & 1
        children = None
        for level in range(depth, top_depth - 1, -1):
            contexts = (grams & _gram_mask(level)) >> (_BITS - bit)
            _, first_idx, nodes = np.unique(
                contexts, return_index=True, return_inverse=True
            )
            bit_counts = np.bincount(
                2 * nodes + outcomes, counts, 2 * len(first_idx)
            ).reshape(-1, 2)
            kt_probs = (bit_counts[nodes, outcomes] + 0.5) / (
                bit_counts.sum(axis=1)[nodes] + 1
            )
            if level < depth:
                log_kt = _log_kt(bit_counts)
                log_split = np.bincount(nodes[children], log_weighted[bit, children])
                log_sum = np.logaddexp(log_kt, log_split)
                w_kt = np.exp(log_kt - log_sum)[nodes]
                w_split = np.exp(log_split - log_sum)[nodes]
                probs[bit], weights[bit] = (
                    w_kt * kt_probs + w_split * probs[bit],
                    w_split * weights[bit],
                )
                log_weighted[bit] = log_sum[nodes] - log(2)
            elif is_bottom:
                probs[bit], weights[bit], log_weighted[bit] = (
                    kt_probs,
                    0.0,
                    _log_kt(bit_counts)[nodes],
                )
            children = first_idx

    _, first_idx, stems = np.unique(
        grams & _gram_mask(top_depth), return_index=True, return_inverse=True
    )
    is_first = first_idx[stems] == np.arange(len(grams))
    return pa.table(
        {
            "token": grams,
            "seen": subtrees["seen"],
            "own": _to_per_gram_lists(probs),
            "passed": _to_per_gram_lists(weights),
            "is_first": is_first,
            "trained": np.bincount(stems, counts).astype(np.int64)[stems] * is_first,
            "below": _to_per_gram_lists(log_weighted * is_first),
        }
    )


def _log_kt(bit_counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability for each row's counts of zeros and ones."""
    return (
        _log_gamma(bit_counts + 0.5).sum(axis=1)
        - _log_gamma(bit_counts.sum(axis=1) + 1)
        - log(pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([lgamma(value) for value in distinct.tolist()])[inverse].reshape(
        values.shape
    )


def _to_per_gram_lists(by_bit: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, by_bit.size + 1, _BITS), by_bit.T.ravel()
    )
