"""Count tokens across a corpus, and sum per-token values from a lookup table for each document."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, greatest, lit, octet_length

from tightknit.functions.columns import floor_power_of_two
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import Tokens, slice_batches

Tokenizer = Callable[[pa.Array], Tokens]

# A task merges and flushes its partial counts once it has buffered this many rows.
_MAX_PENDING_COUNTS = 1 << 20


def count_tokens(texts: DataFrame, tokenize: Tokenizer, token_type: str) -> DataFrame:
    """Count each ``token`` in ``text``, over all rows (``seen``) and ``training`` rows (``trained``)."""

    def merge_counts(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(pending).group_by("token", use_threads=False)
        sums = groups.aggregate([("seen", "sum"), ("trained", "sum")])
        return sums.rename_columns(["token", "seen", "trained"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in slice_batches(batches):
            tokens = tokenize(chunk["text"])
            is_training = np.repeat(
                chunk["training"].to_numpy(False), np.diff(tokens.offsets)
            )
            seen = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
            trained = np.bincount(
                tokens.codes[is_training], minlength=len(tokens.vocabulary)
            )
            counts = pa.record_batch(
                {"token": tokens.vocabulary, "seen": seen, "trained": trained}
            )
            pending.append(counts.filter(seen > 0))
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    schema = f"token {token_type}, seen bigint, trained bigint"
    partial_counts = texts.select("text", "training").mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("token").agg(
        *(F.sum(c).alias(c) for c in ("seen", "trained"))
    )


def token_terms(
    texts: DataFrame,
    tokenize: Tokenizer,
    lookup: DataFrame,
    value_cols: Sequence[str],
    head_size: int,
) -> DataFrame:
    """Return ``doc_id, *value_cols`` rows that, summed by document, give the totals over its tokens.

    ``lookup`` has ``token, seen`` and the double columns ``value_cols`` for every token. At most
    ``head_size`` of the most frequent tokens are broadcast and summed during the scan. The rest go
    through a shuffle join, which avoids skew because the frequent tokens are excluded.
    """
    head = (
        _get_most_frequent_tokens(lookup, head_size)
        .select("token", *value_cols)
        .toArrow()
    )
    index = pd.Index(head["token"].to_numpy())
    columns = {name: np.append(head[name].to_numpy(), 0.0) for name in value_cols}
    head_broadcast = texts.sparkSession.sparkContext.broadcast((index, columns))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, columns = head_broadcast.value
        for chunk in slice_batches(batches):
            tokens = tokenize(chunk["text"])
            head_idx = index.get_indexer(tokens.vocabulary.to_numpy(False))
            doc_idx, is_rare = tokens.owners, (head_idx < 0)[tokens.codes]
            sums = {
                f"head_{name}": np.bincount(
                    doc_idx, column[head_idx][tokens.codes], len(chunk)
                )
                for name, column in columns.items()
            }
            offsets = np.searchsorted(np.flatnonzero(is_rare), tokens.offsets)
            rare = pa.ListArray.from_arrays(
                offsets, tokens.vocabulary.take(tokens.codes[is_rare])
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "rare": rare} | sums)

    token_type = lookup.schema["token"].dataType.simpleString()
    head_fields = ", ".join(f"head_{name} double" for name in value_cols)
    schema = f"doc_id bigint, rare array<{token_type}>, {head_fields}"
    scanned = StagedTable(
        texts.select("doc_id", "text").mapInArrow(scan_partition, schema)
    ).rows
    head_broadcast.destroy()
    frequent = scanned.select(
        "doc_id", *(col(f"head_{name}").alias(name) for name in value_cols)
    )
    rare = scanned.select("doc_id", explode("rare").alias("token"))
    return frequent.union(
        rare.join(lookup.hint("merge"), "token").select("doc_id", *value_cols)
    )


def _get_most_frequent_tokens(lookup: DataFrame, head_size: int) -> DataFrame:
    """Return the most frequent tokens, in whole power-of-two count buckets, up to ``head_size`` slots.

    A token takes one slot per 16 bytes, rounded up, so the size in bytes is also bounded.
    """
    slots = ceil(greatest(octet_length(col("token").cast("string")), lit(1)) / 16)
    buckets = lookup.groupBy(floor_power_of_two("seen")).agg(F.sum(slots)).collect()
    is_frequent = lit(False)
    for min_count, bucket_slots in sorted(buckets, reverse=True):
        head_size -= bucket_slots
        if head_size >= 0:
            is_frequent = col("seen") >= min_count
    return lookup.where(is_frequent)
