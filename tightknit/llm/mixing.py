"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue through that document, divided by the source's weight.
Sorting by finish time interleaves the sources proportionally, so any prefix of the stream follows
the weights. The stream is then truncated at the budget. When a queue is exhausted, its share is
redistributed to the remaining queues.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tightknit.functions.columns import ColumnOrName, explode_rows, int_div, total
from tightknit.functions.draws import random_key
from tightknit.llm.documents import (
    WHITESPACE,
    WORD,
    deduplicate_by_id,
    null_to_empty,
    packed,
    unpack_documents,
)
from tightknit.llm.staging import StagedTable
from tightknit.plans.ranking import with_row_number
from tightknit.session import get_shuffle_partitions

# Maximum words per partition of the mixed corpus, excluding the partition's last document.
_WORDS_PER_SHARD = 8_000_000


@dataclass(frozen=True)
class TrainingMix:
    """A training stream and its per-document usage statistics.

    Attributes:
        stream: ``offset, doc_id, epoch, first_word, n_words, whole``. Each row is a span of a
            document's words, placed at ``offset`` in the stream. ``whole`` is true unless the
            document is split at its source's target or truncated at the budget.
        usage: ``doc_id, size, source_size, target, taken, source`` for every document. ``target``
            is the source's target size, and ``taken`` counts the document's words in the stream.
    """

    stream: DataFrame
    usage: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> TrainingMix:
    """Mix ``doc_id, text, source`` rows using a ``source, weight`` table. Sizes are word counts.

    The ``budget`` defaults to the total size of all documents and is allocated to sources in
    proportion to their weights. Each source is capped at ``max_epochs`` times its size, and any
    excess is redistributed.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Null and blank texts have size 0 and are never sampled.
    Ties are broken by id, so results are deterministic. Rows with a null id are dropped, documents
    are deduplicated by id, and other columns are ignored.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    # Wrap the source in a struct to get a null-safe join key.
    queue_key = struct("source").alias("queue")
    word_count = (
        regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint").alias("size")
    )
    doc_sizes = StagedTable(
        deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
            "doc_id", queue_key, word_count
        )
    )
    positive_weights = weights.filter(col("weight") > 0).select(
        queue_key, col("weight").cast("double")
    )
    queue_stats = StagedTable(
        doc_sizes.rows.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("queue")
        .agg(
            count("doc_id").alias("documents"),
            total("size").alias("source_size"),
            total("weight").alias("weight"),
        ),
        size="documents",
    )
    if budget is None:
        budget = queue_stats.rows.agg(total("source_size")).first()[0]
    end_time = _compute_virtual_end_time(queue_stats.rows, budget, max_epochs)
    target = least(col("weight") * end_time, col("source_size") * max_epochs)
    queued_docs = queue_stats.lookup(doc_sizes.rows, "queue").withColumn(
        "target", target
    )

    stream = _take_within_budget(
        _schedule_documents(queued_docs, max_epochs, seed), budget
    )
    words_taken = stream.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    usage = queued_docs.join(words_taken.hint("merge"), "doc_id", "left").fillna(
        {"taken": 0}
    )
    columns = ("doc_id", "size", "source_size", "target", "taken", "queue.source")
    return TrainingMix(stream, usage.select(*columns))


def build_mixed_corpus(docs: DataFrame, mix: TrainingMix) -> DataFrame:
    """Build the training corpus for a mix computed from ``docs``, with one row per stream entry.

    Each row has the document's columns followed by ``offset, epoch, first_word, n_words``, which
    replace any columns with those names. Partial texts are split at word boundaries. Partitions are
    contiguous ranges of the stream with equal word counts, so writing them produces ordered shards.

    Null and blank texts and rows with a null id are excluded, and ``docs`` is deduplicated by id.
    """
    stream = StagedTable(mix.stream)
    total_words = stream.rows.agg(total("n_words")).first()[0]
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), ceil(total_words / _WORDS_PER_SHARD)
    )
    # Offsets are contiguous, so partition boundaries can be computed without sampling the texts.
    shard_id = int_div("offset", total_words // num_shards + 1).cast("int")
    joined = stream.attach(packed(deduplicate_by_id(docs), "doc_id"), "doc_id", "inner")
    ordered = joined.repartitionById(num_shards, shard_id).sortWithinPartitions(
        "offset"
    )
    partial_text = _word_span(col("doc.text"), col("first_word"), col("n_words"))
    text = when(col("whole"), col("doc.text")).otherwise(partial_text)
    return unpack_documents(ordered, text, "offset", "epoch", "first_word", "n_words")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``weights`` over sources in code point order, null last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def _compute_virtual_end_time(
    queue_stats: DataFrame, budget: int, max_epochs: int
) -> float:
    """Return the virtual time at which the budget is reached or by which all queues are empty."""
    capacity = col("source_size") * max_epochs
    end_time = 0.0
    prev_active_count = None
    while True:
        is_exhausted = col("weight") * end_time >= capacity
        active_count, active_weight, exhausted_words = (
            queue_stats.filter("weight > 0")
            .agg(
                count_if(~is_exhausted),
                total(when(~is_exhausted, col("weight"))),
                total(when(is_exhausted, capacity)),
            )
            .first()
        )
        if active_count in (0, prev_active_count):
            return end_time
        end_time = max(end_time, (budget - exhausted_words) / active_weight)
        prev_active_count = active_count


def _schedule_documents(
    queued_docs: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute ``finish`` times per document and epoch, splitting at each source's target."""
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    epoch_docs = queued_docs.filter("size > 0 AND weight > 0").withColumn(
        "epoch", epochs
    )
    epoch_docs = epoch_docs.select(
        "queue", "epoch", "doc_id", "size", "weight", "target"
    )
    random_order = ["epoch", random_key(seed, "epoch", "doc_id"), "doc_id"]
    words_to_target = F.round("target").cast("bigint") - col("offset")
    split_point = greatest(least(words_to_target, "size"), lit(0))
    spans = explode_rows(
        {"first_word": lit(0).cast("bigint"), "n_words": split_point},
        {"first_word": split_point, "n_words": col("size") - split_point},
    )
    finish_time = (col("offset") + col("first_word") + col("n_words")) / col("weight")
    return (
        _with_offsets(epoch_docs, "size", ["queue"], random_order)
        .select("doc_id", "epoch", "size", "offset", "weight", spans)
        .filter("n_words > 0")
        .select(
            "doc_id",
            "epoch",
            "size",
            "first_word",
            "n_words",
            finish_time.alias("finish"),
        )
    )


def _take_within_budget(scheduled: DataFrame, budget: int) -> DataFrame:
    stream = _with_offsets(
        scheduled, "n_words", [], ["finish", "doc_id", "epoch", "first_word"]
    )
    n_words = least("n_words", budget - col("offset")).alias("n_words")
    within_budget = stream.filter(col("offset") < budget)
    is_whole = (n_words == col("size")).alias("whole")
    return within_budget.select(
        "offset", "doc_id", "epoch", "first_word", n_words, is_whole
    )


def _word_span(text: Column, first_word: Column, n_words: Column) -> Column:
    """Extract a span of words, preserving whitespace so adjacent spans reconstruct the text."""
    tokens = regexp_extract_all(text, lit(f"[{WHITESPACE}]*+{WORD}[{WHITESPACE}]*+"), 0)
    return array_join(
        F.slice(tokens, first_word.cast("int") + 1, n_words.cast("int")), ""
    )


def _with_offsets(
    df: DataFrame,
    size_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size_col`` within each group.

    ``order_cols`` must define a total order. Rows are range-partitioned so a large group spans many
    tasks, and each partition's running sum is then offset by the totals of preceding partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", spark_partition_id()
    )
    partitioned = StagedTable(partitioned).rows
    partition_cols = [*group_cols, "range"]
    preceding_total = F.sum(size_col).over(
        Window.partitionBy(*group_cols).orderBy("range")
    ) - col(size_col)
    base_offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(size_col).alias(size_col))
        .withColumn(size_col, preceding_total)
    )
    # Include each partition's base offset in its running sum as an extra row that sorts first.
    combined = partitioned.unionByName(
        base_offsets.withColumn("is_shift", lit(True)), True
    )
    window = Window.partitionBy(*partition_cols).orderBy(
        desc_nulls_last("is_shift"), *order_cols
    )
    running_total = F.sum(size_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined.repartitionById(get_shuffle_partitions(df.sparkSession), "range")
        .withColumn("offset", running_total - col(size_col))
        .filter(isnull("is_shift"))
        .select(*df.columns, "offset")
    )
