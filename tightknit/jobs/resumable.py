"""A clustering job that checkpoints each stage, so an interrupted run resumes where it left off."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from tightknit.functions.columns import total, to_wide_decimal
from tightknit.operators.clustering import clustering_table, global_clustering
from tightknit.operators.edges import complete_pairs, distinct_pairs, undirected_edges
from tightknit.operators.graph import DirectedGraph, Graph
from tightknit.operators.triangles import vertex_triangle_counts
from tightknit.plans.totals import with_totals
from tightknit.sources.files import list_completed_folders, write_table

log = logging.getLogger(__name__)

STAGES = ("edges", "degrees", "forward_lists", "triangle_counts", "clustering")
# Bump this whenever a stage's schema or semantics change, so stale checkpoints are not reused.
_LAYOUT_VERSION = 1


class StoppedEarly(Exception):
    """Raised once the stage named by ``stop_after`` has completed."""


def resumable_clustering(
    pairs: DataFrame,
    work_dir: str,
    add_reverse: bool = True,
    stop_after: str | None = None,
) -> DataFrame:
    """Compute and store ``vertex, degree, tc, lcc, gcc``, reusing completed stages.

    Checkpoints are keyed by a fingerprint of the input data and the parameters, so those of
    unrelated runs in ``work_dir`` are never reused. ``stop_after`` names one of :data:`STAGES`
    after which to raise :class:`StoppedEarly`, to split a long run over several time slots.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    run_dir = f"{work_dir}/{_fingerprint(pairs, add_reverse)}"

    def checkpoint_stage(name: str, df: DataFrame) -> DataFrame:
        stage_df = _load_or_write_stage(f"{run_dir}/{name}", df)
        if name == stop_after:
            raise StoppedEarly(name)
        return stage_df

    if add_reverse:
        graph = Graph(undirected_edges(pairs), store=checkpoint_stage)
    else:
        graph = DirectedGraph(distinct_pairs(pairs), store=checkpoint_stage)
    triangle_counts = checkpoint_stage("triangle_counts", vertex_triangle_counts(graph))
    gcc = global_clustering(graph, triangle_counts).select("gcc")
    return checkpoint_stage(
        "clustering", with_totals(clustering_table(graph, triangle_counts), gcc)
    )


def _load_or_write_stage(stage_dir: str, df: DataFrame) -> DataFrame:
    """Read a completed attempt at the stage, or write ``df`` to a new attempt directory."""
    spark = df.sparkSession
    completed_attempts = list_completed_folders(spark, stage_dir)
    if completed_attempts:
        log.info("reusing %s", stage_dir)
        return spark.read.schema(df.schema).parquet(
            f"{stage_dir}/{completed_attempts[0]}"
        )
    log.info("writing %s", stage_dir)
    return write_table(df, f"{stage_dir}/{uuid4().hex}")


def _fingerprint(pairs: DataFrame, add_reverse: bool) -> str:
    """Return an order-independent fingerprint of the input rows, from one scan without a shuffle."""
    row_count, checksum = (
        complete_pairs(pairs)
        .agg(count("*"), total(to_wide_decimal(xxhash64("src", "dst"))))
        .first()
    )
    mode = "undirected" if add_reverse else "as-given"
    return f"v{_LAYOUT_VERSION}-{mode}-{row_count}-{int(checksum) % 2**64:016x}"
