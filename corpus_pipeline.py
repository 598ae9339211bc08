"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema; the last adds each row's position in the training stream.
See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tightknit.llm.decontamination import drop_contaminated
from tightknit.llm.documents import has_word
from tightknit.llm.line_dedup import drop_duplicate_lines
from tightknit.llm.mixing import (
    mix_sources,
    build_mixed_corpus,
    assign_round_robin_weights,
)
from tightknit.llm.near_duplicates import drop_near_duplicates
from tightknit.llm.quality import drop_low_quality
from tightknit.llm.queries import SOURCE_WEIGHTS, read_table
from tightknit.plans.scratch import scratch_path, scratch_scope
from tightknit.sources.files import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, are repetitive or match none of the corpus languages."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate equal or similar lines, keeping the first, then drop documents with no words."""
    return drop_duplicate_lines(docs).filter(has_word(col("text")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents using source weights 1, 2, 3, assigned round-robin."""
    return build_mixed_corpus(
        docs, mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
