"""Document scoring with a byte-level context-tree model and a unigram baseline."""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from tightknit.functions.columns import total
from tightknit.llm.context_tree import (
    BOUNDARY,
    MAX_DEPTH,
    byte_grams,
    gram_probabilities,
)
from tightknit.llm.counting import count_tokens, token_terms
from tightknit.llm.documents import deduplicate_by_id
from tightknit.llm.staging import StagedTable
from tightknit.llm.tokens import Tokens, split_words, with_sanitized_text


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, head_size: int = 500_000
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    To score a corpus against trusted text, pass both and hold out the corpus. ASCII letters are
    lowercased first. The result has ``doc_id``, ``held_out`` and the following columns:

    - ``n_tokens``: word count plus one end token; ``n_known``: how many were seen in training;
    - ``train_tokens``: total number of training tokens;
    - ``base_score``: log10 probability under a unigram model with add-one smoothing and a single
      out-of-vocabulary token;
    - ``score``: log10 probability of the bytes and end marker under context-tree weighting with
      ``depth`` bytes of context; ``bits_per_byte``: the corresponding code length per byte,
      counting the end marker as a byte.

    ``head_size`` limits how many entries of a model are broadcast and does not affect the result.

    Null text is treated as empty and still gets an end marker. Long texts are not truncated.
    Documents with a null ``held_out`` are used for training. With no training text, each byte costs
    8 bits. Rows with a null id are dropped, documents are deduplicated by id, and other columns are
    ignored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    is_training = (~held_out.eqNullSafe(True)).alias("training")
    texts = with_sanitized_text(
        deduplicate_by_id(docs.select("doc_id", "text", is_training))
    )
    unigram_terms, train_tokens = _unigram_terms(texts, head_size)
    terms = (
        texts.select("doc_id", "training")
        .unionByName(unigram_terms, allowMissingColumns=True)
        .unionByName(
            _context_tree_terms(texts, depth, head_size), allowMissingColumns=True
        )
    )
    return terms.groupBy("doc_id").agg(
        (~bool_or("training")).alias("held_out"),
        F.sum("token_count").cast("bigint").alias("n_tokens"),
        F.sum("known").cast("bigint").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        F.sum("log10_unigram").alias("base_score"),
        F.sum("log10_p").alias("score"),
        (F.sum("log10_p") / F.sum("byte_count") / -log10(2)).alias("bits_per_byte"),
    )


def _unigram_terms(texts: DataFrame, head_size: int) -> tuple[DataFrame, int]:
    counts = StagedTable(count_tokens(texts, _tokenize_with_end_marker, "binary")).rows
    is_known = col("trained") > 0
    train_tokens, vocab_size = counts.agg(total("trained"), count_if(is_known)).first()
    term_cols = {
        "token_count": lit(1.0),
        "known": is_known.cast("double"),
        "log10_unigram": F.log10(
            (col("trained") + 1) / (train_tokens + vocab_size + 1)
        ),
    }
    model = counts.withColumns(term_cols)
    return (
        token_terms(
            texts, _tokenize_with_end_marker, model, list(term_cols), head_size
        ),
        train_tokens,
    )


def _context_tree_terms(texts: DataFrame, depth: int, head_size: int) -> DataFrame:
    tokenize = partial(_lowercase_byte_grams, depth)
    counts = StagedTable(count_tokens(texts, tokenize, "bigint"))
    model = StagedTable(gram_probabilities(counts, depth)).rows.withColumn(
        "byte_count", lit(1.0)
    )
    counts.release()
    return token_terms(texts, tokenize, model, ["byte_count", "log10_p"], head_size)


def _tokenize_with_end_marker(texts: pa.Array) -> Tokens:
    words = split_words(pc.ascii_lower(texts))
    return Tokens(
        pa.concat_arrays([words.vocabulary, pa.array([BOUNDARY])]),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _lowercase_byte_grams(depth: int, texts: pa.Array) -> Tokens:
    return byte_grams(pc.ascii_lower(texts), depth)
