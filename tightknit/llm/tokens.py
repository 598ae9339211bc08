"""Splitting and fingerprinting batches of texts inside a task, with Arrow and NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tightknit.llm.documents import null_to_empty

# A task works on about this much text at a time, or on one text if that is longer.
CHUNK_BYTES = 2 << 20

# Odd multipliers with well-spread bits, from SplitMix64.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each token, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def without_empty(self) -> "Tokens":
        """The same texts without their empty words."""
        is_empty = (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.codes]
        offsets = self.offsets - np.searchsorted(np.flatnonzero(is_empty), self.offsets)
        return Tokens(self.vocabulary, self.codes[~is_empty], offsets)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))[self.codes]


def split_words(texts: pa.Array) -> Tokens:
    """The words of texts that are not null, as bytes."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.values.cast(pa.binary()).dictionary_encode()
    offsets = pieces.offsets.to_numpy()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    ).without_empty()


def ngram_fingerprints(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive fingerprints, by where they start."""
    return sliding_reduce(fingerprints, length, _combine_hashes)


def sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Fold every ``length`` consecutive values, by combining two shorter runs that may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with these starts and lengths, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes of the first row and of all rows that differ from the one before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(differs)


def with_sanitized_text(rows: DataFrame) -> DataFrame:
    """The rows with a ``text`` that Arrow can split: never null, and valid UTF-8."""
    return rows.withColumn("text", make_valid_utf8(null_to_empty("text")))


def slice_batches(
    batches: Iterator[pa.RecordBatch], bulk: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice holds about ``CHUNK_BYTES`` in its column ``bulk``."""
    for batch in batches:
        slots = np.cumsum(pc.binary_length(batch[bulk]).to_numpy()) // CHUNK_BYTES
        for start, stop in pairwise([*run_starts(slots), len(batch)]):
            yield batch.slice(start, stop - start)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``function`` to chunks of ``rows``. It returns the columns of ``schema`` by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, bulk):
            yield pa.RecordBatch.from_pydict(function(chunk), arrow_schema)

    return rows.mapInArrow(apply, schema)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO + right
    mixed ^= mixed >> 32
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed ^ (mixed >> 29)
