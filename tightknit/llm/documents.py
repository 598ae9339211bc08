"""Shared helpers for splitting text, deduplicating by id and passing document columns through."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    ltrim,
    min_by,
    replace,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from tightknit.functions.columns import ColumnOrName, to_column

WHITESPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITESPACE}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(to_column(text), lit(""))


def words(text: ColumnOrName, delimiters: str = whitespace) -> Column:
    """Split text into an array of words. Null text yields an empty array.

    Each character in ``delimiters`` costs one scan of the text, so omit any known not to occur.
    """
    # Splitting on a single literal character avoids the regex engine.
    normalized = null_to_empty(text)
    for delimiter in delimiters.replace(" ", ""):
        normalized = replace(normalized, lit(delimiter), lit(" "))
    return array_remove(split(normalized, " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return ltrim(text, lit(whitespace)) != ""


def lines(text: ColumnOrName) -> Column:
    """Split text into an array of lines, on line feeds only."""
    return split(null_to_empty(text), "\n")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not otherwise guarantee this inside lambdas.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, as required by operators that compare or join rows.

    Rows with a null id are dropped. Among rows with the same id, the one whose JSON representation
    sorts first is kept. Only the ids are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter(col("count") > 1).count():
        return df
    first_doc = min_by("doc", to_json("doc")).alias("doc")
    return packed(df, key).groupBy(key).agg(first_doc).select("doc.*")


def packed(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Pack each row into a ``doc`` struct to avoid name collisions with an operator's columns."""
    return docs.select(struct("*").alias("doc"), *extra_cols)


def unpack_documents(df: DataFrame, text: Column, *extra_cols: str) -> DataFrame:
    """Unpack the ``doc`` struct, replacing ``text`` and recomputing ``n_chars`` if present.

    ``extra_cols`` are appended and replace any document columns with the same names.
    """
    doc = col("doc").withField("text", text)
    doc = doc.dropFields(*extra_cols) if extra_cols else doc
    docs = df.select(doc.alias("doc"), *extra_cols).select("doc.*", *extra_cols)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
