"""Test word tokenization."""

import re

from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_doc_ids
from tests.support import collect_by_key, get_query_plan
from tightknit.llm.documents import WORD, words


def test_splits_on_ascii_whitespace_without_regex(spark, capsys):
    # Synthetic mix of control characters and whitespace.
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, " a\tb\n\nc\x0bd\x0ce\r\nf  g\xa0h\x1ci j\x85k "]
    )
    tokenized = (
        documents(spark, texts)
        .repartition(2)
        .select("doc_id", words("text").alias("words"))
    )
    assert collect_by_key(tokenized) == {
        doc_id: re.findall(WORD, text or "") for doc_id, text in texts.items()
    }
    assert "regexp" not in get_query_plan(tokenized, capsys)
