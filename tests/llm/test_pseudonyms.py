"""Test that pseudonyms are valid, consistent, unique and reversible. PII and keys are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, assign_doc_ids, make_dirty_df
from tests.support import collect_by_key, collect_sorted_rows
from tightknit.llm.pseudonyms import feistel_permute, pseudonymize, reidentify
from tightknit.llm.queries import read_table

pytestmark = pytest.mark.usefixtures("no_python")

KEY = "made-up key"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "phone": ["+1 (415) 555-0134", "415.555.0134", "+14155550134"],
    "international_phone": ["+44 20 7946 0958"],
    "ssn": ["123-45-6789", "899-01-0001"],
    "ip": ["192.0.2.17"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024"],
    "email": ["Ada.Quill7@example.com", "ada.quill7@example.org"],
    "credential": [f"token = '{'0a1b2c3d' * 5}'", f"API_KEY:{'0A1B2C3D' * 5}"],
}
INVALID_PII_TEXT = "4111111111111112 2023-02-29 256.1.1.1 1.2.3.4.5 666-12-3456 115-555-0134 v4.0 a@b 1999"
INVALID_PII_TEXT += f" commit {'0a1b2c3d' * 5} key=0a1b2c3d"


@pytest.fixture(scope="module")
def replaced(spark):
    """Pseudonymize each sample in its own document and return the pseudonyms by PII type."""
    cases = [
        (pii_type, value)
        for pii_type, values in PII_SAMPLES.items()
        for value in values
    ]
    docs = documents(spark, assign_doc_ids(f"see {value}, ok" for _, value in cases))
    pseudonyms = {pii_type: [] for pii_type in PII_SAMPLES}
    for (_, text, count, pii_types), (pii_type, value) in zip(
        collect_sorted_rows(pseudonymize(docs, KEY)), cases
    ):
        assert (count, pii_types) == (1, [pii_type]) and value not in text
        pseudonyms[pii_type].append(text.removeprefix("see ").removesuffix(", ok"))
    return pseudonyms


def extract_digits(value):
    return re.sub(r"\D", "", value)


def layout(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def test_pseudonyms_preserve_format_and_are_valid(replaced):
    for pii_type in PII_SAMPLES.keys() - {"ip"}:
        assert list(map(layout, replaced[pii_type])) == list(
            map(layout, PII_SAMPLES[pii_type])
        )
    for card in replaced["card"]:
        luhn_terms = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(extract_digits(card)[::-1])
        )
        assert sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    assert all(
        re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", n)
        for n in replaced["ssn"]
    )
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", replaced["phone"][0])
    assert re.fullmatch(r"token = '[0-9a-f]{40}'", replaced["credential"][0])
    IPv4Address(replaced["ip"][0])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert extract_digits(replaced["card"][0]) == extract_digits(replaced["card"][1])
    assert len({extract_digits(phone)[-10:] for phone in replaced["phone"]}) == 1
    assert len({email.split("@")[0].lower() for email in replaced["email"]}) == 1
    assert replaced["credential"][1][-40:].lower() in replaced["credential"][0]
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y")
    assert len(set(map(datetime.strptime, replaced["date"], date_formats))) == 1


def test_unassigned_phone_codes_after_country_code_map_to_unassigned_codes(spark):
    phones = assign_doc_ids(
        f"+1 ({code:03}) {999 - code:03}-0134" for code in range(0, 1000, 8)
    )
    pseudonymized = pseudonymize(documents(spark, phones), KEY)
    for doc_id, pseudonym in collect_by_key(
        pseudonymized.select("doc_id", "text")
    ).items():
        assert pseudonym != phones[doc_id] and layout(pseudonym) == layout(
            phones[doc_id]
        )
        assert all(
            (pseudonym[pos] < "2") == (phones[doc_id][pos] < "2") for pos in (4, 9)
        )
    assert (
        collect_by_key(reidentify(pseudonymized, KEY).select("doc_id", "text"))
        == phones
    )


def test_feistel_network_is_key_dependent_permutation(spark):
    row = expr("array(id % 4, id div 4 % 5, id div 20)")
    permuted_cols = (
        feistel_permute(row, lit([4, 5, 6]), lit("t"), key, False)
        for key in (KEY, "another")
    )
    rows, first, second = zip(
        *collect_sorted_rows(
            spark.range(120).select(row, *permuted_cols).toDF("a", "b", "c")
        )
    )
    assert sorted(first) == sorted(second) == list(rows)
    assert sum(a == b for a, b in zip(first, second)) < 8


def test_non_pii_text_is_unchanged(spark):
    long_text = "x" * 10**6 + " 1" * 10**5 + " " + "a." * 10**5 + "@"
    docs = make_dirty_df(
        documents(
            spark, assign_doc_ids([*EDGE_CASE_TEXTS, INVALID_PII_TEXT, long_text])
        )
    )
    expected = docs.selectExpr("doc_id", "text", "0", "slice(array(''), 1, 0)")
    assert collect_sorted_rows(pseudonymize(docs, KEY)) == collect_sorted_rows(expected)


def test_reidentify_restores_original_text(spark, small_data):
    all_pii = " ".join(value for values in PII_SAMPLES.values() for value in values)
    docs = read_table(spark, small_data, "documents")
    docs = docs.union(
        documents(
            spark, {-1: f"{INVALID_PII_TEXT}; {all_pii.replace('0958', '0958;')}."}
        )
    )
    pseudonymized = pseudonymize(docs, KEY)
    assert collect_by_key(pseudonymized.select("doc_id", "n_replaced"))[-1] == sum(
        map(len, PII_SAMPLES.values())
    )
    restored = reidentify(pseudonymized, KEY).select("doc_id", "text")
    assert collect_sorted_rows(restored) == collect_sorted_rows(
        docs.select("doc_id", "text")
    )


def test_accepts_empty_table_and_rejects_empty_key(spark):
    assert collect_sorted_rows(pseudonymize(documents(spark, {}), KEY)) == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, {}), "")
