"""Tests for PII pseudonymization. All personal data and keys here are fake."""

import re
from datetime import date

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sorted_rows,
    make_document_rows,
)
from tillcast.llm import queries
from tillcast.llm.edits import edited
from tillcast.llm.feistel import FeistelCipher
from tillcast.llm.pseudonyms import find_pseudonym_edits, pseudonymize

CIPHER = FeistelCipher(b"test key")

VALID_PII = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
    "203.0.113.57": "ip_address",
    "+1 (555) 555-0142": "phone",
    "555-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doe+7@mail.example.com": "email",
}
INVALID_PII = (
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "2021-02-29",
        "1066-10-14",
        "256.1.1.1",
    ),
    *(
        "1.2.3.4.5",
        "version 4.0.",
        "a4111111111111111",
        "0.4111111111111111",
        "+12",
        "@example.com",
        "12345",
    ),
)


def pseudonymize_text(text, cipher=CIPHER):
    return edited(text, find_pseudonym_edits(text, cipher))


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [CIPHER.permute(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [CIPHER.inverse().permute(value, size, "t") for value in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_is_valid_and_preserves_format(value):
    text = f"Sée {value}, or ({value})."
    result = pseudonymize_text(text)
    assert value not in result and shape(result) == shape(text)
    assert [edit.kind for edit in find_pseudonym_edits(result, CIPHER)] == [
        VALID_PII[value]
    ] * 2
    assert pseudonymize_text(result, CIPHER.inverse()) == text
    assert pseudonymize_text(text, FeistelCipher(b"another key")) != result


@pytest.mark.parametrize("text", INVALID_PII)
def test_invalid_pii_is_unchanged(text):
    assert pseudonymize_text(text) == text


def test_detects_valid_pii_overlapping_an_invalid_match():
    assert pseudonymize_text("2024 4111 1111 1111 1111") == "2024 " + pseudonymize_text(
        "4111 1111 1111 1111"
    )


def test_pseudonym_is_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert (
        f"{date.fromisoformat(pseudonymize_text('1999-12-31')):%d.%m.%Y %m/%d/%Y}"
        == pseudonymize_text("31.12.1999 12/31/1999")
    )
    assert (
        pseudonymize_text("1999-12-31T23:59")
        == pseudonymize_text("1999-12-31") + "T23:59"
    )
    assert re.sub(r"\D", "", pseudonymize_text("+1 (555) 555-0142")) == "1" + re.sub(
        r"\D", "", pseudonymize_text("555-555-0142")
    )
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )


def test_pseudonym_is_consistent_across_documents(spark):
    rows = EDGE_CASE_ROWS + make_document_rows(
        *(f"😀 {value} paid" for value in [*VALID_PII, *VALID_PII])
    )
    result = pseudonymize(documents(spark, rows), CIPHER)
    expected = [
        (row[0], pseudonymize_text(row[1] or ""), int(row not in EDGE_CASE_ROWS))
        for row in rows
    ]
    assert collect_sorted(result, "doc_id", "text", "n_pseudonyms") == sorted_rows(
        expected
    )
    assert result.filter("doc_id = 0").first().spans == [("card", 2, 18)]
    assert pseudonymize(documents(spark, []), CIPHER).collect() == []


def test_query_warns_without_secret_key(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        default_key_rows = (
            queries.pseudonymized_texts(spark, sample_dir)
            .filter("n_pseudonyms > 0")
            .collect()
        )
    spark.conf.set(queries.SECRET_CONF_KEY, "test key")
    secret_key_rows = (
        queries.pseudonymized_texts(spark, sample_dir)
        .filter("n_pseudonyms > 0")
        .collect()
    )
    spark.conf.unset(queries.SECRET_CONF_KEY)
    assert len(default_key_rows) == len(secret_key_rows) > 0
    assert not {row.text for row in default_key_rows} & {
        row.text for row in secret_key_rows
    }
