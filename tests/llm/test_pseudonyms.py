"""All addresses, numbers and credentials here are made up for the tests."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from hailgrid.llm import queries
from hailgrid.llm.feistel import FeistelCipher
from hailgrid.llm.pseudonyms import pseudonymize
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents
from tests.support import get_physical_plan, records, table

PII_SAMPLES = {
    "Jo.Doe+7@mail.example.org": "email",
    "jo.doe+7@MAIL.example.org": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "+1 (316) 555-2121": "phone",
    "316-555-2121": "phone",
    "+44 20 7946 0958": "phone",
    "667-45-6789": "ssn",
    "203.0.113.9": "ipv4",
    "2001:db8:0:1:2:3:4:ff00": "ipv6",
    "00:00:5E:00:53:AF": "mac",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "February 29, 2024": "date",
    "password=00ff00ff00ff00ff00": "credential",
    'token = "Made-Up-0-Value': "credential",
    "AKIA" + "MADEUP0" * 2 + "XY": "credential",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789",
    "203.0.113.256",
    "1.2.3.4.5",
    "face::add at 12:30:45",
    "2023-02-29",
    "1492-10-12",
    "version 2.0 of 1999, token: something",
    "",
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, dict]:
    values = [*PII_SAMPLES, *NON_PII_SAMPLES]
    docs = documents(spark, [f"Né ({value}). And {value}" for value in values])
    result_df = pseudonymize(docs, "first secret")
    assert not re.search("Python|Exchange|first secret", get_physical_plan(result_df))
    return {values[row["doc_id"]]: row for row in records(result_df)}


@pytest.fixture(scope="module")
def pseudonym(replaced) -> dict[str, str]:
    return {
        value: replaced[value]["pseudonyms"][0]["pseudonym"] for value in PII_SAMPLES
    }


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_replaces_pii_in_place(replaced, pseudonym, value):
    replacement = pseudonym[value]
    assert replacement != value
    assert replaced[value]["text"] == f"Né ({replacement}). And {replacement}"
    assert (
        replaced[value]["pseudonyms"]
        == [{"kind": PII_SAMPLES[value], "pseudonym": replacement}] * 2
    )
    if PII_SAMPLES[value] in ("email", "card", "iban", "phone", "ssn"):
        assert shape(replacement) == shape(value)


@pytest.mark.parametrize("value", NON_PII_SAMPLES)
def test_values_failing_validation_are_unchanged(replaced, value):
    assert replaced[value]["text"] == f"Né ({value}). And {value}"
    assert replaced[value]["pseudonyms"] == []


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        extract_digits(pseudonym["4111-1111-1111-1111"])
        == pseudonym["4111111111111111"]
    )
    assert extract_digits(pseudonym["+1 (316) 555-2121"])[1:] == extract_digits(
        pseudonym["316-555-2121"]
    )
    assert (
        len(
            {
                replacement.lower()
                for original, replacement in pseudonym.items()
                if "@" in original
            }
        )
        == 1
    )
    date_formats = {
        "02/29/2024": "%m/%d/%Y",
        "29.02.2024": "%d.%m.%Y",
        "February 29, 2024": "%B %d, %Y",
    }
    dates = {
        datetime.strptime(pseudonym[original], fmt).date()
        for original, fmt in date_formats.items()
    }
    assert dates == {date.fromisoformat(pseudonym["2024-02-29"])}


def test_pseudonyms_are_valid_and_depend_on_the_secret(spark, pseudonym):
    ipaddress.IPv4Address(pseudonym["203.0.113.9"])
    ipaddress.IPv6Address(pseudonym["2001:db8:0:1:2:3:4:ff00"])
    assert re.fullmatch(
        "password=[0-9a-f]{18}", pseudonym["password=00ff00ff00ff00ff00"]
    )
    docs = documents(spark, ["; ".join(pseudonym.values()), "; ".join(pseudonym)])
    second_pass_row, rekeyed_row = records(pseudonymize(docs, "second secret"))
    assert [entry["kind"] for entry in second_pass_row["pseudonyms"]] == list(
        PII_SAMPLES.values()
    )
    assert not {entry["pseudonym"] for entry in rekeyed_row["pseudonyms"]} & set(
        pseudonym.values()
    )


def test_feistel_cipher_is_a_permutation(spark):
    domain_df = spark.range(3 * 7 * 10).selectExpr(
        "array(id % 3, id DIV 3 % 7, id DIV 21) AS old"
    )
    permuted = FeistelCipher("secret").permute(col("old"), lit([3, 7, 10]), "test")
    pairs = domain_df.select("old", permuted).collect()
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_handles_edge_case_rows(spark, pseudonym):
    filler = "1-" * 100_000 + "a" * 300_000 + " a@" * 50_000
    input_rows = [
        (None, None, None),
        *[(1, "667-45-6789", "s")] * 2,
        (2, filler + " 667-45-6789", "s"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, input_rows).selectExpr(
        "*", "1 AS _found", "2 AS pseudonyms"
    )
    result_df = pseudonymize(docs, "first secret")
    replacement = pseudonym["667-45-6789"]
    assert result_df.columns == docs.columns
    actual = [
        (row["text"], row["_found"], len(row["pseudonyms"]))
        for row in records(result_df)
    ]
    assert actual == [
        (None, 1, 0),
        (replacement, 1, 1),
        (replacement, 1, 1),
        (f"{filler} {replacement}", 1, 1),
    ]
    assert result_df.limit(0).collect() == []


def test_replaces_contact_details_in_full_table(spark, one_city):
    contact_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    after = dict(
        queries.pseudonymized_documents(spark, one_city).drop("n_pseudonyms").collect()
    )
    before = dict(
        queries.read(spark, one_city, "documents").select("doc_id", "text").collect()
    )
    assert any(map(contact_pattern.search, before.values()))
    for doc_id, text in before.items():
        assert not any(
            value in after[doc_id] for value in contact_pattern.findall(text)
        )
        assert after[doc_id] == text or re.search(r"\d|@|AKIA", text)
