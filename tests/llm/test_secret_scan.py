"""Test secret scanning and redaction. All keys and passwords in this file are fake test values."""

import random
from string import ascii_letters, digits

import pytest

from skyfurrow.llm import randomness, secret_scan
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

HEX = "9f86d081884c7d659a2feaa0c55ad015"
KEY = "q7ZPvxv3LmTTaRcj10K5nwe9HSD2uGjboFi4"

EXPECTED_SPANS = {
    'PassWord" : "hunter22" and apikey=short': "assign:13:21",
    f"\U0001f681 token = {HEX}.": "assign:10:43,hex:10:42",
    "token=token: abcdefgh": "",
    "pa\u017f\u017fword=abcdefgh to\u212aen=abcdefgh secret\n=abcdefgh": "",
    f"AKIA{'A' * 15} xAKIA{'B' * 16}": "access:21:41",
    f"{HEX[:23]} {HEX[:24]}": "random:0:23,hex:24:48",
    f"use {KEY}==, or api_key={KEY}": "random:4:40,assign:55:91",
    "getElementsByTagNameNamespace /usr/local/share/doc/python3 ABCDEFGHIJKLMNOPQRSTUV234567": "",
}


def test_detects_spans_in_handwritten_and_edge_case_texts(spark):
    long_text = generate_text(random.Random(16), 100_000)
    expected = EXPECTED_SPANS | {
        f"{long_text} {KEY}": f"random:{len(long_text) + 1}:{len(long_text) + 37}"
    }
    rows = [
        make_document(n, text) for n, text in enumerate(expected)
    ] + make_edge_case_documents()
    expected["ab" * 20_000] = "hex:0:40000"
    scanned_df = secret_scan.scan_secrets(
        add_conflicting_columns(create_df(spark, rows), "Secrets")
    )
    actual = [
        spans
        for (spans,) in scanned_df.select(secret_scan.format_spans("secrets")).collect()
    ]
    assert actual == [expected.get(row[1], "") for row in rows]


def test_redacts_key_embedded_in_path_or_identifier(spark):
    templates = [
        "GET https://example.com/accounts/settings/integrations/webhooks/{}/deliveries/latest",
        "export the_billing_service_production_signing_{} first",
        "saved as nightly-backup-of-the-customer-database-{}-before-the-migration",
    ]
    benign_texts = [
        template.format("getElementsByTagNameNamespace") for template in templates
    ]
    docs = create_df(
        spark,
        [
            make_document(1, text)
            for text in [t.format(KEY) for t in templates] + benign_texts
        ],
    )
    redacted_texts = [row.text for row in secret_scan.redact_secrets(docs).collect()]
    assert (
        redacted_texts
        == [template.format("[SECRET]") for template in templates] + benign_texts
    )


def test_key_containing_separator_is_single_span(spark):
    keys = [f"{KEY[:i]}/{KEY[i:]}" for i in range(1, len(KEY))]
    scanned_df = secret_scan.scan_secrets(
        create_df(spark, [make_document(1, key) for key in keys])
    )
    actual = {
        spans
        for (spans,) in scanned_df.select(secret_scan.format_spans("secrets")).collect()
    }
    assert actual == {f"random:0:{len(KEY) + 1}"}


def test_redaction_preserves_non_secret_content(spark):
    texts = [f"é token: {HEX}x, {KEY}!", "nothing here", "", None]
    docs = add_conflicting_columns(
        create_df(spark, [make_document(1, text) for text in texts]), "cleaned", "given"
    )
    redacted_rows = (
        secret_scan.redact_secrets(docs)
        .select("text", "n_secrets", "cleaned")
        .collect()
    )
    assert redacted_rows[0] == ("é token: [SECRET], [SECRET]!", 3, "mine")
    assert redacted_rows[1:] == [(text, 0, "mine") for text in texts[1:]]


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_keys_pass_randomness_tests_at_nominal_rate(encoding):
    rng = random.Random(encoding)
    char_classes = randomness.ENCODINGS[encoding]
    keys = ["".join(rng.choices("".join(char_classes), k=44)) for _ in range(400)]
    results = [randomness.battery(key, char_classes) for key in keys]
    for test_name in results[0]:
        assert (
            0.015
            < sum(p_values[test_name] < 0.05 for p_values in results) / len(keys)
            < 0.1
        )
    assert sum(
        len(randomness.find_random_tokens([key], 0.01)) for key in keys
    ) > 0.95 * len(keys)


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("1a1aa11a111aa1a11a1a1a11aa1a11a1", "character uniformity"),
        ("7290461835072946" + "ebfadcbeaf", "runs"),
        ("0123456789abcdefedcba9876543210", "serial correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert randomness.infer_encoding(token) == "hex"
    assert randomness.battery(token, randomness.ENCODINGS["hex"])[test] < 0.001


def test_short_keys_are_harder_to_detect_among_benign_tokens():
    rng = random.Random(17)
    benign_tokens = [f"someVeryLongIdentifier{n}" for n in range(30)]

    def count_detected_keys(length: int, other_tokens: list[str]) -> int:
        keys = (
            "".join(rng.choices(ascii_letters + digits, k=length)) for _ in range(50)
        )
        return sum(
            randomness.find_random_tokens([key, *other_tokens], 0.01) == [0]
            for key in keys
        )

    assert (
        count_detected_keys(20, benign_tokens)
        < count_detected_keys(20, [])
        < count_detected_keys(64, benign_tokens)
    )
