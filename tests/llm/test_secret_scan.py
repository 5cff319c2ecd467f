"""Test secret detection by pattern and by token efficiency. All keys and passwords here are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from pantrylake.errors import InputError
from pantrylake.llm import queries
from pantrylake.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.support import collect_by_doc_id, documents, read_stored_documents
from tests.support import assert_same_rows

# Maps each secret kind to (regex, capture group to measure, minimum group length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_random_strings(spark, texts):
    findings = collect_by_doc_id(find_secrets(documents(spark, texts)), "findings")
    return [
        [
            text[finding["start"] : finding["end"]]
            for finding in row
            if finding["kind"] == "random"
        ]
        for text, row in zip(texts, findings)
    ]


def test_query_matches_reference_patterns(spark, corpus_dir):
    expected = []
    for doc_id, text in read_stored_documents(corpus_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(
        queries.secret_spans(spark, corpus_dir).drop("spans", "n_random"), expected
    )


def test_pattern_spans_match_reference_on_random_input(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_KEY",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEF7",
        "abcdef12",
        "0123",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    findings = collect_by_doc_id(find_secrets(documents(spark, texts)), "findings")
    pattern_spans = [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row
            if finding["by_pattern"]
        ]
        for row in findings
    ]
    assert pattern_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for row in pattern_spans for span in row} == set(REFERENCE_PATTERNS)


def test_detects_random_strings_by_low_token_efficiency(spark):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randrange(18, 48))).decode()
        for _ in range(500)
    ]
    detected = find_random_strings(spark, [f"é, use {key} here" for key in keys])
    assert sum(row == [key] for row, key in zip(detected, keys)) >= 495


def test_detects_random_keys_formatted_as_identifiers(spark):
    # These keys are synthetic test data.
    keys = [
        "qzxkvjwpmfhtrbnglcdyqzxk",
        "QZXKVJWPMFHTRBNGLCDY",
        "xkqz-vjwp-mfht-rbng-lcdy",
        "XKQ_ZVJ_WPM_FHT_RBN_GLC",
    ]
    keys += [
        "Qzxkvjwpmfhtrbnglcdy2024",
        "xkqzvjwp/mfhtrbng/lcdy",
        "service_token_qzxkvjwpmfhtrbnglcdyqzxk".upper(),
    ]
    assert find_random_strings(spark, [f"use {key} here" for key in keys]) == [
        [key] for key in keys
    ]


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_random_keys(spark, letters):
    # These keys are synthetic test data.
    rng = random.Random(5)
    keys = [
        "-".join("".join(rng.choices(letters, k=size)) for _ in range(5))
        for size in [4, 5, 6, 8, 12] * 100
    ]
    assert (
        sum(row == [key] for row, key in zip(find_random_strings(spark, keys), keys))
        >= 495
    )


def test_very_long_candidates_are_scored_as_a_whole(spark):
    random_text = "aB" + "".join(random.Random(4).choices("qXzJkV", k=2_000_000))
    assert find_random_strings(
        spark, [random_text, "aB" + "information" * 200_000]
    ) == [[random_text], []]


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    digests = [
        hashlib.new(algorithm, b"x").hexdigest()
        for algorithm in ("md5", "sha1", "sha256", "sha512")
    ]
    integrity_hash = (
        "sha256-" + base64.b64encode(hashlib.sha256(b"x").digest()).decode()
    )
    identifiers = [
        "getElementByIdAndClassName",
        "MAX_RX_TX_BUF_SZ_V2_X86",
        "usr/lib/x86_64/gcc/v12/cc1",
        "9" * 30,
    ]
    texts = [
        *digests,
        integrity_hash,
        f"id/{uuid.uuid5(uuid.NAMESPACE_DNS, 'x')}",
        *identifiers,
        "Donaudampfschifffahrtszeug",
    ]
    assert find_random_strings(spark, [*texts, "XMLHttpRequestFactoryProvider"]) == [
        []
    ] * (len(texts) + 1)


def test_masks_overlapping_findings_once(spark):
    docs_df = documents(spark, ["a password=0123456789abcdef01 b", "plain", None])
    assert collect_by_doc_id(mask_secrets(docs_df), "text") == [
        "a [ASSIGN] b",
        "plain",
        None,
    ]


def test_missing_vocabulary_raises_input_error(spark):
    with pytest.raises(InputError, match="does not exist"):
        find_secrets(documents(spark, []), "nothing.tiktoken")
