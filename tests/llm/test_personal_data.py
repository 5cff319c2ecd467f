"""Test detection of plain and obfuscated PII. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from pantrylake.llm import queries
from pantrylake.llm.personal_data import KINDS, find_personal_data, mask_personal_data
from tests.llm.support import collect_by_doc_id, documents, read_stored_documents
from tests.support import assert_same_rows, create_dataframe

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

OBFUSCATED_CASES = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)mail.example.org"),
    ("email", "ann dot lee at example dot org"),
    ("email", "ann AT example.org"),
    ("email", "jоhn@exаmple.org"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "an\u200bn\u200d\u200b@exam\u00adple [dot] org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot Seven"),
    ("card", "four one one one " + "one-one-one-one " * 2 + "1111"),
    ("card", "𝟒𝟏𝟏𝟏 ١١١١ 1111\u20111111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null fünf fünf fünf 01 23 45"),
]


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + position % 2))))
        for position, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }.get(kind, True)


def find_reference_spans(text):
    patterns = {
        kind: pattern
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
    }
    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_query_matches_reference_patterns(spark, corpus_dir):
    expected = []
    for doc_id, text in read_stored_documents(corpus_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, corpus_dir), expected)


def test_pattern_spans_match_reference_on_random_input(spark):
    rng = random.Random(1)
    fragments = [
        "4111",
        "1111",
        "0",
        ".25",
        ".256",
        "1.007.3",
        ".",
        " ",
        "-",
        "+",
        "(",
        "@",
        "a",
        "b.c",
        "😀",
        " dot ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(6000)]
    findings = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "findings"
    )
    pattern_spans = [
        [
            (finding["kind"], finding["start"], finding["end"])
            for finding in row
            if finding["by_pattern"]
        ]
        for row in findings
    ]
    assert pattern_spans == [find_reference_spans(text) for text in texts]
    assert {span[0] for row in pattern_spans for span in row} == set(KINDS)


def test_obfuscated_pii_spans_map_to_source_offsets(spark):
    texts = [
        f"😀\u200b two (dot) notes: {obfuscated}\u200b; end"
        for _, obfuscated in OBFUSCATED_CASES
    ]
    findings = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "findings"
    )
    obfuscated_matches = [
        [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in row
            if not finding["by_pattern"]
        ]
        for text, row in zip(texts, findings)
    ]
    assert obfuscated_matches == [[case] for case in OBFUSCATED_CASES]


def test_no_false_positives_on_ordinary_text(spark):
    texts = [
        "Look at example.org at one or two, on the dot.",
        "Привет, это обычный текст",
        "version 1.2.3 plus 4",
    ]
    assert collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "findings"
    ) == [[], [], []]


def test_long_non_matching_input_takes_linear_time(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1." * 3 + "9" * 500_000,
        "a at " * 100_000 + "7",
    ]
    assert (
        collect_by_doc_id(find_personal_data(documents(spark, texts)), "findings")
        == [[]] * 4
    )


def test_masking_replaces_all_findings_and_preserves_other_text(spark):
    texts = [
        "é ann [at] example.org, +1 (202) 555-0143.",
        "192.0.2.7 4111111111111111",
        "clean 7",
        None,
    ]
    docs_df = create_dataframe(
        spark,
        [(*doc, -1) for doc in enumerate(texts)],
        "doc_id bigint, text string, n_chars bigint",
    )
    expected = [
        ("é [EMAIL], [PHONE].", 19),
        ("[IP] [CARD]", 11),
        ("clean 7", -1),
        (None, -1),
    ]
    assert collect_by_doc_id(mask_personal_data(docs_df), "text", "n_chars") == expected
