"""PII detection and masking for email addresses, IP addresses, card and phone numbers, including obfuscated ones.

Detectors run on both the original and the deobfuscated text. Spans in the deobfuscated text are mapped back
through each transducer to source offsets. No shuffle is required, and a vectorized prefilter skips per-row
Python processing for texts that no detector or transducer could match.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from pantrylake.llm.columns import (
    apply_batched_udf,
    where_matching,
    sanitize_text,
    with_text,
)
from pantrylake.llm.deobfuscation import Transducer, cascade, map_to_source_span
from pantrylake.llm.spans import (
    ARROW_FINDINGS_TYPE,
    BATCH_SIZE_BYTES,
    FINDINGS_TYPE,
    Finding,
    mask,
)


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


# Pattern and match validator for each PII kind. (*SKIP) does not affect the matches: it prevents a long
# non-matching run from being retried at every character.
DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(DETECTORS)
_DETECTOR_TRIGGER = "[0-9@]"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `findings` column, sorted by kind in `KINDS` order and then by position; see `Finding`.

    For each kind, takes the leftmost non-overlapping matches and drops those that fail validation.
    Matches found only after deobfuscation are included with `by_pattern` set to false.

    Null and empty texts have no findings. Every row, including duplicates, is scanned independently and
    without truncation. Only the text column is read. Empty input returns no rows.
    """
    return docs.withColumn(
        "findings",
        coalesce(_scan(_find_pii, FINDINGS_TYPE, ARROW_FINDINGS_TYPE), array()),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each finding with a placeholder such as `[EMAIL]`. Nulls and texts without PII pass through unchanged.

    Masking repeats until there are no findings, since one match can prevent detection of an identifier right after it.
    """
    return with_text(docs, _scan(_mask_pii, "string", pa.string()))


def _scan(
    function: Callable[[Sequence[Transducer], str], object],
    kind: str,
    arrow_type: pa.DataType,
) -> Column:
    transducers = cascade()
    trigger = "|".join(
        [_DETECTOR_TRIGGER, *(transducer.trigger for transducer in transducers)]
    )
    scan_batch = partial(
        where_matching,
        trigger=trigger,
        function=partial(function, transducers),
        kind=arrow_type,
    )
    return apply_batched_udf(
        lambda: scan_batch, kind, BATCH_SIZE_BYTES, sanitize_text()
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_pii(transducers: Sequence[Transducer], text: str) -> list[Finding]:
    by_pattern = dict.fromkeys(_detect(text), True)
    deobfuscated, alignments = text, []
    for transducer in transducers:
        deobfuscated, edits = transducer.rewrite(deobfuscated)
        alignments.append(edits)
    if deobfuscated != text:
        for kind, start, end in _detect(deobfuscated):
            for edits in reversed(alignments):
                start, end = map_to_source_span(edits, start, end)
            by_pattern.setdefault((kind, start, end), False)
    findings = [
        Finding(*span, is_direct_match) for span, is_direct_match in by_pattern.items()
    ]
    return sorted(
        findings, key=lambda found: (KINDS.index(found.kind), found.start, found.end)
    )


def _mask_pii(transducers: Sequence[Transducer], text: str) -> str | None:
    masked = None
    while findings := _find_pii(transducers, text):
        text = masked = mask(text, findings)
    return masked
