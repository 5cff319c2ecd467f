"""Detect credentials by pattern, and random strings by their characters-per-token ratio.

A BPE vocabulary has long tokens for natural text but not for random data: words average three or more
characters per token, and random keys fewer than two. The scan needs no shuffle, and a vectorized prefilter
skips per-row Python processing for texts with no candidates.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from pantrylake.llm.columns import (
    apply_batched_udf,
    where_matching,
    sanitize_text,
    with_text,
)
from pantrylake.llm.spans import (
    ARROW_FINDINGS_TYPE,
    BATCH_SIZE_BYTES,
    FINDINGS_TYPE,
    Finding,
    mask,
)
from pantrylake.llm.vocabularies import read_vocabulary

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 2.0

PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
MIN_ASSIGNED_CHARS = 12
KINDS = (*PATTERNS, "random")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ENCODE_CHUNK_CHARS = 4096
_PREFILTER_PATTERN = r"""[A-Za-z0-9+/_-]{16}|[:=] *["']?[A-Za-z0-9+/_.=-]{12}"""

# Allowlist of strings that may tokenize poorly but are not secrets.
_DIGEST = re.compile(
    r"""
    (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )  # MD5 and SHA
    | sha(?:1|256|384|512)-.+                                   # integrity values of packages and scripts
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                # content identifiers
    """,
    re.VERBOSE,
)
_UUID = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# Matches identifiers and paths. Single-case random keys match too, so the words must also tokenize like natural text.
_NAME = re.compile(
    rf"""
    (?: {_UUID.pattern}                                                                       # UUIDs,
      | (?: [A-Z]?[a-z]++ (?:[A-Z][a-z]{{2,}}+)*+ | [A-Z]++ ) [0-9]{{0,4}}+ (?![A-Za-z0-9])   # words
      | [0-9]++ (?![A-Za-z]) | [/_-]                                                          # and numbers
    )++
    """,
    re.VERBOSE,
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_WORD_CHARS = 12
_LONG_TOKEN_CHARS = 4
# The vocabulary's original pre-tokenization pattern, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def find_secrets(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a `findings` array to each document, sorted by start and then by kind in `KINDS` order; see `Finding`.

    Each of the `PATTERNS` contributes its leftmost non-overlapping matches. An assignment span covers both the
    name and the value, and is dropped if the value is too short. A `random` finding is a run of 20 or more
    base64 characters that is not a known digest or identifier and has fewer than `max_chars_per_token`
    characters per token under the tiktoken rank file `vocabulary`. A run counts as an identifier only if its
    letters, excluding UUIDs, tokenize like natural text.

    Null and empty texts have no findings. Each row is scanned independently, without truncation or
    deduplication, and only the text column is read. Empty input returns no rows.
    """
    findings = _scan(
        docs,
        vocabulary,
        max_chars_per_token,
        _find_secrets,
        FINDINGS_TYPE,
        ARROW_FINDINGS_TYPE,
    )
    return docs.withColumn("findings", coalesce(findings, array()))


def mask_secrets(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace each finding with a label such as `[ACCESS]`. Nulls and texts without findings are left unchanged."""
    return with_text(
        docs,
        _scan(
            docs, vocabulary, max_chars_per_token, _mask_secrets, "string", pa.string()
        ),
    )


def _scan(
    docs: DataFrame,
    vocabulary: str,
    max_chars_per_token: float,
    function: Callable[..., object],
    kind: str,
    arrow_type: pa.DataType,
) -> Column:
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary)
    )

    def build_scanner() -> Callable[[pa.Array], pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, broadcast_vocab.value.splitlines())
        }
        encoding = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return partial(
            where_matching,
            trigger=_PREFILTER_PATTERN,
            function=partial(function, encoding, max_chars_per_token),
            kind=arrow_type,
        )

    return apply_batched_udf(build_scanner, kind, BATCH_SIZE_BYTES, sanitize_text())


def _find_secrets(
    encoding: tiktoken.Encoding, max_chars_per_token: float, text: str
) -> list[Finding]:
    findings = [
        Finding(kind, *match.span(), True)
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_CHARS
    ]
    for match in _CANDIDATE.finditer(text):
        if _is_random(encoding, max_chars_per_token, match[0].rstrip("=")):
            findings.append(Finding("random", *match.span(), False))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _is_random(
    encoding: tiktoken.Encoding, max_chars_per_token: float, candidate: str
) -> bool:
    if _DIGEST.fullmatch(candidate) or len(candidate) >= max_chars_per_token * sum(
        map(len, _encode_in_chunks(encoding, candidate))
    ):
        return False
    if not _NAME.fullmatch(candidate):
        return True
    words = _WORD.findall(_UUID.sub("-", candidate))
    # Also check each long word on its own, so that real words surrounding a key do not hide it.
    groups = [words, *([word] for word in words if len(word) >= _LONG_WORD_CHARS)]
    return not all(_tokenize_like_words(encoding, group) for group in groups)


def _tokenize_like_words(encoding: tiktoken.Encoding, words: list[str]) -> bool:
    """Return whether each word is a single token, or long tokens cover at least a third of the letters.

    Words are encoded as lowercase, space-separated prose. The characters-per-token ratio is unsuitable here
    because abbreviations score as low as random strings.
    """
    prose = "".join(f" {word}" for word in words).lower()
    tokens = [
        token
        for chunk in _encode_in_chunks(encoding, prose)
        for token in encoding.decode_tokens_bytes(chunk)
    ]
    covered_chars = sum(
        len(token.lstrip()) for token in tokens if len(token) >= _LONG_TOKEN_CHARS
    )
    return len(tokens) == len(words) or 3 * covered_chars >= sum(map(len, words))


def _encode_in_chunks(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """Encode text in chunks, because the encoder's regex engine overflows its stack on very long input."""
    return (
        encoding.encode_ordinary(text[start : start + _ENCODE_CHUNK_CHARS])
        for start in range(0, len(text), _ENCODE_CHUNK_CHARS)
    )


def _mask_secrets(
    encoding: tiktoken.Encoding, max_chars_per_token: float, text: str
) -> str | None:
    findings = _find_secrets(encoding, max_chars_per_token, text)
    return mask(text, findings) if findings else None
