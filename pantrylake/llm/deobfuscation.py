"""Transducers that deobfuscate text while tracking character offsets back to the source."""

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import regex

# Cyrillic and Greek homoglyphs, and their Latin equivalents in the same order.
LOOKALIKES = "аеіјкорсѕухАВЕІЈКМНОРСЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN = "aeijkopcsyxABEIJKMHOPCSTXaikvopuABEZHIKMNOPTYX"

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Excludes ASCII and accented Latin-1 letters, which are not treated as obfuscation.
_UNUSUAL_CHAR = r"[^\x00-\x9f\xc0-\xff]"
_AT_IN_BRACKETS = r"[\[({<] ?(?i:at|arroba|arobase|@) ?[\])}>]"
_DOT_IN_BRACKETS = r"[\[({<] ?(?i:dot|punkt|point|punto|\.) ?[\])}>]"
_OBFUSCATED_DOT = rf"(?: ?{_DOT_IN_BRACKETS} ?| (?i:dot) |_(?i:dot)_)"
# A bare "at" is common in English, so only match it before a hostname with an obfuscated dot.
_BARE_AT = rf" (?i:at) (?=[A-Za-z0-9.-]++{_OBFUSCATED_DOT}[A-Za-z])"
_OBFUSCATED_AT = (
    rf" ?{_AT_IN_BRACKETS} ?|_(?i:at)_|{_BARE_AT}|(?<=[a-z0-9]) (?:AT|@) (?=[a-z])"
)


class Edit(NamedTuple):
    """A length-changing replacement: its span in a transducer's output and the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A rewrite rule for matches of `pattern`. It never changes a text with no match for the RE2 `trigger`."""

    trigger: str
    pattern: "regex.Pattern"
    output: Callable[["regex.Match"], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that align it with the input."""
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: regex.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def map_to_source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a span of a transducer's output back to the corresponding span of its input."""

    def map_position(position: int) -> tuple[int, int]:
        edit = edits[bisect_right(edits, position, key=lambda e: e.start) - 1]
        source_position = edit.source_end + position - edit.end
        return (
            (edit.source_start, edit.source_end)
            if position < edit.end
            else (source_position, source_position + 1)
        )

    return map_position(start)[0], map_position(end - 1)[1]


@cache
def cascade() -> tuple[Transducer, ...]:
    """Return the transducers in order: invisible characters, homoglyphs, spelled-out digits, then at/dot/plus."""
    homoglyphs = _build_homoglyph_map()
    word_to_digit = {
        word: str(digit)
        for words in DIGIT_WORDS
        for digit, word in enumerate(words.split())
    }
    digit_pattern = f"(?i:{'|'.join(word_to_digit)})"
    return (
        Transducer(_UNUSUAL_CHAR, regex.compile(r"\p{Cf}+"), lambda _: ""),
        Transducer(
            _UNUSUAL_CHAR,
            regex.compile(f"{_UNUSUAL_CHAR}+"),
            lambda match: match[0].translate(homoglyphs),
        ),
        Transducer(
            rf"\b{digit_pattern}\b",
            regex.compile(rf"\b({digit_pattern})\b(?:(?:,? |-)(?={digit_pattern}\b))?"),
            lambda match: word_to_digit.get(match[1].lower(), match[0]),
        ),
        Transducer(
            rf"{_AT_IN_BRACKETS}|_(?i:at)_|{_OBFUSCATED_DOT}| (?:AT|@) |(?i:plus) ?[0-9]",
            regex.compile(
                rf"({_OBFUSCATED_AT})|({_OBFUSCATED_DOT})|(\b(?i:plus) ?(?=[0-9]))"
            ),
            lambda match: "@.+"[match.lastindex - 1],
        ),
    )


def _build_homoglyph_map() -> dict[int, str]:
    """Build a translation table to ASCII based on NFKC normalization, digit value or visual similarity."""
    table = {
        ord(homoglyph): latin
        for homoglyph, latin in zip(LOOKALIKES, LATIN, strict=True)
    }
    for character in map(chr, range(0xA0, 0x20000)):
        normalized = unicodedata.normalize("NFKC", character)
        category = unicodedata.category(character)
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
        elif category == "Nd":
            table[ord(character)] = str(unicodedata.digit(character))
        elif category == "Pd":
            table[ord(character)] = "-"
    return table | {ord("。"): ".", ord("−"): "-"}
