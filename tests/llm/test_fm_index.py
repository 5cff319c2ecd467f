"""Test the suffix array, FM-index and LCP array against naive sorting and searching."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylake.llm.common_prefixes import build_lcp_array
from pantrylake.llm.fm_index import SENTINEL, FMIndex, build_suffix_array

SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 2, 5, 300]), max_size=30)
TEXTS = st.builds(
    lambda unit, repeats, tail: [*unit * repeats, *tail, SENTINEL],
    SYMBOLS,
    st.integers(1, 9),
    SYMBOLS,
)
hypothesis_settings = settings(deadline=None, database=None)


def build_index(text):
    return FMIndex(np.array(text), build_suffix_array(np.array(text)), 301)


@hypothesis_settings
@given(TEXTS)
def test_suffix_array_is_sorted(text):
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_array_is_sorted_when_text_is_too_long_for_packed_sort_keys():
    text = np.append(np.random.default_rng(0).integers(1, 200, 2**21 + 5), SENTINEL)
    text[1000:1100] = text[5000:5100]
    suffix_array = build_suffix_array(text)
    next_ranks = np.append(np.argsort(suffix_array)[1:], -1)
    assert (np.diff((text * 2**22 + next_ranks)[suffix_array]) > 0).all()


@hypothesis_settings
@given(TEXTS, st.lists(st.sampled_from([1, 2, 5, 7, 300]), min_size=1, max_size=4))
def test_locates_every_occurrence(text, pattern):
    index = build_index(text)
    [lo], [hi] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(lo, hi))) == expected


@hypothesis_settings
@given(TEXTS, st.integers(1, 40))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    suffixes = sorted(text[start:] for start in range(len(text)))
    lcp_lengths = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(build_index(text), limit).tolist() == [0, *lcp_lengths, 0]
