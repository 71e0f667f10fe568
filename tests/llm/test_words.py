"""Tests for word splitting. All texts are synthetic, and most are intentionally malformed."""

from itertools import product

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlens.llm.vocabulary import SPLIT_PATTERN
from chartlens.llm.words import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_kinds,
    split_words,
)

CHARACTERS = "'strevmldS1.\n\t\x00\x1c\x85\u00a0\u2028\u3000é\u0301漢😀𝐀½"
TEXT_FRAGMENTS = [*CHARACTERS, " ", "  ", "'ll", "'re"]


def assert_split_matches_regex(texts: list[str]) -> None:
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert split_words(texts, character_kinds()).to_pylist() == expected


def test_split_matches_regex_for_all_short_texts():
    alphabet = "'sl1. \n\u3000"
    texts = [
        "".join(chars) for size in range(6) for chars in product(alphabet, repeat=size)
    ]
    assert_split_matches_regex(texts)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_split_matches_regex_for_random_batches(texts):
    assert_split_matches_regex(texts)


def test_words_do_not_cross_text_boundaries():
    assert_split_matches_regex(
        ["we'", "ll", "we'l", "l", "", "a ", "b", "  ", " ", "c'"]
    )


def test_classifies_characters_by_kind():
    examples = {
        LETTER: "aßж漢𝐀",
        NUMBER: "7½٣",
        SPACE: " \n\x85\u3000",
        OTHER: "'\x1c\u0301😀",
    }
    for kind, characters in examples.items():
        assert {character_kinds()[ord(character)] for character in characters} == {kind}
