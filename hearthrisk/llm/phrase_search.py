"""Exact phrase matching on word boundaries."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick

# These scripts put no spaces between words, so a word may end at any of their characters.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)


def index_phrases(phrases: Iterable[tuple[int, str]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from (id, phrase) pairs.

    Phrases must be non-empty. The automaton maps each phrase to its length and all of its IDs.
    """
    ids_by_phrase = defaultdict(list)
    for phrase_id, phrase in phrases:
        ids_by_phrase[phrase].append(phrase_id)
    automaton = ahocorasick.Automaton()
    for phrase, phrase_ids in ids_by_phrase.items():
        automaton.add_word(phrase, (len(phrase), phrase_ids))
    automaton.make_automaton()
    return automaton


def find_phrases(
    texts: Sequence[str], automaton: ahocorasick.Automaton
) -> set[tuple[int, int]]:
    """Return (text index, phrase ID) pairs for matches that start and end on word boundaries."""
    return {
        (text_index, phrase_id)
        for text_index, text in enumerate(texts)
        for end_index, (length, phrase_ids) in automaton.iter(text)
        if _is_word_boundary(text, end_index + 1 - length)
        and _is_word_boundary(text, end_index + 1)
        for phrase_id in phrase_ids
    }


def _is_word_boundary(text: str, position: int) -> bool:
    return position in (0, len(text)) or not (
        _is_word_character(text[position - 1]) and _is_word_character(text[position])
    )


def _is_word_character(character: str) -> bool:
    """Return whether a character is a letter, mark or digit in a script with space-delimited words."""
    is_word_category = unicodedata.category(character)[0] in "LMN"
    return is_word_category and not unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    )
