"""Match a weighted lexicon against text that may use obfuscated spelling."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import ahocorasick

# Maps each Latin letter to its uppercase and lowercase Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Non-ASCII characters, excluding accented Latin letters, which are common and need no normalization.
_UNUSUAL_CHAR_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ž]")
# A symbol counts as leetspeak only if the word continues after it; "!" must be between two letters.
_LEET_SYMBOL_PATTERN = re.compile(rb"[@$!](?:(?<=[a-z]!)|(?<!!)[@$]?)(?=[a-z])")
_INNER_EXCLAMATION = re.compile(r"!(?<=\w!)\w")
_SYMBOLS_TO_LETTERS = bytes.maketrans(b"@$!", b"asi")
_DIGITS_TO_LETTERS = bytes.maketrans(b"01345789", b"oieastbg")
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PUNCTUATION_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def normalize_text(text: str) -> str:
    """Return lowercase words joined by single spaces, with homoglyphs and leetspeak mapped to Latin letters.

    Invisible characters are removed. Accents are preserved because they distinguish words.
    """
    normalized = (
        _UNUSUAL_CHAR_PATTERN.sub(
            _normalize_unusual_char, unicodedata.normalize("NFKC", text)
        )
        .lower()
        .encode()
        .translate(_DIGITS_TO_LETTERS)
    )
    normalized = _LEET_SYMBOL_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOLS_TO_LETTERS), normalized
    )
    return b" ".join(normalized.translate(_PUNCTUATION_TO_SPACES).split()).decode()


def _normalize_unusual_char(match: re.Match) -> str:
    category = unicodedata.category(char := match[0])
    if category[0] in "LMN":
        return _HOMOGLYPH_TO_LATIN.get(char, char)
    return "" if category == "Cf" else " "


class LexiconMatcher:
    """Aho-Corasick matcher for lexicon terms, with an allowlist of exception phrases.

    A term is a word or phrase. A trailing ``*`` makes its last word a prefix match.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]
        self._automaton = ahocorasick.Automaton()
        # "1" normalizes to "i" but can also mean "l". Add those variants first so exact spellings overwrite them.
        for l_replacement in "il":
            for term_index, entry in entries:
                if normalized := normalize_text(entry).replace("l", l_replacement):
                    pattern = (
                        f" {normalized}" if entry.endswith("*") else f" {normalized} "
                    )
                    self._automaton.add_word(
                        pattern, (term_index, len(pattern), len(normalized))
                    )
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[tuple[int, int]], int]:
        """Return the (position, term index) of each match not covered by an exception, and the text's word count."""
        normalized = normalize_text(text)
        # A "!" between letters may also end a sentence, so search both variants. Their word positions are the same.
        variants = (
            [normalized, normalize_text(text.replace("!", " "))]
            if _INNER_EXCLAMATION.search(text)
            else [normalized]
        )
        search = self._automaton.iter if len(self._automaton) else lambda variant: ()
        raw_matches = {
            match for variant in variants for match in search(f" {variant} ")
        }
        # Exceptions sort before terms at the same position.
        sorted_matches = sorted(
            (end - pattern_length, term_index is not None, term_index, length)
            for end, (term_index, pattern_length, length) in raw_matches
        )
        matches, exception_end = [], -1
        for start, is_term, term_index, length in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, start + length)
            elif start + length > exception_end:
                matches.append((start, term_index))
        return matches, normalized.count(" ") + bool(normalized)
