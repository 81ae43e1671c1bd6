"""Weighted lexicon matching and scoring for text that may contain obfuscated letters."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝ", "abekmhopctyxsijaeopcyxsijdhqw")),
    **dict(zip("вкмнт", "bkmht")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχ", "abezhikmnoptyxabeikvoptux")),
    **dict(zip("ıɑɡłø", "iaglo")),
}
# Leetspeak substitutions. The digit 1 is ambiguous (i or l), so the matcher handles it instead.
SUBSTITUTIONS = str.maketrans("0345789@$", "oeastbgas")

_ASCII = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) in "@$" else 32
    for byte in range(256)
).lower()
_BEYOND_PLAIN_LATIN = re.compile(r"[^\x00-\x7fß-öù-ÿ]+")
_SUBSTITUTES = re.compile(r"[0-9@$]+")


class _CharFoldCache(dict):
    """A lazily populated translation table from code points to their normalised forms."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category[0] in "LMN":
            self[code_point] = HOMOGLYPHS.get(character) or HOMOGLYPHS.get(
                character.lower(), character.lower()
            )
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_CHAR_FOLD_CACHE = _CharFoldCache()


def fold(text: str) -> str:
    """Normalise ``text`` to lowercase, deobfuscated words, each with a single space on either side.

    Invisible characters are removed and homoglyphs are mapped to Latin letters. Digits are substituted only when
    adjacent to a letter, so standalone numbers are unchanged. Accents are preserved because they distinguish words.
    """
    text = unicodedata.normalize("NFKC", text).encode().translate(_ASCII).decode()
    text = _BEYOND_PLAIN_LATIN.sub(lambda run: run[0].translate(_CHAR_FOLD_CACHE), text)
    return " ".join(
        ["", *_SUBSTITUTES.sub(_apply_substitutions, f" {text} ").split(), ""]
    )


def _apply_substitutions(run: re.Match) -> str:
    before = run.string[run.start() - 1]
    after = run.string[run.end()]
    chars = run[0].rstrip("@$") if after == " " else run[0]
    return chars if before == after == " " else chars.translate(SUBSTITUTIONS)


def _collapse_confusables(folded_text: str) -> str:
    return folded_text.replace("l", "i").replace("1", "i")


class Matcher:
    """An Aho-Corasick automaton over terms and exception phrases.

    Both match whole words, unless a trailing ``*`` requests a prefix match. Term matches contained in an exception
    match are ignored.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            key = fold(phrase)[:-1] if phrase.endswith("*") else fold(phrase)
            if key.strip():
                self._automaton.add_word(
                    _collapse_confusables(key),
                    [*self._automaton.get(_collapse_confusables(key), []), (key, term)],
                )
        self._automaton.make_automaton()

    def find(self, folded_text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for each match in ``folded_text``. Spans include matched boundary spaces."""
        matches, exception_matches = [], []
        for last_index, entries in (
            self._automaton.iter(_collapse_confusables(folded_text))
            if len(self._automaton)
            else ()
        ):
            for key, term in entries:
                start = last_index + 1 - len(key)
                end = last_index + 1
                candidate = folded_text[start:end]
                if candidate == key or all(
                    actual in (expected, "1")
                    for actual, expected in zip(candidate, key)
                ):
                    (matches if term else exception_matches).append((start, end, term))
        if not exception_matches:
            return matches
        starts, ends = zip(*sorted(match[:2] for match in exception_matches))
        max_ends = [0, *accumulate(ends, max)]
        return [
            match
            for match in matches
            if match[1] > max_ends[bisect_right(starts, match[0])]
        ]


@dataclass(frozen=True)
class Lexicon:
    """Scores a text as ``sigmoid(bias + sum(match_weights) / word_count ** length_power)``.

    A power of 1 measures only term density, so padding could dilute any insult. A power of 0 disables length
    normalisation, so long texts would score highly just by accumulating mild terms.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0
    length_power: float = 0.25

    def length_factor(self, folded_text: str) -> float:
        return max(1, folded_text.count(" ") - 1) ** -self.length_power

    def score(self, folded_text: str, terms: Iterable[str]) -> float:
        logit = self.bias + math.fsum(
            self.weights[term] for term in terms
        ) * self.length_factor(folded_text)
        return math.exp(min(logit, 0)) / (1 + math.exp(-abs(logit)))
