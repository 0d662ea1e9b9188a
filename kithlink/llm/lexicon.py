"""Aho-Corasick lexicon matching on text normalised to remove obfuscation."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable

import ahocorasick

# Maps each Latin letter to its Cyrillic, Greek and small-capital homoglyphs and its leetspeak
# digits. A 1 or a capital I may mean i or l, so both letters are normalised to i.
_HOMOGLYPHS = {
    "a": "аАαΑᴀ4",
    "b": "вВΒʙ8",
    "c": "сСϲᴄ",
    "d": "ԁᴅđ",
    "e": "еЕεΕᴇ3",
    "g": "ɡɢ9",
    "h": "һнНΗʜ",
    "i": "іІιΙɪı1lӏʟł",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "Νɴ",
    "o": "оОοΟᴏø0",
    "p": "рРρΡᴘ",
    "r": "ʀ",
    "s": "ѕЅꜱ5",
    "t": "тТτΤᴛ7",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ",
}
_LATIN = str.maketrans(
    {c: latin for latin, glyphs in _HOMOGLYPHS.items() for c in glyphs}
)
_SIGNS_AS_LETTERS = str.maketrans("@$!", "asi")
_DIGITS_AND_SIGNS = re.compile("[0-9@$!]+")
_ACCENTS = re.compile(r"[\u0300-\u036f]")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self, translate_char: Callable[[str], str]):
        self._rule = translate_char

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._rule(chr(code_point)))


def _fold(character: str) -> str:
    folded = (
        unicodedata.normalize("NFKD", character)
        .translate(_LATIN)
        .casefold()
        .translate(_LATIN)
    )
    composed = _ACCENTS.sub("", unicodedata.normalize("NFC", folded))
    categories = ((c, unicodedata.category(c)) for c in composed)
    return "".join(
        c if cat[0] in "LMN" else " " for c, cat in categories if cat != "Cf"
    )


def _unaccent(character: str) -> str:
    base = unicodedata.normalize("NFD", character)[0]
    return base if base.isascii() else character


_FOLDED = _LazyTranslationTable(_fold)
_UNACCENTED = _LazyTranslationTable(_unaccent)


def normalise_words(text: str) -> list[str]:
    """Split into words, folding case and homoglyphs. Drop numbers and invisible characters."""
    decoded = _DIGITS_AND_SIGNS.sub(
        _decode_leetspeak, unicodedata.normalize("NFC", text)
    )
    return decoded.translate(_FOLDED).split()


def _decode_leetspeak(run: re.Match) -> str:
    """Treat digits next to a letter, symbols inside a word, and a leading $ as letters."""
    after_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    chars = run[0] if before_letter else run[0].rstrip("@$!") + " "
    chars = chars if after_letter else " " + chars.lstrip("@!")
    return chars.translate(_SIGNS_AS_LETTERS) if after_letter or before_letter else " "


class TermMatcher:
    """Finds all terms in one pass. Terms match whole words; a trailing ``*`` allows any suffix.

    Unaccented terms are accent-insensitive, while accented terms require the exact accents.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if words := normalise_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                unaccented = pattern.translate(_UNACCENTED)
                entry = term_id, len(pattern), "" if pattern == unaccented else pattern
                self._automaton.add_word(
                    unaccented, [*self._automaton.get(unaccented, []), entry]
                )
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return length-normalised match counts by term index, ignoring matches inside exceptions.

        Counts are divided by ``sqrt(1 + n_words / 100)``. This down-weights an isolated match in a
        long text, while the score for sustained abuse still grows with length.
        """
        words = normalise_words(text)
        matches = []
        exempt_until = {}
        folded = f" {' '.join(words)} "
        hits = (
            self._automaton.iter(folded.translate(_UNACCENTED))
            if len(self._automaton)
            else ()
        )
        for end, entries in hits:
            for term_id, length, accented_pattern in entries:
                if not folded.endswith(accented_pattern, 0, end + 1):
                    continue
                if term_id is None:
                    exempt_until.update(
                        dict.fromkeys(range(end - length + 1, end), end)
                    )
                else:
                    matches.append((term_id, end - length + 1, end))
        counts = Counter(
            term for term, start, end in matches if exempt_until.get(start, 0) < end
        )
        return {
            term: count / math.sqrt(1 + len(words) / 100)
            for term, count in counts.items()
        }
