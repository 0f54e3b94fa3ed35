"""Normalise obfuscated words by folding case, accents, invisible characters, homoglyphs and leetspeak."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏł",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_LEET_SYMBOLS = "@$!"


class _SkeletonCache(dict):
    """Lazily populated translation table from each code point to its normalised form."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(
                _compute_skeleton,
                unicodedata.normalize(
                    "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
                ),
            )
        )
        return self[code_point]


def _compute_skeleton(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if not (character.isalnum() or character in _LEET_SYMBOLS):
        return " "
    letters = "".join(
        _HOMOGLYPH_TO_LATIN.get(letter, letter)
        for letter in _HOMOGLYPH_TO_LATIN.get(character, character).casefold()
    )
    # The digit 1 and capital I can each represent either i or l, so both letters normalise to i.
    return letters.replace("l", "i")


_SKELETON_CACHE = _SkeletonCache()


def folded_words(text: str | None) -> list[str]:
    """Split `text` into normalised words for term matching. Standalone numbers are not decoded as leetspeak."""
    return _LEET_PATTERN.sub(
        _decode_leet, (text or "").translate(_SKELETON_CACHE)
    ).split()


def _decode_leet(match: re.Match) -> str:
    leet_chars, text = match[0], match.string
    follows_letter = text[match.start() - 1 : match.start()].isalpha()
    if text[match.end() : match.end() + 1].isalpha():
        return (
            leet_chars.translate(_LEET_SUBSTITUTIONS) if "!!" not in leet_chars else " "
        )
    # Treat trailing symbols as punctuation.
    leet_chars = leet_chars.rstrip(_LEET_SYMBOLS)
    return leet_chars.translate(_LEET_SUBSTITUTIONS) if follows_letter else leet_chars
