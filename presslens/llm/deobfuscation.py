"""Text transforms that deobfuscate identifiers while tracking offsets into the original text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

# (start, end, replacement): replaces text[start:end].
Edit = tuple[int, int, str]

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic letters, Greek letters and punctuation to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһ", "aeopcyxijsdh", strict=True)),
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。｡", "-----..", strict=True)),
}
# The soft hyphen, zero-width characters and direction marks.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")

_REGEX_FLAGS = re.IGNORECASE | re.ASCII
_DIGIT_NAME = "|".join(DIGIT_NAMES)
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}
_SPELLED_DIGIT = re.compile(
    rf"\b(?:(?P<repeat>double|triple) )?(?P<name>{_DIGIT_NAME})\b"
    rf"(?:[ -](?=(?:double |triple )?(?:{_DIGIT_NAME})\b))?"
    rf"|\bplus (?=[0-9]|(?:double |triple )?(?:{_DIGIT_NAME})\b)",
    _REGEX_FLAGS,
)

_BRACKETED = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_DOT = _BRACKETED.format(r"dot|\.") + "| dot |_dot_"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
# A bare "at" is common in prose, so only match it before a hostname with an obfuscated dot.
_AT = (
    _BRACKETED.format("at|@")
    + rf"|_at_| @ (?={_DOMAIN_LABEL}(?:\.\w|{_DOT}))| at (?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+(?:{_DOT}))"
)
_SEPARATOR = re.compile(f"(?P<at>{_AT})|{_DOT}", _REGEX_FLAGS)


class EditedText:
    """Text with edits applied, and a mapping from its offsets to the source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in edits:
            parts += [source[source_offset:start], replacement]
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._edits.append((output_offset, start, end))
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the edited text to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        n_prior_edits = bisect_right(self._starts, position)
        output_end, start, end = (
            self._edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0)
        )
        if position < output_end:
            return start, end
        return end + position - output_end, end + position - output_end + 1


class DeobfuscatedText:
    """Text normalized for homoglyphs, invisible characters and spelled-out digits or separators."""

    def __init__(self, source: str):
        self.text = (
            source if source.isascii() else source.translate(_AsciiTranslationTable())
        )
        self._rewrites: list[EditedText] = []
        for iter_edits in (
            _iter_invisible_character_edits,
            _iter_spelled_digit_edits,
            _iter_spelled_separator_edits,
        ):
            self._rewrites.append(EditedText(self.text, iter_edits(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the deobfuscated text to code point offsets in the source."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end


class _AsciiTranslationTable(dict):
    """A ``str.translate`` table that maps each character to one character, preserving offsets."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize(
            "NFKC", character
        )
        normalized = str(unicodedata.decimal(character, normalized))
        self[code_point] = (
            normalized if len(normalized) == 1 and normalized.isascii() else character
        )
        return self[code_point]


def _iter_invisible_character_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(), "") for match in _INVISIBLE.finditer(text))


def _iter_spelled_digit_edits(text: str) -> Iterator[Edit]:
    for match in _SPELLED_DIGIT.finditer(text):
        symbol = str(DIGIT_NAMES.index(match["name"].lower())) if match["name"] else "+"
        yield *match.span(), symbol * _REPEAT_COUNTS[(match["repeat"] or "").lower()]


def _iter_spelled_separator_edits(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), "@" if match["at"] else ".")
        for match in _SEPARATOR.finditer(text)
    )
