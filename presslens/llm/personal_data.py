"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text, and matches in the latter are
mapped back to their original offsets. Detection takes time linear in the text length and requires
no shuffle.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from presslens.llm.deobfuscation import DIGIT_NAMES, DeobfuscatedText

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")
_DIGIT_NAME = re.compile("|".join(DIGIT_NAMES), re.IGNORECASE)
_MIN_SPELLED_DIGITS = 3

# Every identifier, obfuscated or not, contains a digit, an at sign, a spelled-out digit, "at" or
# "dot", or a non-Latin character. A vectorised prefilter skips texts with none of these.
_PII_PREFILTER_PATTERN = (
    r"[0-9@\x{17f}]|[^\x00-\x7f\x{c0}-\x{24f}]"
    rf"|(?i:[\[({{<_] ?at|dot|\b(?:{'|'.join(DIGIT_NAMES)})\b)"
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match at code point offsets ``[start, end)`` in the source text."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, spans`` for every row, with PII spans sorted by kind, start and end.

    Each span has ``kind, start, end`` and a ``disguised`` flag, set if it was detected only after
    deobfuscation. Spans may overlap.

    Null or empty text has no spans. Rows are processed independently, so null and duplicate ids
    pass through unchanged. Empty input produces empty output, and other columns are ignored.
    """
    spans = F.arrow_udf(_find_in_batch, from_arrow_type(_SPANS_TYPE))(_text_column())
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and take the tag of the earliest span, or the longest on a tie.
    Null text stays null, and all rows and columns are preserved.
    """
    return docs.withColumn(
        "text", F.arrow_udf(_mask_in_batch, "string")(_text_column())
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by kind, start and end."""
    obfuscated_by_span = dict.fromkeys(_find_identifiers(text), False)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _find_identifiers(deobfuscated.text):
            obfuscated_by_span.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
        for span in _find_spelled_phone_numbers(text, deobfuscated):
            obfuscated_by_span.setdefault(("phone", *span), True)
    spans = [
        Span(*match, is_obfuscated)
        for match, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Anchor on the at sign to avoid a failed match attempt at every letter of a long word.
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            cursor = domain.end()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match)
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match)) <= 15:
            yield "phone", *match.span()


def _find_spelled_phone_numbers(
    text: str, deobfuscated: DeobfuscatedText
) -> Iterator[tuple[int, int]]:
    """Yield spans of 10- or 11-digit numbers with several spelled-out digits and no plus sign."""
    masked_text = _PHONE.sub(lambda match: "#" * len(match[0]), deobfuscated.text)
    for match in _CARD.finditer(masked_text):
        if len(_extract_digits(match)) in (10, 11):
            start, end = deobfuscated.source_span(*match.span())
            if len(_DIGIT_NAME.findall(text, start, end)) >= _MIN_SPELLED_DIGITS:
                yield start, end


def _extract_digits(match: re.Match) -> str:
    return _NOT_DIGIT.sub("", match[0])


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _mask_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _text_column() -> Column:
    return F.col("text").cast("string")


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).fill_null(False)


def _find_in_batch(texts: pa.Array) -> pa.Array:
    spans_by_row: list[list[Span]] = [[]] * len(texts)
    for row in np.flatnonzero(_may_contain_pii(texts)):
        spans_by_row[row] = find_pii_spans(texts[row].as_py())
    return pa.array(spans_by_row, _SPANS_TYPE)


def _mask_in_batch(texts: pa.Array) -> pa.Array:
    is_candidate = _may_contain_pii(texts)
    masked = pa.array(
        [_mask_text(text.as_py()) for text in texts.filter(is_candidate)], texts.type
    )
    return pc.replace_with_mask(texts, is_candidate, masked)
