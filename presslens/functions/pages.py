"""Column expressions for parsing glossary pages into lines and entries.

A page lists translations as ``CODE term`` lines, wraps long terms and ends in a page number.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, excluding line breaks.
_SPACES = (
    "\t \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def body_lines(page: Column) -> Column:
    """Return the non-empty lines above the footer (last line), trimmed and with tabs removed."""
    # Don't split on a trailing line break, since it doesn't start a new line.
    lines = F.split(page, r"(?>\R)(?!\z)")
    cleaned = F.transform(
        lines, lambda line: F.btrim(F.replace(line, F.lit("\t")), F.lit(_SPACES))
    )
    # Slice the reversed array to avoid computing the line count, which would split the page again.
    without_footer = F.reverse(F.slice(F.reverse(cleaned), 2, F.octet_length(page)))
    return F.array_remove(without_footer, "")


def split_page_blocks(page: Column, codes: Sequence[str]) -> Column:
    """Split a page into blocks before each line that starts with a language code.

    Block 0 is the heading and the rest are entries. Each entry is a tab-separated code and term,
    with wrapped lines joined by a single space.
    """
    if not codes:
        raise ValueError("at least one language code is needed")
    body = F.concat(F.lit("\n"), F.array_join(body_lines(page), "\n"))
    entry_start_pattern = "\n(" + "|".join(map(re.escape, codes)) + f")[{_SPACES}]+"
    # Tabs and carriage returns have already been removed, so they are safe to use as delimiters.
    delimited = F.regexp_replace(body, entry_start_pattern, "\r$1\t")
    return F.split(F.replace(delimited, F.lit("\n"), F.lit(" ")), "\r")


def entry_code(block: Column) -> Column:
    """Extract the language code from an entry returned by :func:`split_page_blocks`."""
    return F.substring_index(block, "\t", 1)


def entry_term(block: Column) -> Column:
    """Extract the term from an entry returned by :func:`split_page_blocks`."""
    return F.substring_index(block, "\t", -1)
