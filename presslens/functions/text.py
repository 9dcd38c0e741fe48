"""Column expressions for tokenizing article text and matching literal terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSPACED_SCRIPTS = r"\u3040-\u30ff\u3400-\u9fff"
_SPACED_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]"

# Unicode noncharacter used as a sentinel to mark where text was removed.
_GAP_MARKER = "\uffff"


def words(text: Column) -> Column:
    """Lowercase the text and extract maximal runs of Unicode letters and marks, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++"), 0)


def tokens(text: Column) -> Column:
    """Tokenize like :func:`words`, but use character bigrams for unspaced Chinese and Japanese."""
    bigram_pattern = rf"(?=([\p{{L}}\p{{M}}&&[{_UNSPACED_SCRIPTS}]]{{2}}))"
    words_and_bigrams = F.concat(
        F.regexp_extract_all(F.lower(text), F.lit(f"{_SPACED_LETTER}++"), 0),
        F.regexp_extract_all(text, F.lit(bigram_pattern), 1),
    )
    return F.when(text.rlike(f"[{_UNSPACED_SCRIPTS}]"), words_and_bigrams).otherwise(
        words(text)
    )


def tokenize_for_search(text: Column) -> Column:
    """Lowercase the text and extract runs of letters, marks and numbers as search index tokens.

    Each Han, Hiragana or Katakana letter is a separate token.
    """
    spaced_letters = r"\p{L}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[a-z\p{{M}}\p{{N}}[{spaced_letters}]]++|\p{{L}}"), 0
    )


def delimit_search_tokens(text: Column) -> Column:
    """Lowercase the text and delimit its :func:`tokenize_for_search` tokens using only ASCII."""
    unspaced_letters = r"[^\x00-⹿]&&[\p{L}]&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
    boundary_pattern = (
        rf"(?=[^\x00-\x7f])(?:[^\p{{L}}\p{{M}}\p{{N}}]|([{unspaced_letters}]))"
    )
    return F.regexp_replace(F.lower(text), boundary_pattern, " $1 ")


def sort_by_length_desc(texts: Column) -> Column:
    """Sort an array of strings longest first, so each string precedes its substrings."""
    return F.array_sort(texts, lambda left, right: F.length(right) - F.length(left))


def remove_terms(text: Column, terms: Column) -> Column:
    """Lowercase the text and remove the given terms along with the words that contain them.

    Whole words are removed because a leftover suffix would leak the presence of a term.
    """
    marked = F.aggregate(
        sort_by_length_desc(terms),
        F.lower(text),
        lambda acc, term: F.replace(acc, term, F.lit(_GAP_MARKER)),
    )
    marked_word_pattern = (
        rf"(?:(?<!{_SPACED_LETTER}){_SPACED_LETTER}++)?{_GAP_MARKER}{_SPACED_LETTER}*+"
    )
    return F.when(
        F.size(terms) > 0, F.regexp_replace(marked, marked_word_pattern, "")
    ).otherwise(marked)


def extract_term_contexts(text: Column, term: Column, reach: int) -> Column:
    """Reduce the text to a term's occurrences with ``reach`` characters of context on each side.

    The first and last ``reach`` characters are also kept. A sentinel replaces each omitted span.
    """

    def truncate_middle(segment: Column) -> Column:
        truncated = F.concat(
            F.left(segment, F.lit(reach)),
            F.lit(_GAP_MARKER),
            F.right(segment, F.lit(reach)),
        )
        return F.when(F.length(segment) > 2 * reach, truncated).otherwise(segment)

    segments = F.transform(F.split(text, escape_regex(term)), truncate_middle)
    return F.call_function("array_join", segments, term)


def escape_regex(literal: Column) -> Column:
    """Escape regex metacharacters so the text matches literally."""
    return F.regexp_replace(literal, r"[\\^$.|?*+()\[\]{}]", r"\\$0")


def contains_whole_word(text: Column, term: Column) -> Column:
    """Check whether the term occurs with no letter, mark or number directly before or after it."""
    boundary = r"[^\p{L}\p{M}\p{N}]"
    pattern = F.concat(F.lit(boundary), escape_regex(term), F.lit(boundary))
    return F.regexp_like(F.concat(F.lit(" "), text, F.lit(" ")), pattern)


def count_occurrences(text: Column, term: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty term, scanning left to right."""
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    return (matched_bytes / F.octet_length(term)).cast("int")
