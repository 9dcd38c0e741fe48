"""Match a batch of texts against a lexicon that fits in memory."""

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc

# Arrow recompiles the regex for each batch, so prefiltering is only worthwhile for short patterns.
_MAX_PREFILTER_TERMS = 64
_PREFILTER_CHARS_PER_TERM = 10


def find_labels(
    languages: pa.Array,
    texts: pa.Array,
    lexicon: dict[str, dict[str, set[str]]],
    cache: dict,
) -> pa.Array:
    """Return the labels of the terms found in each lowercased text, using its language's lexicon.

    A case-insensitive regex prefilter drops texts that cannot match. Only the rest are converted to
    Python strings for exact Aho-Corasick matching. ``cache`` holds both matchers per language.
    """
    row_labels = [[]] * len(texts)
    for language in lexicon.keys() & pc.unique(languages).to_pylist():
        if language not in cache:
            cache[language] = _compile_matchers(lexicon[language])
        prefilter, automaton = cache[language]
        rows = pc.indices_nonzero(
            pc.and_(pc.equal(languages, language), texts.is_valid())
        )
        if prefilter:
            rows = rows.filter(
                pc.match_substring_regex(texts.take(rows), prefilter, ignore_case=True)
            )
        for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            matches = automaton.iter(text.lower())
            row_labels[row] = sorted(
                {label for _, labels in matches for label in labels}
            )
    return pa.array(row_labels, pa.list_(pa.string()))


def _compile_matchers(
    terms: dict[str, set[str]],
) -> tuple[str | None, ahocorasick.Automaton]:
    automaton = ahocorasick.Automaton()
    for term, labels in terms.items():
        automaton.add_word(term, labels)
    automaton.make_automaton()
    if len(terms) > _MAX_PREFILTER_TERMS:
        return None, automaton
    # Dotted capital I is the only letter a case-insensitive regex fails to match to its lowercase.
    literals = {"İ", *(term[:_PREFILTER_CHARS_PER_TERM] for term in terms)}
    escaped = (
        "".join(rf"\x{{{ord(char):x}}}" for char in literal)
        for literal in sorted(literals)
    )
    return "|".join(escaped), automaton
