"""Word co-occurrence and n-gram counts over blocks of dictionary-encoded texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from presslens.kernels.lists import cut, lengths, factorize_words

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_CODE_DTYPE = np.dtype("<i4")


def encode(texts: pa.Table, reach: int) -> pa.RecordBatch:
    """Encode each text's ``tokens`` as ``codes`` and its ``terms`` as positions in ``term_places``.

    Each word is stored once, with its block-level counts, in the ``new_words`` of the first text
    that contains it. The block ID is the ``row`` number of the block's first text.
    """
    languages, tokens, terms = _get_column_arrays(texts, "language", "tokens", "terms")
    codes, first_pos = factorize_words(languages, tokens)
    row_indices = _parent_indices(tokens)
    words = tokens.flatten()

    encoded_terms = terms.flatten().dictionary_encode()
    term_ids = pc.index_in(words, encoded_terms.dictionary).fill_null(-1).to_numpy()
    term_pos = np.flatnonzero(term_ids >= 0)
    row_term_keys = _parent_indices(terms) << 32 | encoded_terms.indices.to_numpy()
    term_pos = term_pos[
        np.isin(row_indices[term_pos] << 32 | term_ids[term_pos], row_term_keys)
    ]

    vocab = {
        "word": words.take(first_pos),
        "code": codes[first_pos],
        "n": np.bincount(codes),
        "n_near": np.bincount(
            codes[_proximity_mask(term_pos, row_indices, reach)],
            minlength=len(first_pos),
        ),
    }

    def group_by_text(
        values: pa.Array | np.ndarray, positions: np.ndarray
    ) -> pa.ListArray:
        return cut(values, np.bincount(row_indices[positions], minlength=len(texts)))

    return pa.record_batch(
        {
            "block": pa.repeat(texts["row"][0], len(texts)),
            "language": languages,
            "codes": _pack_codes(codes, lengths(tokens)),
            "term_places": group_by_text(
                (term_pos - _starts(tokens)[row_indices[term_pos]]).astype(np.int32),
                term_pos,
            ),
            "new_words": group_by_text(
                pa.record_batch(vocab).to_struct_array(), first_pos
            ),
        }
    )


def pulls(texts: pa.Table, cues: pa.Table, reach: int) -> pa.Table:
    """Score words that co-occur with a cue. ``pull`` sums cue ``weight`` over co-occurrences."""
    block = _Block(texts)
    weights = block.by_code(cues, "weight")
    scores = np.zeros(len(weights))
    for word, cue in block.meetings((weights > 0)[block.codes], reach):
        scores += np.bincount(word, weights[cue], len(scores))
    scored_codes = np.flatnonzero(scores)
    return pa.table(block.spelled(scored_codes) | {"pull": scores[scored_codes]})


def meetings(texts: pa.Table, words: pa.Table, reach: int) -> pa.Table:
    """Count co-occurrences of each ``chosen`` word with each ``cue`` (a weighted context word)."""
    block = _Block(texts)
    weights = block.by_code(words, "weight")
    is_target = block.by_code(words, "chosen")
    in_window = _proximity_mask(
        np.flatnonzero(is_target[block.codes]), block.owners, reach
    )
    cooccurrences = block.meetings(in_window & (weights > 0)[block.codes], reach)
    pairs = [
        (word.astype(np.int64) << 32 | cue)[is_target[word]]
        for word, cue in cooccurrences
    ]
    unique_pairs, pair_counts = np.unique(np.concatenate(pairs), return_counts=True)
    word, cue = np.divmod(unique_pairs, 1 << 32)
    columns = {"cue": block.words.take(cue), "weight": weights[cue], "n": pair_counts}
    return pa.table(block.spelled(word) | columns)


def phrases(texts: pa.Table, leads: pa.Table, max_words: int) -> pa.Table:
    """Return partial counts of n-grams (2 to ``max_words`` words) around each word in ``leads``."""
    block = _Block(texts)
    anchor_pos = np.flatnonzero(np.isin(block.codes, leads["code"].to_numpy()))

    def count_ngrams(anchor_offset: int, length: int) -> pa.Table:
        _, starts = _shift_positions(anchor_pos, block.owners, -anchor_offset)
        starts, _ = _shift_positions(starts, block.owners, length - 1)
        ngrams = block.codes[starts[:, None] + np.arange(length)]
        ngrams, counts = np.unique(ngrams, axis=0, return_counts=True)
        columns = {
            "length": np.full(len(ngrams), length, np.int32),
            "candidate": pc.binary_join_element_wise(
                *map(block.words.take, ngrams.T), " "
            ),
            "n_uses": counts,
        }
        return pa.table(block.spelled(ngrams[:, anchor_offset]) | columns)

    sizes = range(2, max_words + 1)
    return pa.concat_tables(
        count_ngrams(offset, n) for n in sizes for offset in range(n)
    )


class _Block:
    """One block of :func:`encode` output as flat arrays. Input rows may be in any order."""

    def __init__(self, texts: pa.Table):
        languages, packed, term_pos = _get_column_arrays(
            texts, "language", "codes", "term_places"
        )
        words, word_codes = _get_column_arrays(texts, "word", "code")
        order = np.argsort(word_codes.flatten().to_numpy())
        self.words = words.flatten().take(order)
        self.languages = languages.take(_parent_indices(words)[order])
        codes = _unpack_codes(packed)
        self.codes = codes.flatten().to_numpy()
        self.owners = _parent_indices(codes)
        self.term_places = (
            _starts(codes)[_parent_indices(term_pos)] + term_pos.flatten().to_numpy()
        )

    def spelled(self, codes: np.ndarray) -> dict[str, pa.Array]:
        """Decode each code to its ``language`` and ``word``."""
        return {"language": self.languages.take(codes), "word": self.words.take(codes)}

    def by_code(self, words: pa.Table, column: str) -> np.ndarray:
        """Scatter ``column`` into a dense array indexed by code, with zero for missing words."""
        values = words[column].to_numpy()
        dense = np.zeros(len(self.words), values.dtype)
        dense[words["code"].to_numpy()] = values
        return dense

    def meetings(self, is_cue: np.ndarray, reach: int) -> Pairs:
        """Yield the word and cue codes of each co-occurrence.

        A cue within ``reach`` of any term is paired only with nearby terms, once per distinct term.
        """
        distant_cue_pos = np.flatnonzero(
            is_cue & ~_proximity_mask(self.term_places, self.owners, reach)
        )
        for cue_pos, word_pos in _iter_window_pairs(
            distant_cue_pos, self.owners, reach
        ):
            yield _filter_unequal_pairs(self.codes[word_pos], self.codes[cue_pos])
        cue_term_keys = [
            (cue_pos << 32 | self.codes[term_pos])[is_cue[cue_pos]]
            for term_pos, cue_pos in _iter_window_pairs(
                self.term_places, self.owners, reach
            )
        ]
        cue_pos, term_codes = np.divmod(
            np.unique(np.concatenate(cue_term_keys)), 1 << 32
        )
        yield _filter_unequal_pairs(term_codes, self.codes[cue_pos])


def _pack_codes(codes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each text's codes into one binary value to avoid per-element overhead in Spark."""
    offsets = (np.r_[0, np.cumsum(sizes)] * _CODE_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(codes.astype(_CODE_DTYPE).tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_codes(packed: pa.BinaryArray) -> pa.ListArray:
    codes = np.frombuffer(b"".join(packed.to_pylist()), _CODE_DTYPE)
    return cut(codes, pc.binary_length(packed).to_numpy() // _CODE_DTYPE.itemsize)


def _get_column_arrays(table: pa.Table, *names: str) -> list[pa.Array]:
    return [table[name].combine_chunks() for name in names]


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lengths(lists))


def _starts(lists: pa.ListArray) -> np.ndarray:
    return np.cumsum(lengths(lists)) - lengths(lists)


def _shift_positions(
    positions: np.ndarray, row_indices: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the original and shifted positions, dropping pairs that cross a text boundary."""
    positions = positions[
        (positions + offset >= 0) & (positions + offset < len(row_indices))
    ]
    positions = positions[row_indices[positions] == row_indices[positions + offset]]
    return positions, positions + offset


def _iter_window_pairs(
    positions: np.ndarray, row_indices: np.ndarray, reach: int
) -> Pairs:
    return (
        _shift_positions(positions, row_indices, offset)
        for offset in range(-reach, reach + 1)
    )


def _proximity_mask(
    positions: np.ndarray, row_indices: np.ndarray, reach: int
) -> np.ndarray:
    """Return a mask of the tokens within ``reach`` of any given position in the same text."""
    mask = np.zeros(len(row_indices), bool)
    for _, neighbour_pos in _iter_window_pairs(positions, row_indices, reach):
        mask[neighbour_pos] = True
    return mask


def _filter_unequal_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    differs = left != right
    return left[differs], right[differs]
