"""CGK embedding of edit distance into Hamming distance.

See Chakraborty, Goldenberg and Koucký, STOC 2016.

At each step, a random walk emits the current character, then advances or stays according to a
random bit keyed by step and character. All texts use the same bits, so two walks misaligned by an
edit eventually resynchronize, and ``k`` edits change at most about ``k²`` steps. A fingerprint
samples evenly spaced steps of the whole walk.
"""

from bisect import bisect_right
from typing import NamedTuple

import numpy as np

from presslens.llm import arrays

# Maximum samples per fingerprint. All but very short texts have at least about half this many.
SAMPLES = 128

_SYMBOLS = 251
_PERIOD = 4096
_CHARS_PER_LEG = 1 << 16


class Fingerprint(NamedTuple):
    """The symbols sampled every ``2 ** scale`` steps of a text's random walk."""

    scale: int
    samples: bytes

    def __str__(self) -> str:
        return f"{self.scale}:{self.samples.hex()}"

    def at_scale(self, scale: int) -> "Fingerprint":
        """Downsample to ``scale``, or keep the current scale if it is already coarser."""
        scale = max(scale, self.scale)
        return Fingerprint(scale, self.samples[:: 1 << (scale - self.scale)])

    def likeness(self, other: "Fingerprint") -> float:
        """Return 1 minus the normalized Hamming distance. Unpaired samples count as mismatches."""
        left = self.at_scale(other.scale).samples
        right = other.at_scale(self.scale).samples
        max_length = max(len(left), len(right))
        return sum(map(int.__eq__, left, right)) / max_length if max_length else 1.0


class RandomWalk:
    """A seeded random walk and the sample positions of its LSH bands."""

    def __init__(self, seed: int, n_bands: int, band_width: int):
        counters = np.arange(_SYMBOLS * _PERIOD, dtype=np.uint64) + np.uint64(
            (seed + 1) << 32
        )
        random_values = arrays.mix64(counters)
        advances = (random_values >> 63).astype(bool).reshape(_SYMBOLS, _PERIOD)
        advances[:, -1] = True
        steps = np.arange(_PERIOD, dtype=np.int16)
        next_advance = np.minimum.accumulate(
            np.where(advances, steps, _PERIOD)[:, ::-1], axis=1
        )
        self._stays = list(
            map(bytes, (next_advance[:, ::-1] - steps + 1).astype(np.uint8))
        )
        band_seeds = random_values[: n_bands * band_width].reshape(n_bands, band_width)
        self._bands = (band_seeds % SAMPLES).astype(np.intp)
        self._factors = arrays.mix64(band_seeds) | 1

    def fingerprint(self, text: str) -> Fingerprint:
        """Fingerprint the full text, processing its characters in chunks to bound memory use."""
        scale = scale_for_length(len(text))
        steps_to_advance = self._stays
        mask = _PERIOD - 1
        samples, step = bytearray(), 0
        for start in range(0, len(text), _CHARS_PER_LEG):
            chunk = np.frombuffer(
                text[start : start + _CHARS_PER_LEG].encode("utf-32-le"), np.uint32
            )
            symbols = (chunk % _SYMBOLS).astype(np.uint8).tobytes()
            end_steps = [
                step := step + steps_to_advance[symbol][step & mask]
                for symbol in symbols
            ]
            sample_steps = range(len(samples) << scale, step, 1 << scale)
            samples.extend(
                [
                    symbols[bisect_right(end_steps, sample_step)]
                    for sample_step in sample_steps
                ]
            )
        return Fingerprint(scale, bytes(samples))

    def band_keys(self, fingerprint: Fingerprint) -> np.ndarray:
        """Return one hash per band. Fingerprints share a hash if all samples in that band match."""
        padded = np.frombuffer(fingerprint.samples.ljust(SAMPLES, b"\xff"), np.uint8)
        band_hashes = ((padded[self._bands] + np.uint64(1)) * self._factors).sum(axis=1)
        return (band_hashes + np.uint64(fingerprint.scale)).view(np.int64)


def scale_for_length(n_chars: int) -> int:
    """Return the smallest scale giving at most ``SAMPLES`` samples at two steps per character."""
    return (max(2 * n_chars - 1, 0) // SAMPLES).bit_length()


def edit_distance(one: str, other: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Uses Ukkonen's diagonal algorithm because Spark's built-in ``levenshtein`` takes time quadratic
    in the text length even with a threshold.
    """
    target_diagonal = len(other) - len(one)
    frontier: dict[int, int] = {}
    for n_edits in range(max_edits + 1 if abs(target_diagonal) <= max_edits else 0):
        previous, frontier = frontier, {}
        for diagonal in range(-min(n_edits, len(one)), min(n_edits, len(other)) + 1):
            inserted, replaced, deleted = (
                previous.get(diagonal + delta, -1) for delta in (-1, 0, 1)
            )
            pos = min(
                max(inserted, replaced + 1, deleted + 1),
                len(one),
                len(other) - diagonal,
            )
            frontier[diagonal] = _find_match_end(one, other, pos, diagonal)
        if frontier.get(target_diagonal) == len(one):
            return n_edits
    return None


def _find_match_end(one: str, other: str, pos: int, diagonal: int) -> int:
    stride = 1
    while stride:
        if pos + stride <= len(one) and other.startswith(
            one[pos : pos + stride], pos + diagonal
        ):
            pos, stride = pos + stride, 2 * stride
        else:
            stride //= 2
    return pos
