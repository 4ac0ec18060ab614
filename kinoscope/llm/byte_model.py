"""Context-tree weighting over the bytes of texts.

A text is read as its words, each closed by a blank, with one more blank as its end. Every
byte is eight binary decisions; each decision node has its own tree over the bytes before it,
up to ``DEPTH`` back, across words. Every context keeps a Krichevsky-Trofimov estimate from
all training texts, and a byte's probability mixes the estimates of all depths, weighted by
how well trees that end there code the training data. Where training texts never had the
longer contexts, the longest one they had decides.

No context is left out. Contexts with the same last ``TRUNK + 1`` bytes form a branch, and
branches are worked out apart from each other. Below them, the trunk joins all branches; it
has at most 256 ** TRUNK contexts at its top, whatever the size of the collection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

DEPTH = 6
TRUNK = 2
SMALL = 1 << 14


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up to where it is exact to about 12 digits."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


HALVES, WHOLES = log_gamma(np.arange(SMALL) + 0.5) - 0.5 * np.log(np.pi), log_gamma(np.arange(SMALL) + 1.0)


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with so many zeros and ones."""
    both = zeros + ones
    out = HALVES[np.minimum(zeros, SMALL - 1)] + HALVES[np.minimum(ones, SMALL - 1)] - WHOLES[np.minimum(both, SMALL - 1)]
    big = np.flatnonzero(both >= SMALL)
    out[big] = log_gamma(zeros[big] + 0.5) + log_gamma(ones[big] + 0.5) - np.log(np.pi) - log_gamma(both[big] + 1.0)
    return out


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, and the blank after each: its ``DEPTH`` predecessors, the
    nearest first, and itself as one number; and where each text's numbers start."""
    gap = b" " * DEPTH
    text = np.frombuffer(gap + b" ".join([t + gap[1:] for t in texts]) + b" ", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    own = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(texts)) * (DEPTH - 1) + DEPTH, lengths)
    codes = text[own].astype(np.int64)
    for k in range(1, DEPTH + 1):
        codes |= text[own - k].astype(np.int64) << 8 * (DEPTH + 1 - k)
    return codes, starts


def gram_slices(texts: Iterable[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``grams`` of about ``size`` bytes at a time: the texts' numbers, the grams, and where each
    text's start. A longer text comes in several slices, each with the bytes before it in view."""
    held: list[bytes] = []
    first = bytes_held = 0
    for n, text in enumerate(texts):
        if held and bytes_held + len(text) > size:
            yield np.arange(first, n), *grams(held)
            held, bytes_held = [], 0
        if len(text) <= size:
            first = first if held else n
            held.append(text)
            bytes_held += len(text)
            continue
        for at in range(0, len(text) + 1, size):
            seen = min(at, DEPTH)
            codes = grams([text[at - seen : at + size]])[0]
            # Only the last slice has the blank that closes the text.
            yield np.array([n]), codes[seen : None if at + size > len(text) else -1], np.zeros(1, np.int64)
    if held:
        yield np.arange(first, first + len(held)), *grams(held)


def branch(codes: np.ndarray) -> np.ndarray:
    """The last ``TRUNK + 1`` bytes before each gram's own."""
    return codes >> 8 * (DEPTH - TRUNK)


def _climb(keys, zeros, ones, below, levels: int):
    """Weigh ``levels`` depths of contexts, the longest first: per depth, what its contexts
    counted, how likely the tree ends there, and their parents; and the sums for the next depth.

    ``keys`` are sorted and hold the decision node, then the context, nearest byte first."""
    out = []
    for _ in range(levels):
        own = _kt(zeros, ones)
        total = own if below is None else np.logaddexp(own, below) - np.log(2)
        ends = np.ones(len(own)) if below is None else np.exp(np.minimum(own - np.log(2) - total, 0))
        keys = keys >> 8
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.flatnonzero(new)
        out.append((zeros, ones, ends, np.cumsum(new) - 1))
        keys, zeros, ones, below = keys[first], np.add.reduceat(zeros, first), np.add.reduceat(ones, first), np.add.reduceat(total, first)
    return out, (keys, zeros, ones, below)


def _descend(levels, said: np.ndarray, left: np.ndarray, final: np.ndarray):
    """From short contexts to long ones: what the shorter ones say, how much weight is left to
    the longer, and the probability of a one if no longer context is known."""
    for zeros, ones, ends, parent in reversed(levels):
        one = (ones + 0.5) / (zeros + ones + 1)
        said, left, final = said[parent], left[parent], final[parent]
        final = np.where(zeros + ones > 0, said + left * one, final)
        said, left = said + left * ends * one, left * (1 - ends)
    return said, left, final


def _decisions(codes: np.ndarray, counts: np.ndarray):
    """Per bit of the grams' own bytes: the bit, each gram's place among the contexts, and these."""
    own = codes & 255
    for bit in range(8):
        keys, place = np.unique(((1 << bit | own >> 8 - bit) << 8 * DEPTH) | codes >> 8, return_inverse=True)
        one = own >> 7 - bit & 1
        sums = [np.bincount(place, counts * k, len(keys)).astype(np.int64) for k in (1 - one, one)]
        yield one, place, _climb(keys, *sums, None, DEPTH - TRUNK)


def trunk_parts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What whole branches add to the trunk: ``(key, zeros, ones, below)``, to be summed by key."""
    parts = [top for _, _, (_, top) in _decisions(codes, counts)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def trunk(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, ...]:
    """The finished trunk from the summed parts of all branches."""
    order = np.argsort(keys)
    levels, _ = _climb(keys[order], zeros[order], ones[order], below[order], TRUNK + 1)
    return keys[order], *_descend(levels, np.zeros(1), np.ones(1), np.full(1, 0.5))


def log10(codes: np.ndarray, counts: np.ndarray, base: tuple[np.ndarray, ...]) -> np.ndarray:
    """The log10 probability of each gram's byte after its context, for whole branches.

    ``counts`` says how often training texts have each gram; it is 0 for those only asked for."""
    out = np.zeros(len(codes))
    for one, place, (levels, (keys, *_)) in _decisions(codes, counts):
        at = np.searchsorted(base[0], keys)
        final = np.clip(_descend(levels, *[x[at] for x in base[1:]])[2], 1e-12, 1 - 1e-12)[place]
        out += np.log10(np.where(one == 1, final, 1 - final))
    return out
