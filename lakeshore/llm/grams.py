"""Words and word shingles of many texts at once, as numpy arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Every ASCII character but letters and digits ends a word. Other characters are part of one.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
BLANKED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
LETTERS_ONLY = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def portions(texts: list[str | None], n_bytes: int = 400_000) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in runs of about ``n_bytes``, each with the place of its first text.

    Whole texts only: one text longer than ``n_bytes`` is a run of its own. NULL counts as empty.
    """
    start, run, held = 0, [], 0
    for place, text in enumerate(texts):
        run.append((text or "").lower().encode("utf-8", "replace"))
        held += len(run[-1])
        if held >= n_bytes:
            yield start, run
            start, run, held = place + 1, [], 0
    if run:
        yield start, run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text where its words start (one entry more than texts)."""
    buffer = np.frombuffer(b" " + b" ".join(texts).translate(BLANKED) + b" ", np.uint8)
    ends_of_texts = np.cumsum([0] + [len(t) + 1 for t in texts])
    inside = buffer != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(buffer), BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.cumsum(buffer * powers)
    inverse = np.full(len(buffer), BASE_INVERSE)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts])
    return hashes, np.searchsorted(starts, ends_of_texts + 1)


def shingle_hashes(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where those of each text start.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    last = np.repeat(bounds[1:], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for place in range(size):
        out = out * BASE + np.where(first + place < last, padded[first + place], np.uint64(0))
    return mix(out), offsets


def distinct_shingles(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, offsets = shingle_hashes(texts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def letter_grams(texts: list[bytes], sizes: tuple[int, ...], buckets: int, within_words: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of every run of that many bytes, and the place of its text.

    Anything but ASCII letters and bytes of other letters counts as a space, and
    a run may touch spaces, so word starts and ends have grams of their own. No
    run reaches into the next text. With ``within_words`` a run has no space but
    at its ends. ``buckets`` is a power of two.
    """
    gap = b" " * max(sizes)
    buffer = np.frombuffer(b"".join(b" " + t + gap for t in texts).translate(LETTERS_ONLY), np.uint8)
    # Runs start at the space before a text and at each of its bytes.
    counts = np.array([len(t) + 1 for t in texts])
    owners = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owners)) + owners * len(gap)
    spaces = np.concatenate([[0], np.cumsum(buffer == 32)])
    shift = np.uint64(65 - buckets.bit_length())
    for size in sizes:
        value = np.full(len(starts), size, np.uint64)
        for place in range(size):
            value = (value << np.uint64(8)) | buffer[starts + place]
        good = spaces[starts + size] - spaces[starts] < size
        if within_words and size > 2:
            good &= spaces[starts + size - 1] == spaces[starts + 1]
        yield ((value[good] * BASE) >> shift).astype(np.int64), owners[good]


def words_once(texts: list[bytes]) -> list[bytes]:
    """Each text as the words it holds, every word once, in order of first use."""
    return [b" ".join(dict.fromkeys(text.translate(LETTERS_ONLY).split())) for text in texts]


def mean_weights(texts: list[bytes], weights: np.ndarray, sizes: tuple[int, ...], within_words: bool = False, neutral: int = 0) -> np.ndarray:
    """Mean of the rows of ``weights`` over the grams of each text; zeros for a text without grams.

    Each text counts as if it had ``neutral`` more grams of weight 0.
    """
    total, count = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for grams, owners in letter_grams(texts, sizes, len(weights), within_words):
        for column in range(weights.shape[1]):
            total[:, column] += np.bincount(owners, weights[grams, column], len(texts))
        count += np.bincount(owners, minlength=len(texts))
    return total / np.maximum(count + neutral, 1)[:, None]
