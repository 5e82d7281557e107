"""Vectorised word hashing over Arrow string arrays.

Texts of a whole Arrow batch are hashed together with numpy, straight from the
UTF-8 buffer, so no Python object is made per word. Work arrays cover about a
megabyte of text at a time, whatever the length of a document.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer run is cut at the next separator.
BLOCK = 1 << 20
#: Longer words are hashed one by one. Sums of powers modulo 2 ** 64 are equal for some long words of regular make.
LONG = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Byte classes for ``word_hashes``: 0 separates words, any other value is what gets hashed.
SPACE_SEPARATED = np.arange(1, 257, dtype=np.uint16)
SPACE_SEPARATED[[9, 10, 11, 12, 13, 32]] = 0
#: Runs of letters in lower case: ASCII letters and every byte of a longer UTF-8 sequence.
LETTERS = np.zeros(256, dtype=np.uint16)
LETTERS[128:] = np.arange(128, 256)
LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
#: The same with digits.
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 513, dtype=np.uint64) * BASE)
_POWERS = np.empty(0, dtype=np.uint64)
_INVERSES = np.empty(0, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.full(n, BASE, dtype=np.uint64))
        _INVERSES = np.cumprod(np.full(n, BASE_INVERSE, dtype=np.uint64))
    return _POWERS[:n], _INVERSES[:n]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_binary()) for c in texts.chunks]) if texts.num_chunks else pa.array(
            [], pa.large_binary())
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array | pa.ChunkedArray, classes: np.ndarray = SPACE_SEPARATED,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of each text, and where each text's words begin.

    The second array has one more entry than there are texts. A null text has no words. With ``prefixes``, the
    hashes have a column for the whole word and one for its first bytes of each of these numbers.
    """
    data, offsets = utf8(texts)
    hashes, firsts = [np.empty((0, 1 + len(prefixes)), np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data):  # never cut a word in two
            gap = np.flatnonzero(classes[data[end:end + BLOCK]] == 0)
            if len(gap):
                end += int(gap[0]) + 1
                break
            following = offsets[np.searchsorted(offsets, end, "left")]
            end = min(int(following), end + BLOCK) if following > end else end
            if following <= end:
                break
        kinds = classes[data[at:end]]
        inside = kinds > 0
        opens = np.zeros(end - at + 1, dtype=bool)  # a text's first byte opens a word, whatever stands before
        opens[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at] = True
        opens[-1] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | opens[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | opens[1:-1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        powers, inverses = _powers(end - at)
        sums = np.zeros(end - at + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[kinds] * powers, out=sums[1:])
        columns = []
        for to in (ends, *[np.minimum(ends, begins + n) for n in prefixes]):
            columns.append(mix((sums[to] - sums[begins]) * inverses[begins] + (to - begins).astype(np.uint64)))
            for k in np.flatnonzero(to - begins > LONG).tolist():
                columns[-1][k] = int.from_bytes(blake2b(kinds[begins[k]:to[k]], digest_size=8).digest(), "little")
        hashes.append(np.stack(columns, axis=1))
        firsts.append(begins + at)
        at = end
    hashes = np.concatenate(hashes)
    return hashes if prefixes else hashes[:, 0], np.searchsorted(np.concatenate(firsts), offsets, "left")


def runs(hashes: np.ndarray, n: int, multiplier: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """The hash of every ``n`` successive words, by first word; runs may cross texts (see ``whole_runs``)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(multiplier)
        out += hashes[k:k + count]
    return mix(out)


def whole_runs(starts: np.ndarray, n: int) -> np.ndarray:
    """For each entry of ``runs``, whether all its ``n`` words are of one text."""
    total = int(starts[-1])
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(total)
    return left[:max(0, total - n + 1)] >= n
