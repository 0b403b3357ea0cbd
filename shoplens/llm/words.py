"""Word splitting and stable word and shingle hashes for use inside Arrow batches.

Everything works on UTF-8 bytes: lower-casing A-Z and mapping separators to a
space is one ``bytes.translate``, and splitting is one ``bytes.split``.
"""

from __future__ import annotations

import numpy as np

SPACES = bytes([0x20, *range(0x09, 0x0E)])
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Lower-cases A-Z; every space character becomes a blank.
SPACED = bytes(32 if c in SPACES else _LOWER.get(c, c) for c in range(256))

#: Lower-cases A-Z; every ASCII character but letters and digits becomes a blank.
ALPHANUMERIC = bytes(
    _LOWER.get(c, c) if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)
)

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(256, _STEP, np.uint64))

#: A random number for each byte; blanks count nothing.
BYTE_VALUES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[32] = 0


def split_words(text: str | None, table: bytes = SPACED) -> list[bytes]:
    """Words of ``text`` after mapping its bytes by ``table``; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(table).split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order: runs of other characters than ASCII white space, A-Z lower-cased.

    A word's hash is a polynomial of its bytes, summed for all words of the text at once.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(SPACED), np.uint8)
    letters = data != 32
    starts = np.flatnonzero(letters & np.concatenate([[True], ~letters[:-1]])) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64)
    gaps = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    return mixed(np.add.reduceat(BYTE_VALUES[data[starts[0] :]] * _powers(int(gaps.max()))[place], starts - starts[0]))


def _powers(count: int) -> np.ndarray:
    """At least ``count`` powers of an odd number modulo 2**64."""
    if count <= len(POWERS):
        return POWERS
    return np.cumprod(np.full(count, _STEP, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    last = len(hashes) - width + 1
    total = np.zeros(last, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + hashes[k : k + last]
    return mixed(total + np.uint64(width))
