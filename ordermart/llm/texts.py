"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A batch of texts is joined into one byte string, mapped byte by byte (A-Z to a-z,
separators to a blank), and every word is hashed from prefix sums of a polynomial,
so that no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words are what stands between white space (U+0020, U+0009 to U+000D).
SPACED = bytes(32 if b in b" \t\n\x0b\x0c\r" else b for b in bytes(range(256)).lower())
#: Words are runs of a-z, 0-9 and everything outside ASCII.
ALPHANUMERIC = bytes(
    b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in bytes(range(256)).lower()
)

#: Rows are worked on in slices of about so many characters, which bounds a task's memory.
SLICE_CHARS = 1_000_000

_STEP = np.uint64(0x5851F42D4C957F2D)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def slices(batch: pa.RecordBatch, column: str = "text", chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows of bounded total length; a null text becomes an empty one."""
    texts = [t or "" for t in batch.column(column).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's step and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 2**64))
    out = []
    for base in (_STEP, inverse):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: list[str], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, in order, and the bounds of each text's words in them."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer((b" " + b" ".join(encoded) + b" ").translate(table), dtype=np.uint8)
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2]  # first and last byte of each word
    power, inverse = _powers(max(21, int(len(data)).bit_length()))
    sums = np.cumsum(_BYTE_CODES[data] * power[: len(data)])
    hashes = mix((sums[ends] - sums[starts - 1]) * inverse[starts])
    firsts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, firsts)


def hash_grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words that begin at each word; the last k - 1 words begin none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    grams = words[:n].copy()
    for j in range(1, k):
        grams = mix(grams + np.uint64(j)) + words[j : n + j]
    return mix(grams)
