"""Words of many texts at once, cut by the kinds of their bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Kinds of bytes: part of a word, between words, between pieces (runs of words that belong together).
WORD, BLANK, BREAK = 0, 1, 2
#: Lower-cases A-Z alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of some texts, one after the other, with the number of each word's text and piece."""

    words: pa.LargeBinaryArray
    text: np.ndarray
    piece: np.ndarray


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Split ``texts`` (null: empty) at the bytes that ``kinds`` (one of the three for each of 256) names; A-Z are lower-cased."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base, end = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[base:end] if end > base else np.zeros(0, np.uint8)
    kind = kinds[data]
    word = kind == WORD
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    # A word also starts where its text does.
    heads = offsets[:-1][np.diff(offsets) > 0] - base
    starts[heads] = word[heads]
    at = np.flatnonzero(starts)
    before = np.cumsum(word)
    borders = np.append(before[at] - 1, before[-1] if len(before) else 0)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(LOWER[data[word]])])
    text = np.searchsorted(offsets - base, at, "right") - 1
    return Words(words, text, np.cumsum(kind == BREAK)[at] + text)
