"""Token ids of whole texts, with repeated words encoded once.

Tokenizers that split a text before they merge never merge across the border between a
non-space character and the white space behind it, nor between a letter and the punctuation
behind it, so the ids of a text are the ids of its units (a word with the white space before it,
or punctuation) put together.  Words repeat far more often than texts do: a task splits whole
batches column-wise, numbers the distinct units and calls the tokenizer only for those that it
hasn't met yet.  Where the tokenizer drops white space and case, units do without them too, so
that a word is one unit wherever it stands.
"""

from __future__ import annotations

import functools
import json
import os
import string
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.session import ship_package

#: ASCII's white space, and the UTF-8 forms of Unicode's other White_Space characters as numbers.
ASCII_SPACE = b"\t\n\v\f\r "
WIDE_SPACE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: Punctuation that never belongs to the word before it; apostrophes and underscores may.
CLOSING = string.punctuation.translate(str.maketrans("", "", "'_")).encode()
#: The kind of each byte, for bytes.translate.
SPACE, SMALL, CAPITAL, CLOSES, WIDE = 1, 2, 3, 4, 5
KINDS = bytes(SPACE if b in ASCII_SPACE else CLOSES if b in CLOSING else WIDE if b >= 0x80 else SMALL if chr(b).islower() else CAPITAL if chr(b).isupper() else 0 for b in range(256))
TO_SMALL = bytes(range(256)).lower()
#: Marks the borders of units; no Unicode text may hold this code point, and one that does is encoded whole.
BORDER = "\uffff"


#: How byte-level tokenizers split a text that bring no pattern of their own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: Latin-1's
    printable ones for themselves, code points from 256 on for the others, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def id_dtype(vocabulary_size: int) -> str:
    """The smallest little-endian unsigned type that holds every id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, bytes]:
    """Where each text starts and ends in the bytes of all, and these bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    return offsets - offsets[0], texts.buffers()[2].slice(int(offsets[0]), size).to_pybytes() if size else b""


def units_of(texts: pa.LargeStringArray, bare: bool = False) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The units of ``texts`` (without nulls) one after the other, and where each text's units start and end.

    A unit ends where ASCII white space follows any other character, or ASCII punctuation an ASCII letter.
    ``bare`` units come without ASCII's white space and with small letters for its capitals.
    """
    offsets, data = text_bytes(texts)
    kind = np.frombuffer(data.translate(KINDS), np.uint8)
    space = kind == SPACE
    border = np.zeros(len(data) + 1, bool)
    border[1:-1] = space[1:] & ~space[:-1] | (kind[1:] == CLOSES) & ((kind[:-1] == SMALL) | (kind[:-1] == CAPITAL))
    wide = np.flatnonzero(border[1:-1] & (kind[:-1] == WIDE)) + 1
    text = np.frombuffer(data, np.uint8)
    if len(wide):
        # No border where the character before is white space outside ASCII.
        code = sum(text[np.maximum(wide - k, 0)].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3))
        border[wide[np.isin(code, WIDE_SPACE) | np.isin(code & 0xFFFF, WIDE_SPACE)]] = False
    border[offsets] = True
    borders = np.flatnonzero(border)
    places = np.searchsorted(borders, offsets)
    if bare:
        # A capital before a character outside ASCII stays, as small letters compose with other marks.
        marked = np.flatnonzero((kind[:-1] == CAPITAL) & (kind[1:] == WIDE) & ~border[1:-1])
        dropped = np.zeros(len(data) + 1, np.int32)
        np.cumsum(space, out=dropped[1:])
        data = bytearray(data.translate(TO_SMALL, ASCII_SPACE))
        np.frombuffer(data, np.uint8)[marked - dropped[marked]] = text[marked]
        borders = borders - dropped[borders]
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data)), places


class TextEncoder:
    """Encodes texts with the byte-level BPE tokenizer stored as ``data`` (the JSON text of its file).

    Strings of special tokens inside a text get the token's id, as the tokenizer does by default.  Ids of units
    and of the words in them are remembered in two generations of about ``cached_units`` each: when
    the younger is full, the older one is forgotten, except for what has been met again since.
    """

    def __init__(self, data: str, cached_units: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.dtype = id_dtype(self.vocabulary_size)
        self.cached_units = cached_units
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        stored = json.loads(data)
        steps = stored["pre_tokenizer"]
        #: Texts with one of these are encoded whole: added tokens are found, as written, before a text is split.
        self.whole = [s.encode() for s in (BORDER, *(t["content"] for t in stored.get("added_tokens", [])))]
        own = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        self.split = regex.compile(own[0] if own else BYTE_LEVEL_SPLIT).findall
        letter = "H" if self.dtype == "<u2" else "I"
        self.pack = lambda ids: struct.pack(f"<{len(ids)}{letter}", *ids)  # without self, or only the garbage collector frees the encoder
        self.letters = dict(enumerate(byte_characters()))
        #: White space only parts words, and capitals count as small letters.
        small = string.ascii_lowercase
        self.bare = self.split(f" \t\n{small} .  1 \n") == [small, ".", "1"] and self._normal(small.upper()) == small

    def _merge(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.letters)
        return self.pack([t.id for t in self.tokenizer.model.tokenize(symbols)])

    def _word(self, word: str) -> bytes:
        """Ids of a word that the younger generation doesn't have."""
        ids = self.older.get(word)
        if ids is None:
            ids = self._merge(word)
        self.known[word] = ids
        return ids

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _learn(self, units: list[str]) -> list[bytes]:
        """Remember and return the ids of new units: normalise all at once, split each, merge each new word."""
        known, older = self.known, self.older
        others = []
        for unit in units:
            if (ids := older.get(unit)) is not None:
                known[unit] = ids
            elif self.bare and unit.isalpha() and unit.isascii():  # normal already, and one word
                known[unit] = self._merge(unit)
            else:
                others.append(unit)
        plain = self._normal(BORDER.join(others))
        for unit, text in zip(others, plain.split(BORDER)):
            if text.isascii() or unicodedata.is_normalized("NFC", text):
                known[unit] = b"".join([known.get(w) or self._word(w) for w in self.split(text)])
            else:  # small letters that would compose if they were normalised again: not the ids of a unit spelt like that
                known[unit] = b"".join(map(self._merge, self.split(text)))
        return [known[u] for u in units]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other (null: none), and the number of each text's ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        data = text_bytes(texts)[1]
        if any(s in data for s in self.whole):
            coded = self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)
            return np.concatenate([np.array(c.ids, self.dtype) for c in coded]), np.array([len(c.ids) for c in coded])
        parts, offsets = units_of(texts, self.bare)
        coded = parts.dictionary_encode()
        if len(self.known) > self.cached_units:
            self.known, self.older = {}, self.known
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [i for i, known in enumerate(ids) if known is None]
        for i, learned in zip(new, self._learn([distinct[i] for i in new])):
            ids[i] = learned
        size = np.dtype(self.dtype).itemsize
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // size
        starts = np.cumsum(lengths) - lengths
        order = coded.indices.to_numpy(zero_copy_only=False)
        each = lengths[order]
        flat = np.frombuffer(b"".join(ids), self.dtype)[gather_ranges(starts[order], each)]
        ends = np.concatenate([[0], np.cumsum(each)])[offsets]
        return flat, np.diff(ends)


@functools.lru_cache(maxsize=1)
def shared_encoder(data: str) -> TextEncoder:
    """The encoder of this worker process, which keeps what it has learned from task to task."""
    return TextEncoder(data)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000):
    """Cut a batch so that the texts of a slice have about ``most_bytes``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def token_table(documents: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str, signature=None,
                copy_column: str | None = None) -> DataFrame:
    """doc_id, tokens (packed ids of the whole text and ``end_id``), n (their number) and, if given,
    ``signature(ids)``, a long, and the number in ``copy_column`` for every document."""
    ship_package(documents.sparkSession)
    kind = "doc_id long, tokens binary, n long" + (", signature long" if signature else "") + (f", `{copy_column}` long" if copy_column else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for b in text_slices(batch, text_column):
                flat, counts = encoder.encode(b.column(text_column))
                ends = np.cumsum(counts)
                each = [flat[a:z] for a, z in zip((ends - counts).tolist(), ends.tolist())]
                end = np.array([end_id], encoder.dtype).tobytes()
                columns = {"doc_id": b.column(id_column).cast(pa.int64()), "tokens": pa.array([ids.tobytes() + end for ids in each], pa.binary()), "n": pa.array(counts + 1)}
                if signature:
                    columns["signature"] = pa.array([signature(ids) for ids in each], pa.int64())
                if copy_column:
                    columns[copy_column] = b.column(copy_column).cast(pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    return documents.select(id_column, text_column, *([copy_column] if copy_column else [])).mapInArrow(run, kind)


def id_counts(tokens: DataFrame, vocabulary_size: int, per_document: bool = False) -> np.ndarray:
    """How often each id occurs in the column tokens, or in how many documents; one row per id reaches the driver."""
    dtype = id_dtype(vocabulary_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary_size, np.int64)
        for b in batches:
            for one in b.column(0):
                ids = np.frombuffer(one.as_buffer(), dtype)
                if per_document:
                    ids = np.sort(ids, kind="stable")
                    seen[ids[np.r_[True, ids[1:] != ids[:-1]]]] += 1
                else:
                    seen += np.bincount(ids, minlength=vocabulary_size)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "times"])

    found = tokens.select("tokens").mapInArrow(run, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(vocabulary_size, np.int64)
    out[found.column("id").to_numpy()] = found.column("times").to_numpy()
    return out
