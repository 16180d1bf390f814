"""Token ids of whole text columns with the tokenizers library.

The byte-level vocabulary never forms a token across the start of a white-space run, so a text can be cut there and
each distinct piece of a slice of texts is encoded once. Token ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from eventide.llm.wordhash import byte_class, hash_spans, text_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
# Bytes before which white space may continue: ASCII separators, and the last two bytes of non-ASCII white space.
_SEPARATOR = byte_class((0x1C, 0x1F))
_LAST = byte_class((0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF))
_BEFORE_LAST = byte_class((0x80, 0x81), (0x9A, 0x9A), (0xC2, 0xC2))

JOINED = 4096  # pieces encoded as one string
KNOWN_BYTES = 16 << 20  # of pieces and their ids that a worker remembers, also while it runs tasks of other kinds

_loaded: dict[int, tuple] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class _KnownPieces:
    """Ids of pieces that this worker has met, by the pieces' sorted hashes; starts afresh when it is full."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def nbytes(self) -> int:
        return sum(x.nbytes for x in (self.hashes, self.begins, self.sizes, self.ids))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the pieces, -1 for those not met before."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        all_hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])


class TokenCoder:
    """A tokenizer that is shared with Spark tasks as its JSON definition."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(tokenizer_file(path), encoding="utf-8") as file:
            self.shared = spark.sparkContext.broadcast(file.read())

    def _tokenizer(self):
        definition = self.shared.value
        key = hash(definition)
        if key not in _loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_str(definition)
            lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
            for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
                lengths[i] = len(token)  # the vocabulary writes each byte as one character
            for i, token in tokenizer.get_added_tokens_decoder().items():
                lengths[i] = len(token.content.encode())
            _loaded[key] = tokenizer, lengths, _KnownPieces()
        return _loaded[key]

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and the number of ids of each.

        Pieces that begin with white space and end without it are joined and encoded together; the byte lengths of
        the ids tell where a piece ends. The others, mostly the first word of a text, are encoded one by one.
        """
        tokenizer, id_bytes, _ = self._tokenizer()
        joined = SPACE[data[starts]] & ~SPACE[data[ends - 1]] & ~_SEPARATOR[data[ends - 1]]
        joined &= ~(_LAST[data[ends - 1]] & _BEFORE_LAST[data[np.maximum(ends - 2, 0)]])
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        lengths = (ends - starts)[order]
        stops = np.cumsum(lengths)
        raw = data[np.repeat(starts[order] - (stops - lengths), lengths) + np.arange(stops[-1])].tobytes()
        groups = np.append(np.arange(0, joined.sum(), JOINED), np.arange(joined.sum(), len(order) + 1))
        edges = np.append(0, stops)[groups]
        texts = [raw[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        last = np.searchsorted(np.cumsum(id_bytes[ids]), stops)  # each piece ends where an id ends
        sizes = np.empty(len(order), np.int64)
        sizes[order] = np.diff(last, prepend=-1)
        begin = np.empty(len(order), np.int64)
        begin[order] = np.append(0, last[:-1] + 1)
        return ids[np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))], sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids begin; null counts as empty."""
        data, at = text_bytes(texts)
        first = np.zeros(len(at), np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), first
        space = SPACE[data]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & ~space[:-1] & ~_SEPARATOR[data[:-1]]
        cut[2:] &= ~(_LAST[data[1:-1]] & _BEFORE_LAST[data[:-2]])
        cut[at[:-1][at[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        place, distinct = pd.factorize(hash_spans(data, starts, ends))
        sample = np.empty(len(distinct), np.int64)
        sample[place[::-1]] = np.arange(len(place))[::-1]
        known = self._tokenizer()[2]
        if known.nbytes() > KNOWN_BYTES:
            known.clear()
        at_known = known.find(distinct)
        if len(new := np.flatnonzero(at_known < 0)):
            known.add(distinct[new], *self._encode_pieces(data, starts[sample[new]], ends[sample[new]]))
            at_known = known.find(distinct)
        sizes = known.sizes[at_known]
        counts = sizes[place]
        ends = np.cumsum(counts)
        ids = known.ids[np.repeat(known.begins[at_known][place] - (ends - counts), counts) + np.arange(counts.sum())]
        first[:] = np.append(0, ends)[np.searchsorted(starts, at)]
        return ids, first


def append_id(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add one closing id to each text."""
    return np.insert(ids, first[1:], np.uint32(end_id)), first + np.arange(len(first))
