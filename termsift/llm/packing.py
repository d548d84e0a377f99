"""Pack tokenized documents into fixed-length training sequences with bounded memory.

Every partition keeps a fixed number of open windows.  A piece goes to the window it fills best; when it fits
none, the fullest window is topped up from the piece and emitted.  What is left open at the end of a partition
is merged into full sequences and a few short ones of power-of-two length, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
_PIECE_ARROW = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

# White space on which both Python and the tokenizer separate words; other control characters are text.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")


def _packed(tokens: list) -> bytes:
    return array("I", [token.id for token in tokens]).tobytes()


class WordIds(dict):
    """Token ids of white-space-separated words as 32-bit values, computed once per distinct word.

    The tokenizer never merges across white space, so a text's ids are its words' ids in order.  The memory is
    bounded: the table starts anew after ``max_words`` entries.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        # The tokenizer ignores letter case and splits letters from punctuation, so many new words are known ones in
        # another form.  For plain lower-case words its model alone gives the same ids several times faster.
        if word.isalpha():
            if word.isascii():
                ids = _packed(self.tokenize(word)) if word.islower() else self[word.lower()]
            elif word.islower() and max(word) < "\u0250" and is_normalized("NFC", word):
                ids = _packed(self.tokenize(self.as_bytes(word)[0][0]))
            else:
                ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        elif word[-1] in ".,;:!?" and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > self.max_words:
            self.clear()
        words = list(filter(None, _SPACES.split(text))) if _CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


_tokenizers: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker process's table for a tokenizer file; reused by later tasks of the same process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordIds(path)
    return _tokenizers[path]


class Packer:
    """Bounded-space best-fit packing of one partition's documents.

    ``place`` accepts ``(document, start, ids)`` pieces, ``finish`` merges the open windows.  Emitted rows are
    collected in ``rows`` and taken by the caller.
    """

    def __init__(self, length: int, open_windows: int, first_sequence: int, min_cut: int):
        self.length, self.open_windows, self.min_cut = length, open_windows, min_cut
        self.next_sequence = first_sequence
        self.windows: dict[int, list] = {}
        self.free: list[tuple[int, int]] = []  # (free tokens, window), sorted
        self.opened = 0
        self.rows: list[tuple] = []

    def add(self, doc: tuple[int, int], ids: bytes) -> None:
        """One document: ``(doc_id, number of tokens)`` and its ids as 4-byte values."""
        start, total = 0, len(ids) // 4
        while total - start >= self.length:
            self._emit([(doc, start, ids[4 * start:4 * (start + self.length)])])
            start += self.length
        while start < total:
            start += self._place(doc, start, ids[4 * start:])

    def _place(self, doc: tuple[int, int], start: int, ids: bytes) -> int:
        """Put a piece, or as much of it as tops up the fullest window, and return the tokens placed."""
        n = len(ids) // 4
        at = bisect_left(self.free, (n, -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        elif len(self.free) < self.open_windows:
            free, window = self.length, self.opened
            self.opened += 1
            self.windows[window] = []
        else:
            free, window = self.free.pop(0)
            n = min(free, n - self.min_cut)
            if n < self.min_cut:
                self._emit(self.windows.pop(window))
                return 0
        self.windows[window].append((doc, start, ids[:4 * n]))
        if free == n:
            self._emit(self.windows.pop(window))
        else:
            insort(self.free, (free - n, window))
        return n

    def _emit(self, pieces: list) -> None:
        offset = 0
        for (doc_id, total), start, ids in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.next_sequence, offset))
            offset += n
        self.next_sequence += 1

    def finish(self) -> None:
        """Merge the open windows: full sequences first, then one sequence per binary digit of the rest."""
        pieces = [p for _, window in self.free for p in self.windows[window]]
        left = sum(len(ids) // 4 for *_, ids in pieces)
        sizes = [self.length] * (left // self.length)
        rest = left % self.length
        sizes += [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
        pieces.reverse()
        for size in sizes:
            sequence = []
            while size:
                doc, start, ids = pieces.pop()
                n = min(size, len(ids) // 4)
                sequence.append((doc, start, ids[:4 * n]))
                if 4 * n < len(ids):
                    pieces.append((doc, start + n, ids[4 * n:]))
                size -= n
            self._emit(sequence)
        self.windows, self.free = {}, []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _PIECE_ARROW]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=_PIECE_ARROW)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, length: int = 2048, open_windows: int = 64,
                   end_id: int = 1, min_cut: int = 16) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A document is its token ids followed by
    ``end_id``.  One row per piece: the document's tokens ``[start, start + length)`` lie at ``offset`` of
    ``sequence_id``; ``ids_crc32`` is the checksum of the ids as little-endian 32-bit values.

    Null and empty texts are the end id alone.  Repeated rows are packed once each.  An empty table gives no
    rows.  Documents are cut only to fill windows: into whole windows when longer than one, and to top up an
    emitted window when both parts keep at least ``min_cut`` tokens (smaller gaps are left as padding).

    The work is one pass without a shuffle.  A task holds one batch of texts and ``open_windows`` windows.
    ``tokenizer_path`` must be readable on every worker; by default it is ``word_bpe_49k.json`` in the folder
    that the TOKENIZER_DIR environment variable names there.
    """
    if length & (length - 1) or length < 1:
        raise ValueError("length must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        table = word_ids(path)
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 40, min_cut)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = table.ids(text.as_py() or "") + end
                packer.add((doc_id, len(ids) // 4), ids)
            yield _batch(packer.rows)
            packer.rows = []
        packer.finish()
        yield _batch(packer.rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, PIECE_SCHEMA)
