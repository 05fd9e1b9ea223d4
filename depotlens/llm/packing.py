"""Pack documents into training sequences by best-fit decreasing.

The longest piece comes first, and each goes where it leaves the least room.
The open sequences are counted by the room they have left, in a segment tree
that finds the tightest one with enough room in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, staged

#: Pieces packed together; the few unfilled sequences of each task then don't matter.
PIECES = 200_000
END_OF_TEXT = 0
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Rooms:
    """Open sequences by the room they have left, in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``least``, with that room."""
        count, node = self.count, least + self.leaves
        while not count[node]:  # up to the first subtree to the right that has one
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no length may exceed ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms, used = Rooms(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.add(found[1] - length, found[0])
    return sequence, offset


def load_encoder(path: str):
    """An encoder for a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    ``tiktoken`` gives the same ids about four times as fast.  It needs ranks,
    which the JSON file's order of merges gives.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
             if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("documents", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Ids of texts as ``tokenizers`` gives them by default.

    Texts that hold an added token, such as the end-of-text mark, go to
    ``tokenizers`` itself, which alone knows how each of these is matched.
    """

    def __init__(self, path: str):
        self.path, self.plain = path, load_encoder(path).encode_ordinary
        with open(path, encoding="utf-8") as file:
            added = [re.escape(t["content"]) for t in json.load(file)["added_tokens"]]
        self.added = re.compile("|".join(added) or r"(?!)")

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> list[int]:
        if self.added.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self.plain(text)


#: Texts where a space stands beside other white space, or at the end; or with the mark used to split.
_UNEVEN = r"[\s\x0b\x{85}\pZ] | [\s\x0b\x{85}\pZ]| \z|\x00"


#: Words that are empty or hold white space besides the space in front.
_INNER_SPACE = r"(?s).[\t-\r\x{85}\pZ]|^[\t-\r\x{85}]|^[^ \PZ]|^ ?\z"


def _encode_words(encode: Callable[[str], list[int]], words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and how many each has."""
    joined = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    ids = np.array(encode(pc.binary_join(joined, "\n")[0].as_py() + "\n"), "<u4")
    ends = np.flatnonzero(ids == encode("\n")[0])  # a line end is a token of its own between words
    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def encode_texts(encoder: TextEncoder, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text, as little-endian 32-bit numbers.

    No token reaches from a word into the white space after it.  So where all
    spaces stand alone, texts are split before them, and each distinct part of
    the batch is encoded once.  Texts with an added token are encoded whole.
    """
    encode, texts = encoder.plain, pc.fill_null(texts, "")
    added = pa.array([bool(encoder.added.search(text)) for text in texts.to_pylist()], pa.bool_())
    even = pc.invert(pc.or_(added, pc.match_substring_regex(texts, _UNEVEN)))
    parts = pc.split_pattern(pc.replace_substring(texts.filter(even), " ", "\0 "), "\0")
    words = parts.flatten().dictionary_encode()
    several = pc.match_substring_regex(words.dictionary, _INNER_SPACE)
    lengths = np.zeros(len(words.dictionary), np.int64)
    flat, plain = [], np.flatnonzero(~several.to_numpy(zero_copy_only=False))
    if len(plain):
        ids, lengths[plain] = _encode_words(encode, words.dictionary.take(pa.array(plain)))
        flat.append(ids)
    other = np.setdiff1d(np.arange(len(lengths)), plain)
    each = [encode(word) for word in words.dictionary.take(pa.array(other)).to_pylist()]
    lengths[other] = [len(ids) for ids in each]
    flat = np.concatenate([*flat, np.fromiter(chain.from_iterable(each), "<u4")])
    order = np.concatenate([plain, other])
    starts = np.empty(len(lengths), np.int64)
    starts[order] = np.cumsum(lengths[order]) - lengths[order]
    ends = parts.offsets.to_numpy() - (parts.offsets[0].as_py() if len(parts) else 0)
    codes = words.indices.to_numpy()
    k = 0
    for text, split in zip(texts, even.to_pylist()):
        if not split:
            yield array("I", encoder(text.as_py())).tobytes()
            continue
        own = codes[ends[k]:ends[k + 1]]
        k += 1
        n = lengths[own]
        shift = np.repeat(starts[own] - np.cumsum(n) + n, n)
        yield flat[shift + np.arange(len(shift))].tobytes()


def _pieces(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, data in zip(batch.column("doc_id").to_pylist(), encode_texts(encoder, batch.column("text"))):
                data += END_OF_TEXT.to_bytes(4, "little")
                start, piece, n = 0, 0, len(data) // 4
                end = n % capacity or capacity
                while start < n:
                    rows.append((doc, piece, start, end - start, zlib.crc32(data[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = [*zip(*rows)] or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _packed(capacity: int):
    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(pieces.column("length").to_numpy(), capacity)
        sequence += key[0].as_py() << 40
        return pieces.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))
    return run


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    ``documents`` needs ``doc_id`` and ``text``; null counts as empty.
    ``tokenizer`` is the path of a byte-level BPE vocabulary that all executors
    can read.  A document is its token ids and an end-of-text id.  Only one
    that is longer than a sequence is cut, into full pieces after a first one
    with the rest.  Returns a row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` in the sequence, without gaps.

    Pieces are spread at random over tasks of about 200,000, each packed on its
    own: a task leaves about one sequence unfilled.
    """
    pieces = staged(documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity), _PIECE), "pieces")
    parts = 1 + pieces.count() // PIECES
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part")
    return pieces.select(part, "*").groupBy("part").applyInArrow(
        _packed(capacity), _PIECE + ", sequence_id long, offset long")


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
