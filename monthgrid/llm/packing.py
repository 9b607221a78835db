"""Packing documents into token sequences of a fixed length.

The plan needs only how many pieces there are of each length.  It is made on
the driver from that table, which has at most as many rows as a sequence has
tokens.  Workers then look up where the n-th piece of a length goes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthgrid.llm.byte_pairs import vocabulary_path
from monthgrid.llm.corpus import ROWS, settled, slices, text_of

#: Small letters, then signs.  The tokenizer drops white space and splits letters from signs, so both parts can be encoded by themselves.
PARTS = r"^(?P<letters>[a-zß-öø-ÿ]*)(?P<signs>[!-/:-@\[-`{-~]*)$"
#: Words of these characters can be made small before encoding: nothing in them is composed.
SIMPLE = r"^[\x00-ÿ]*$"
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Plan:
    """Fills sequences of ``capacity`` from ``counts[n]`` pieces of each length ``n``.

    Starting from the longest piece left, the gap is closed exactly by one, two
    or three lengths if any are there, else by the longest piece that fits, and
    so on.  Each pattern is repeated as long as its lengths last: so there are
    about as many patterns as lengths, however many pieces.
    """

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        self.left, self.capacity = counts.astype(np.int64).copy(), capacity
        self.left[0] = 0
        #: A length that makes up each sum together with another one; -1 unless there are two such.
        self.pairs = np.zeros(capacity + 1, np.int64)
        used, sequence, slots = np.zeros(capacity + 1, np.int64), 0, []
        longest = capacity
        while True:
            while longest and not self.left[longest]:
                longest -= 1
            if not longest:
                break
            pattern = self._pattern(longest)
            uses = {n: pattern.count(n) for n in pattern}
            times = min(int(self.left[n]) // k for n, k in uses.items())
            offset = 0
            for n in pattern:
                slots.append((n, used[n], sequence, offset))
                used[n] += times
                self.left[n] -= times
                offset += n
            sequence += times
        self.sequences = sequence
        #: Length, rank of its first piece, sequence and offset of that piece; the following pieces go to the following sequences.
        self.slots = np.array(sorted(slots), np.int64).reshape(-1, 4)

    def _pattern(self, longest: int) -> list[int]:
        pattern, gap = [longest], self.capacity - longest
        self.left[longest] -= 1
        while gap:
            fill = self._exact(gap)
            if not fill:
                fitting = np.flatnonzero(self.left[: gap + 1])
                if not len(fitting):
                    break
                fill = [int(fitting[-1])]
            for n in fill:
                self.left[n] -= 1
            pattern += fill
            gap -= sum(fill)
        for n in pattern:
            self.left[n] += 1
        return pattern

    def _exact(self, gap: int) -> list[int]:
        """One, two or three available lengths that add up to ``gap``, or none."""
        if self.left[gap]:
            return [gap]
        if pair := self._pair(gap):
            return pair
        thirds = np.flatnonzero(self.left[:gap])[::-1]
        for third in thirds[self.pairs[gap - thirds] >= 0]:
            triple = [int(third), *self._pair(gap - int(third))]
            if len(triple) == 3 and triple.count(triple[0]) <= self.left[third]:
                return triple
        return []

    def _pair(self, total: int) -> list[int]:
        """Two available lengths with this sum; the index keeps the last ones found."""
        a = int(self.pairs[total])
        if a > 0 and self.left[a] and self.left[total - a] > (2 * a == total):
            return [a, total - a]
        if a >= 0:
            both = np.minimum(self.left[1:total], self.left[1:total][::-1])
            if total % 2 == 0 and total:
                both[total // 2 - 1] //= 2
            found = np.flatnonzero(both)
            if len(found):
                self.pairs[total] = found[-1] + 1
                return [int(found[-1]) + 1, total - int(found[-1]) - 1]
            self.pairs[total] = -1  # lengths only get fewer
        return []


class Words:
    """Encodes texts word by word, each different word once; ids are packed 32-bit numbers."""

    def __init__(self, path: str, limit: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a worker has one core
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError(f"{path}: its tokens don't tell where a word ends")
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True
        #: How the tokenizer prepares texts, and all that words need which are already small and split from signs.
        self.usual = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.simple = None, pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        #: Ids of words and parts: those seen lately, and those seen before; what isn't seen again is forgotten.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin, with the end of the last."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        parts = self._parts(words.dictionary)
        packed = self._packed(parts.dictionary)
        pool, sizes = np.frombuffer(b"".join(packed), "<u4"), np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        part = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        # Each part's ids are a stretch of the pool.
        own = sizes[part]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[part] - ends[:-1], own) + np.arange(ends[-1])]
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return ids, ends[2 * starts]

    def _parts(self, words: pa.Array) -> pa.DictionaryArray:
        """The first parts of all words, then their second parts, which may be empty."""
        # The tokenizer ignores case, but for special tokens.
        can = pc.and_(pc.match_substring_regex(words, SIMPLE), pc.invert(pc.match_substring(words, "<|")))
        words = pc.if_else(can, pc.utf8_lower(words), words)
        parts = pc.extract_regex(words, PARTS)
        letters, signs = (pc.struct_field(parts, name) for name in ("letters", "signs"))
        return pa.concat_arrays([pc.coalesce(letters, words), pc.coalesce(signs, "")]).dictionary_encode()

    def _packed(self, parts: pa.Array) -> list[bytes]:
        """The ids of different parts."""
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        names = parts.to_pylist()
        packed = list(map(self.known.get, names))
        missing = [n for n, ids in enumerate(packed) if ids is None]
        again = {names[n]: self.older[names[n]] for n in missing if names[n] in self.older}
        new = parts.take(pa.array([n for n in missing if names[n] not in again], pa.int64()))
        simple = pc.match_substring_regex(new, PARTS)
        self._learn(new.filter(simple).to_pylist(), self._simple_ids)
        self._learn(new.filter(pc.invert(simple)).to_pylist(), self._ids)
        self.known |= again
        for n in missing:
            packed[n] = self.known[names[n]]
        return packed

    def _learn(self, new: list[str], ids: Callable[[list[str]], list[bytes]]) -> None:
        for at in range(0, len(new), 5000):
            some = new[at : at + 5000]
            self.known |= zip(some, ids(some), strict=True)

    def _ids(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _simple_ids(self, words: list[str]) -> list[bytes]:
        """Many words as one text: each ends with a token that ends a word."""
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.simple
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.usual
        ends = 4 * (np.flatnonzero(self.is_last[ids]) + 1)
        packed = ids.tobytes()
        own = iter([packed[a:b] for a, b in zip([0, *ends], ends, strict=False)])
        return [next(own) if word else b"" for word in words]


@lru_cache(1)
def _words(path: str, limit: int) -> Words:
    return Words(path, limit)


def token_pieces(docs: DataFrame, capacity: int = 4096, end: int = 1, vocabulary: str = "word_bpe_49k.json", folder: str | None = None, remembered: int = 200_000) -> DataFrame:
    """Cut each document's tokens, followed by the id ``end``, into pieces of at most ``capacity``.

    Returns for each piece ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``ids_crc32``, the CRC-32 of its ids
    as little-endian 32-bit numbers.  A null or empty text is one piece of length
    1.  Repeated rows give repeated pieces.  Each worker remembers the ids of about
    ``remembered`` to twice as many words; fewer take less memory and more time.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return rows.mapInArrow(partial(_cut, capacity, end, vocabulary, folder, remembered), PIECE)


def _cut(capacity: int, end: int, vocabulary: str, folder: str | None, remembered: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, last = _words(vocabulary_path(vocabulary, folder), remembered), np.array([end], "<u4")
    for batch in slices(batches, 4 * ROWS):
        found = []
        ids, starts = words.encode(batch.column("text"))
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
            all_ids = np.concatenate([ids[a:b], last])
            for piece, at in enumerate(range(0, len(all_ids), capacity)):
                own = all_ids[at : at + capacity]
                found.append((doc_id, piece, at, len(own), zlib.crc32(own)))
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece of ``token_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Sequences are filled from offset 0 without gaps.
    """
    # Stored before they are numbered: in one go, every task would need two workers, each with a tokenizer.
    pieces = settled(pieces, "pieces")
    numbered = settled(pieces.mapInArrow(partial(_numbered, capacity), f"{PIECE}, part int, nth long"), "numbered")
    # Pieces are numbered by length: within their partition, and after those of the partitions before it.
    by_part = numbered.groupBy("part", "length").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in numbered.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    slots = Plan(counts, capacity).slots
    ranked = numbered.join(by_part.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(partial(_placed, slots), f"{PIECE}, sequence_id long, offset long")


def _numbered(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length in this partition."""
    part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
        seen += np.bincount(length, minlength=capacity + 1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(nth)], [*batch.schema.names, "part", "nth"])


def _placed(slots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the slot of each piece by length and rank."""
    starts = np.searchsorted(slots[:, 0], np.arange(slots[:, 0].max(initial=0) + 2))
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            own = length == n
            at[own] = starts[n] + np.searchsorted(slots[starts[n] : starts[n + 1], 1], rank[own], side="right") - 1
        places = [pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], [*batch.schema.names[:5], "sequence_id", "offset"])
