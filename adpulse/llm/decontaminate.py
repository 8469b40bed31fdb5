"""Benchmark passages in documents, edited ones included.

A passage of m characters that stands in a document with at most k edits shares
at least m - q + 1 - kq of its q-grams with it (the q-gram lemma), all on k + 1
neighbouring diagonals.  Shared q-grams are therefore counted in bands of
diagonals that overlap by half; a band that reaches the bound is verified by
aligning the passage within it.  A short passage shares too few q-grams for that
bound; it must stand in the document word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import whole_row, without
from adpulse.session import stored

GRAM = 12
#: Allowed edits per character of a passage.
EDIT_RATE = 0.05
#: Passages with fewer characters may not be edited, and begin and end with whole words.
EDITED_LENGTH = 40
#: Characters of benchmark text that one index, sent to every task, may hold.
BLOCK_LENGTH = 4_000_000
#: Bytes of documents that a task looks up at once.
PIECE = 1 << 20
#: Shared q-grams that are counted at once, one for each pair of places in text and passage.
MATCHES = 1 << 20
TABLE_BITS = 22
#: Base of the checksums of short passages, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

LETTERS_ONLY = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def normalized(text: bytes) -> bytes:
    """Lower-case words with single spaces; case, punctuation and line breaks don't hide a passage."""
    return b" ".join(text.translate(LETTERS_ONLY).split())


def grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position of a byte array."""
    if len(text) < GRAM:
        return np.empty(0, np.uint64)
    eights = np.empty(len(text) - 7, np.uint64)
    raw = text.tobytes()
    for shift in range(8):
        part = np.frombuffer(raw, "<u8", offset=shift, count=(len(raw) - shift) // 8)
        eights[shift::8] = part
    return eights[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) ^ eights[GRAM - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], np.add.reduceat(counts[order], begins)


class PassageIndex:
    """The q-grams of a block of passages, with what each passage needs for a match."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in passages]
        self.texts = [np.frombuffer(t, np.uint8) for _, t in passages]
        self.length = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (self.length * EDIT_RATE).astype(np.int64)
        self.needed = self.length - GRAM + 1 - self.edits * GRAM
        found = [grams(t if len(t) >= EDITED_LENGTH else t[:0]) for t in self.texts]
        gram = np.concatenate(found)
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self.gram >> np.uint64(64 - TABLE_BITS)] = True
        self.short: dict[bytes, list[int]] = {}
        sums: dict[int, set[int]] = {}
        for i, (_, t) in enumerate(passages):
            if len(t) < EDITED_LENGTH:
                self.short.setdefault(t, []).append(i)
                sums.setdefault(len(t), set()).add(int((self.texts[i] * powers(BASE, len(t))).sum()))
        self.sums = {length: np.array(sorted(s), np.uint64) for length, s in sums.items()}

    def regions(self, text: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Rows (passage, piece, first diagonal, last diagonal) where bands of diagonals share enough q-grams.

        A phrase that stands often in the text and in many passages gives one
        match for each pair of places.  Matches are counted in slices of bounded
        size; only bands that the next slice can still add to are carried on.
        """
        gram = grams(text)
        place = np.flatnonzero(self.seen[gram >> np.uint64(64 - TABLE_BITS)])
        first = np.searchsorted(self.gram, gram[place])
        times = np.searchsorted(self.gram, gram[place], side="right") - first
        place, first, times = place[times > 0], first[times > 0], times[times > 0]
        until = np.cumsum(times)
        span = np.int64(len(text) + 2 * PIECE)
        keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        total = int(times.sum())
        growing: dict[int, tuple[int, int, int]] = {}  # a passage's last region, which the next slice may extend
        for low in range(0, total, MATCHES):
            match = np.arange(low, min(low + MATCHES, total))
            at = np.searchsorted(until, match, side="right")
            entry = first[at] + match - (until[at] - times[at])
            item = self.item[entry]
            band = (place[at] - self.at[entry]) // (self.edits[item] + 1)
            key = item * span + band + PIECE
            keys, shared = _summed(np.concatenate([keys, key, key - 1]), np.concatenate([shared, np.ones(2 * len(key), np.int64)]))
            item, band = keys // span, keys % span - PIECE
            # The last place in the text that can still add to a band.
            end = (band + 2) * (self.edits[item] + 1) + self.length[item]
            closed = end < place[at[-1]] if low + MATCHES < total else np.ones(len(keys), bool)
            for i, piece, begin, last in self._joined(item, band, closed & (shared >= self.needed[item]), starts):
                before = growing.get(i)
                if before and before[0] == piece and begin - before[2] <= self.length[i]:
                    begin = before[1]
                elif before:
                    yield i, *before
                growing[i] = (piece, begin, last)
            keys, shared = keys[~closed], shared[~closed]
        for i, region in growing.items():
            yield i, *region

    def _joined(self, item: np.ndarray, band: np.ndarray, enough: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Bands of one passage in one piece of the text, less than its length apart, as one region."""
        item, band = item[enough], band[enough]
        if not len(item):
            return
        diagonal = band * (self.edits[item] + 1)
        # A band may begin shortly before its piece; its middle lies in it.
        piece = np.searchsorted(starts, diagonal + self.edits[item] + self.length[item] // 2, side="right") - 1
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(piece) != 0) | (np.diff(diagonal) > self.length[item[1:]])]))
        ends = np.append(begins[1:], len(item)) - 1
        yield from zip(item[begins].tolist(), piece[begins].tolist(), diagonal[begins].tolist(), diagonal[ends].tolist())

    def whole_words(self, text: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (short passage, piece) where the piece, one of those that begin at ``starts``, holds the passage."""
        if not self.short:
            return
        gap = np.concatenate([[True], (text == 32) | (text == 0), [True]])  # gap[i + 1] is for text[i]
        begins = np.flatnonzero(gap[:-2] & ~gap[1:-1])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * powers(BASE, len(text)))])
        back = powers(INVERSE, len(text))
        for length, sums in self.sums.items():
            begin = begins[begins + length <= len(text)]
            begin = begin[gap[begin + length + 1]]
            value = (total[begin + length] - total[begin]) * back[begin]
            rank = np.minimum(np.searchsorted(sums, value), len(sums) - 1)
            begin, rank = begin[sums[rank] == value], rank[sums[rank] == value]
            piece = np.searchsorted(starts, begin, side="right") - 1
            _, once = np.unique(piece * len(sums) + rank, return_index=True)
            for at in once.tolist():
                for item in self.short.get(text[begin[at] : begin[at] + length].tobytes(), ()):
                    yield item, int(piece[at])

    def distance(self, text: np.ndarray, item: int, first: int, last: int) -> int:
        """Fewest edits between the passage and text along the diagonals of a region, one budget wider on each side."""
        passage, edits = self.texts[item], int(self.edits[item])
        start, width = first - edits, last - first + 4 * edits + 2
        window = np.zeros(len(passage) + width, np.uint8)  # 0 stands in no normalised text
        low, high = max(start, 0), min(start + len(window), len(text))
        window[low - start : max(high, low) - start] = text[low : max(high, low)]
        if passage.tobytes() in window.tobytes():
            return 0
        steps = np.arange(width, dtype=np.int32)
        cost = np.zeros(width, np.int32)  # a match may begin on any diagonal
        for row, character in enumerate(passage):
            aligned = cost + (window[row : row + width] != character)
            aligned[:-1] = np.minimum(aligned[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(aligned - steps) + steps
        return int(cost.min())


LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def _search(index: PassageIndex, text: Column) -> Column:
    """An array of (item_id, edits) for each text."""
    overlap = max(len(t) for t in index.texts) * 2

    @F.arrow_udf("array<struct<item_id:long,edits:int>>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[dict[int, int]] = [{} for _ in range(len(batch))]
            waiting: list[tuple[int, bytes]] = []
            size = 0
            for row, value in enumerate(batch):
                words = normalized(value.as_buffer().to_pybytes()) if value.is_valid else b""
                for at in range(0, max(len(words) - overlap, 1), PIECE):
                    end = at + PIECE + overlap
                    # A byte that no text holds marks where a word may be cut; the next piece has it whole.
                    waiting.append((row, b"\1" * (at > 0) + words[at:end] + b"\1" * (end < len(words))))
                    size += len(waiting[-1][1])
                    if size > PIECE:
                        _look_up(index, waiting, found)
                        waiting, size = [], 0
            _look_up(index, waiting, found)
            yield pa.array(
                [[{"item_id": index.ids[i], "edits": e} for i, e in sorted(row.items())] for row in found], LEAKS
            )

    return searched(F.lower(text).cast("binary"))


def _look_up(index: PassageIndex, pieces: list[tuple[int, bytes]], found: list[dict[int, int]]) -> None:
    """Search several pieces at once; a zero byte between them keeps q-grams apart."""
    if not pieces:
        return
    joined = np.frombuffer(b"\0".join(p for _, p in pieces), np.uint8)
    starts = np.cumsum([0] + [len(p) + 1 for _, p in pieces])
    for item, piece, first, last in index.regions(joined, starts):
        row, start = pieces[piece][0], int(starts[piece])
        if found[row].get(item) == 0:
            continue
        edits = index.distance(joined[start : start + len(pieces[piece][1])], item, first - start, last - start)
        if edits <= index.edits[item]:
            found[row][item] = min(edits, found[row].get(item, edits))
    for item, piece in index.whole_words(joined, starts):
        found[pieces[piece][0]][item] = 0


def _blocks(benchmark: DataFrame, key: str, text: str, shortest: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's passages in blocks of bounded size; they come one by one from the cluster."""
    block: list[tuple[int, bytes]] = []
    size = 0
    for item_id, raw in benchmark.select(key, F.lower(text).cast("binary")).where(F.col(text).isNotNull()).toLocalIterator():
        passage = normalized(bytes(raw))
        if len(passage) < shortest:
            continue
        block.append((item_id, passage))
        size += max(len(passage), EDITED_LENGTH)  # a short passage takes no less memory
        if size > BLOCK_LENGTH:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_leaks(texts: DataFrame, block: list[tuple[int, bytes]], number: int) -> DataFrame:
    """Store the leaks of one block, once for each text that has any; the block's index is free afterwards."""
    found = texts.select("digest", F.lit(number).alias("block"), _search(PassageIndex(block), F.col("text")).alias("leaks"))
    return stored(found.where(F.size("leaks") > 0).dropDuplicates(["digest"]), "leaks")


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", passage: str = "text", shortest: int = 1
) -> DataFrame:
    """Add ``leaks``: an array of structs (item_id, edits), one for each passage that the document holds.

    Case, punctuation and spacing are ignored; up to ``EDIT_RATE`` edits per
    character are allowed.  Passages of fewer than ``EDITED_LENGTH`` characters
    must stand there word for word; those of fewer than ``shortest`` bytes, and
    those without any letter or digit, match nothing.  Null and empty texts hold nothing; an empty benchmark gives
    empty arrays.  The benchmark is a stated set of queries: it is sent to the
    tasks in blocks of bounded size, and each block meets all documents.  If it
    fills several blocks, they are searched at once, one after the other, and
    their leaks are stored in the shared folder until the last is done.  A column named ``leaks`` in the input is replaced.
    """
    docs = without(docs, "leaks")
    none = F.array().cast("array<struct<item_id:long,edits:int>>")
    blocks = _blocks(benchmark, item, passage, max(shortest, 1))
    block, following = next(blocks, None), next(blocks, None)
    if following is None:
        return docs.withColumn("leaks", _search(PassageIndex(block), F.col(text)) if block else none)
    digest = F.sha2(F.col(text).cast("binary"), 256)
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    parts = [_block_leaks(texts, b, i) for i, b in enumerate(chain([block, following], blocks))]
    in_order = F.array_sort(F.collect_list(F.struct("block", "leaks")))
    leaks = reduce(DataFrame.union, parts).groupBy("digest").agg(F.flatten(in_order["leaks"]).alias("leaks"))
    rows = docs.select(whole_row(docs).alias("row"), digest.alias("digest"))
    return rows.join(leaks, "digest", "left").select("row.*", F.coalesce("leaks", none).alias("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", shortest: int = EDITED_LENGTH) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``shortest`` bytes or more, columns unchanged."""
    searched = benchmark_leaks(docs.select(whole_row(docs).alias("row"), F.col(text).alias("text")), benchmark, shortest=shortest)
    return searched.where(F.size("leaks") == 0).select("row.*")
