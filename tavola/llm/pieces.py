"""Subword encoding with a unigram model, and decoding.

A SentencePiece vocabulary gives pieces with log scores.  The best split of a text is the
one with the highest sum of scores, found by the Viterbi algorithm; matching pieces come
from a double-array trie over their UTF-8 bytes.  Blanks are written as a marker that only
begins pieces, so each word with the blanks before it is split on its own, and many
different words at once.  Characters without a piece fall back to byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, table

MARK = "▁"
#: A word with the blanks before it, or the blanks at the end.
UNIT = re.compile(" *[^ ]+| +")


@dataclass
class DoubleArray:
    """A trie in two arrays: state s goes by byte b to base[s] + b + 1 if check there is s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @staticmethod
    def build(keys: list[tuple[bytes, int]]) -> DoubleArray:
        """The trie of sorted (key, value) pairs."""
        base, check, value = (np.full(1 << 22, fill, np.int32) for fill in (0, -1, -1))
        check[0], free, end, waiting = 0, 1, 1, [(0, 0, len(keys), 0)]
        taken = bytearray(len(check))
        taken[0] = 1
        while waiting:
            state, low, high, depth = waiting.pop()
            if low < high and len(keys[low][0]) == depth:
                value[state], low = keys[low][1], low + 1
            if low == high:
                continue
            first = [i for i in range(low, high) if i == low or keys[i][0][depth] != keys[i - 1][0][depth]]
            steps = [keys[i][0][depth] + 1 for i in first]
            while taken[free]:
                free += 1
            # The first gap that fits, looked for near the first free cell and else behind all cells in use.
            near = range(max(1, free - steps[0]), max(1, free - steps[0]) + 40)
            start = next((x for x in near if not any(taken[x + step] for step in steps)), end)
            base[state] = start
            for step, at, last in zip(steps, first, first[1:] + [high]):
                check[start + step], taken[start + step] = state, 1
                waiting.append((start + step, at, last, depth + 1))
            end = max(end, start + steps[-1] + 1)
        base, check, value = (x[: end + 257].copy() for x in (base, check, value))
        return DoubleArray(base, check, value)


class PieceCodec:
    """Encodes and decodes texts with the pieces of a SentencePiece model file; `most` bounds the words kept."""

    def __init__(self, path: str, most: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        pieces = {i: model.id_to_piece(i).encode() for i in ids if i not in special and not model.is_byte(i)}
        self.trie = DoubleArray.build(sorted((piece, i) for i, piece in pieces.items()))
        self.score = np.array([model.get_score(i) for i in ids])
        self.unknown, self.unknown_score = model.unk_id(), min(self.score[i] for i in pieces) - 10
        self.text = [b""] * len(ids)
        for i, piece in pieces.items():
            self.text[i] = piece.replace(MARK.encode(), b" ")
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.most, self.known = most, {}

    def split(self, units: list[bytes]) -> list[np.ndarray]:
        """Piece ids of each unit, by one Viterbi pass over all of them."""
        body = np.frombuffer(b"".join(units) + b"\0", np.uint8).astype(np.int64)
        size = np.array([len(unit) for unit in units])
        start = np.cumsum(size) - size
        place = np.arange(len(body) - 1) - np.repeat(start, size)
        left = np.repeat(size, size) - place
        at = np.flatnonzero((body[:-1] & 0xC0) != 0x80)  # where characters begin
        width = np.diff(np.append(at, len(body) - 1))
        state, source, edges, single = np.zeros(len(at), np.int64), np.arange(len(at)), [], np.zeros(len(at), bool)
        depth = 0
        while len(source):
            here = at[source] + depth
            inside = left[at[source]] > depth
            next_ = self.trie.base[state] + body[np.minimum(here, len(body) - 1)] + 1
            on = inside & (self.trie.check[next_] == state) & (self.trie.base[state] > 0)
            state, source, depth = next_[on], source[on], depth + 1
            ends = self.trie.value[state] >= 0
            edges.append((at[source[ends]], np.full(ends.sum(), depth), self.trie.value[state[ends]]))
            single[source[ends & (width[source] == depth)]] = True
        edges.append((at[~single], width[~single], np.full((~single).sum(), self.unknown)))
        begin, length, piece = map(np.concatenate, zip(*edges))
        order = np.lexsort((length, place[begin]))
        begin, length, piece = begin[order], length[order], piece[order]
        gain = np.where(piece == self.unknown, self.unknown_score, self.score[piece])
        # Node 0 of each unit scores 0; every unit has one node more than bytes.
        node = begin + np.repeat(np.arange(len(units)), size)[begin]
        best, back, by = (np.full(len(body) - 1 + len(units), fill) for fill in (-np.inf, -1, -1))
        back, by = back.astype(np.int64), by.astype(np.int64)
        first = start + np.arange(len(units))
        best[first] = 0
        bounds = np.searchsorted(place[begin], np.arange(size.max(initial=0) + 1))
        for low, high in zip(bounds, bounds[1:]):  # edges from one place of a unit end at different nodes
            to, total = node[low:high] + length[low:high], best[node[low:high]] + gain[low:high]
            better = total > best[to]
            best[to[better]], back[to[better]], by[to[better]] = total[better], node[low:high][better], piece[low:high][better]
        # Walk back from all ends at once.
        now, unit, found = first + size, np.arange(len(units)), []
        while len(unit):
            found.append((unit, now, by[now], back[now]))
            now = back[now]
            going = now > first[unit]
            now, unit = now[going], unit[going]
        unit, now, ids, before = map(np.concatenate, zip(*found))
        order = np.lexsort((now, unit))
        unit, now, ids, before = unit[order], now[order], ids[order], before[order]
        if self.bytes and (ids == self.unknown).any():
            times = np.where(ids == self.unknown, now - before, 1)
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            raw = body[np.minimum(np.repeat(before - unit, times) + offset, len(body) - 1)]
            to_byte = np.array([self.bytes.get(b, self.unknown) for b in range(256)])
            ids, unit = np.where(np.repeat(ids == self.unknown, times), to_byte[raw], np.repeat(ids, times)), np.repeat(unit, times)
        return np.split(ids.astype(np.int32), np.cumsum(np.bincount(unit, minlength=len(units)))[:-1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a null or empty text has none."""
        split = [UNIT.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > self.most:
            self.known = {}
        new = sorted(set().union(*split) - self.known.keys(), key=len)
        while new:
            # Units of like length together, so that one long unit doesn't hold up many short ones.
            some = new[: max(1, 400_000 // len(new[min(len(new), 20_000) - 1]))][:20_000]
            new = new[len(some) :]
            self.known.update(zip(some, (ids.tobytes() for ids in self.split([unit.replace(" ", MARK).encode() for unit in some]))))
        return [np.frombuffer(b"".join([self.known[unit] for unit in units]), np.int32) for units in split]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the blank that encoding puts first."""
        return b"".join([self.text[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of this worker process, kept between tasks."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every text of `docs` (doc_id, text): doc_id, ids, n_ids and restored.

    restored tells whether decoding the ids gives the text back; texts that hold the blank
    marker itself do not come back.  Null and empty texts have no ids and count as
    restored.  One row per row of `docs`; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in bounded_slices(batches, 4 << 20):
            texts = batch.column(1).to_pylist()
            found = own.encode(texts)
            restored = [own.decode(ids.tolist()) == (text or "") for ids, text in zip(found, texts)]
            sizes = np.array([len(ids) for ids in found])
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(sizes, pa.int32()), pa.array(restored)], names=["doc_id", "ids", "n_ids", "restored"])
        own.known = {}  # the process outlives its task, and may wait beside others that need the memory

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids int, restored boolean")


def piece_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_pieces(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
