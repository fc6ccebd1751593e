"""Token ids of a corpus, stored as compressed byte or bit planes.

Neighbouring token ids share their high bytes but not their low ones.  Fixed-size
blocks of ids are therefore transposed: all lowest bytes (or bits) together, then
all next ones, and so on.  Each plane is compressed on its own with zstandard.

The files are Parquet, one row per block.  Beside its planes a row is the index
entry of the block: shard, block number, position of its first id in the shard, and
which documents it holds with how many ids each.  Shards follow each other in
ascending document order, so any range of ids can be read from its blocks alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, coded_words, shared_folder, strings, table

BLOCK_SCHEMA = (
    "shard int, block int, first_id long, n_ids int, doc_ids array<long>, doc_rows array<long>, "
    "doc_lengths array<int>, opens boolean, closes boolean, bits boolean, planes array<binary>"
)
PIECE_SCHEMA = "shard int, row long, doc_id long, start long, n_tokens long, crc long, ids binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids: 4 byte planes, or 32 bit planes if `bits`."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.vstack([np.packbits((plane >> bit) & 1) for plane in planes for bit in range(8)])
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The `n` ids whose planes `to_planes` made."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(plane), dtype=np.uint8) for plane in planes]
    if bits:
        spread = [np.unpackbits(row, count=n) for row in rows]
        rows = [sum(spread[8 * i + bit] << bit for bit in range(8)).astype(np.uint8) for i in range(4)]
    return np.ascontiguousarray(np.vstack(rows).T).view("<u4").ravel()


#: Splits at blanks and line feeds; the tokenizer drops all white space, and changes letters itself.
LINE_TABLE = bytes.maketrans(b"\n", b" ")
#: Marks that may follow a word and never share an id with its letters.
ENDINGS = ".,;:!?#$%&*|"


class WordEncoder:
    """Encodes Arrow columns of texts, each distinct word once.

    Only for byte-level BPE tokenizers that lower-case, drop white space and mark word
    ends with `</w>`: their ids for a text are those of its blank-separated words in
    order, and letters never share an id with the full stops or commas after them.
    The ids of words seen are kept for later batches, up to `most` words.
    """

    def __init__(self, path: str, most: int = 600_000):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.letters, self.most = Tokenizer.from_file(path), Tokenizer.from_file(path), most
        # Lower-case Latin words need no normalising, only the split at blanks.
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.slots, self.ids, self.ends = {"": 0}, np.empty(0, np.uint32), np.zeros(2, np.int64)

    def learn(self, units: list[str], plain: bool) -> None:
        """Append the ids of `units`; plain ones are lower-case Latin words, encoded many at a time."""
        if plain:
            found = self.letters.encode_batch_fast([" ".join(units[at : at + 200]) for at in range(0, len(units), 200)], add_special_tokens=False)
        else:
            found = self.whole.encode_batch_fast(units, add_special_tokens=False)
        ids = [np.array(x.ids, dtype=np.uint32) for x in found]
        joined = np.concatenate(ids) if ids else np.empty(0, np.uint32)
        ends = np.flatnonzero(self.ends_word[joined]) + 1 if plain else np.cumsum([len(x) for x in ids], dtype=np.int64)
        self.slots.update(zip(units, range(len(self.slots), len(self.slots) + len(units))))
        self.ends = np.concatenate([self.ends, ends + self.ends[-1]])
        self.ids = np.concatenate([self.ids, joined])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of ids of each; null counts as empty."""
        codes, distinct, counts = coded_words(texts, LINE_TABLE)
        stems = pc.utf8_rtrim(distinct, ENDINGS)
        plain = pc.match_substring_regex(stems, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        stems = pc.if_else(plain, pc.utf8_lower(stems), distinct)
        if len(self.slots) > self.most:
            self.forget()
        words, units, is_plain = map(strings, (distinct, stems, plain))
        tails = [word[len(unit) :] for word, unit in zip(words, units)]
        new = {unit: kind for unit, kind in zip(units, is_plain) if unit not in self.slots}
        self.learn([unit for unit, kind in new.items() if kind], True)
        self.learn([unit for unit, kind in new.items() if not kind] + [x for x in set(tails) if x not in self.slots and x not in new], False)
        slots = np.array([[self.slots[unit] for unit in units], [self.slots[tail] for tail in tails]]).T[codes].ravel()
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        bounds = np.concatenate([[0], after])[2 * np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(path)


def write_token_planes(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 16, bits: bool = False
) -> None:
    """Encode every text of `docs` (doc_id, text) and write the block files to `path`.

    Documents are laid out in ascending doc_id order (null first), each followed by
    `end_id`.  A null text counts as empty and is stored as its end id alone; repeated
    rows and repeated doc_ids are separate documents.  Other columns are ignored.
    An empty table gives no blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, shard, row, block, opens = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0, True
        held, pieces = np.empty(0, np.uint32), deque()  # ids not yet in a block; their documents as [doc_id, row, ids left]

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal block, opens
            taken, left = [], len(ids)
            while left:
                doc_id, at, n = pieces[0]
                taken.append((doc_id, at, min(n, left)))
                left -= taken[-1][2]
                pieces[0][2] -= taken[-1][2]
                if closes := not pieces[0][2]:
                    pieces.popleft()
            out = [shard, block, block * block_ids, len(ids), *map(list, zip(*taken)), opens, closes, bits, to_planes(ids, bits)]
            block, opens = block + 1, closes
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(out, arrow.types)], schema=arrow)

        for batch in bounded_slices(batches, 4 << 20):
            ids, sizes = encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            for doc_id, n in zip(batch.column(0).to_pylist(), sizes.tolist()):
                pieces.append([doc_id, row, n + 1])
                row += 1
            held = np.concatenate([held, ids])
            whole = len(held) - len(held) % block_ids
            for at in range(0, whole, block_ids):
                yield cut(held[at : at + block_ids])
            held = held[whole:]
        if len(held):
            yield cut(held)

    arrow = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_rows", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())),
        ("opens", pa.bool_()), ("closes", pa.bool_()), ("bits", pa.bool_()), ("planes", pa.list_(pa.binary())),
    ])
    laid_out = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    laid_out.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            for x in batch.to_pylist():
                ids = from_planes(x["planes"], x["n_ids"], x["bits"]).tobytes()
                out, at, last = [], 0, len(x["doc_ids"]) - 1
                for i, (doc_id, row, n) in enumerate(zip(x["doc_ids"], x["doc_rows"], x["doc_lengths"])):
                    own = ids[4 * at : 4 * (at + n)]
                    whole = (i > 0 or x["opens"]) and (i < last or x["closes"])
                    out.append((x["shard"], row, doc_id, x["first_id"] + at, n, zlib.crc32(own) if whole else None, None if whole else own))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["shard", "row", "doc_id", "start", "n_tokens", "crc", "ids"]
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    parts = F.transform(F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("start", "ids")))), lambda x: x["ids"])
    joined = F.aggregate(parts, F.lit(b""), lambda a, x: F.concat(a, x))
    return (
        blocks.mapInArrow(pieces, PIECE_SCHEMA)
        .groupBy("shard", "row")
        .agg(F.min("doc_id").alias("doc_id"), F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens"), F.coalesce(F.max("crc"), F.crc32(joined)).alias("ids_crc32"))
        .join(shards, "shard")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_planes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents and describe each as read back from the files."""
    path = shared_folder(spark, "token-planes")
    write_token_planes(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_planes(spark, path)
