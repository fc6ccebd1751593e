"""A class-based bigram language model, learned from and applied to a corpus.

The most frequent words are put into classes by exchange clustering: each word in turn
moves to the class that raises the likelihood of the class bigrams most, until few move.
All other words that occur more than once follow: Spark sums the classes before and after
each word, and the word moves to the class that makes these likeliest.  Words seen once
stand for unseen words, and share classes with them by their shape (ending and script).  A
word's probability is that of its class after the previous word's class, times its share of
the class.

The texts are turned into numbers once, in slices, and words are known by 64-bit hashes.
Classes and counts are sent to the tasks for a fixed number of frequent words; all others
stay in a table, and each slice gets those of its own words from a join.  A part of the
slices is joined at a time, as the join shuffles them whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import LARGE_ROWS, arrow_batches, bounded_slices, coded_words, keeps_only_result, stored, table

#: The word that stands for the end of a text; no real word is empty.
END = ""
#: Shapes of words without a learned class: plain, full stop or comma at the end; each in ASCII or not.
SHAPES = 6
#: Words that occur less often than this share classes with unseen words.
LEAST = 2
#: Taken off the count of every word in a class of a shape and given to the unseen words of that class.
DISCOUNT = 0.5
#: Slices get the classes of their words in so many shares; the shuffle files of one are gone before the next begins.
SHARES = 4


def shape(words: pa.Array) -> np.ndarray:
    """The shape of each word."""
    ending = pc.if_else(pc.ends_with(words, "."), 1, pc.if_else(pc.ends_with(words, ","), 2, 0)).to_numpy(zero_copy_only=False)
    wide = pc.not_equal(pc.binary_length(words), pc.utf8_length(words)).to_numpy(zero_copy_only=False)
    return ending + 3 * wide.astype(np.int64)


def hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False).view(np.int64)


#: The hash of the end word.
END_HASH = int(hashes(pa.array([END]))[0])


def places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each of `words` stands in the sorted hashes `known`; -1 if it doesn't."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, -1)


def with_ends(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """`coded_words` with the end word after each text."""
    codes, words, sizes = coded_words(texts)
    codes = np.insert(codes, np.cumsum(sizes), len(words))
    return codes, pa.concat_arrays([words, pa.array([END], words.type)]), sizes + 1


def to_bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on: most high bytes are 0 and compress well."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(planes: bytes) -> np.ndarray:
    """The numbers that `to_bytes` wrote."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def numbered(docs: DataFrame, training: Column) -> DataFrame:
    """The texts of `docs` (doc_id, text) as numbers, in slices with an id each.

    A slice has the hashes and shapes of its distinct words, and for each word in turn, ends
    included, its index into these.  Texts to learn from come first: `trained` words in all.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 36
        for batch in bounded_slices(batches, 4 << 20):
            learned = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.take(pa.array(np.argsort(~learned, kind="stable")))
            codes, words, sizes = with_ends(batch.column(1))
            ids = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column(0))
            parts = hashes(words).tobytes(), shape(words).astype(np.int8).tobytes(), to_bytes(codes), to_bytes(sizes)
            numbers = key, int(sizes[: learned.sum()].sum()), len(words)
            key += 1
            yield pa.RecordBatch.from_arrays([*(pa.array([x]) for x in (*numbers, *parts)), ids], names=["slice", "trained", "distinct", "words", "shapes", "codes", "sizes", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)))
    return rows.mapInArrow(number, "slice long, trained long, distinct long, words binary, shapes binary, codes binary, sizes binary, ids array<long>")


def learned_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes, shapes and the codes to learn from of each row of `numbered`."""
    for batch in batches:
        for trained, words, shapes, codes in zip(*(batch[x] for x in ("trained", "words", "shapes", "codes"))):
            yield np.frombuffer(words.as_buffer(), np.int64), np.frombuffer(shapes.as_buffer(), np.int8), from_bytes(codes.as_buffer())[: trained.as_py()]


def word_counts(slices: DataFrame) -> DataFrame:
    """How often each word occurs in `slices`, and its shape."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, shapes, codes in learned_words(batches):
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(x[n > 0]) for x in (words, shapes, n)], names=["word", "shape", "n"])

    return slices.mapInArrow(count, "word long, shape byte, n long").groupBy("word").agg(F.first("shape").alias("shape"), F.sum("n").alias("n"))


def bigrams(rows: DataFrame, sequences: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], units: int) -> np.ndarray:
    """How often each unit follows each other one in the `sequences` of `rows`; each sequence ends with an end, and begins after one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units * units, np.int64)
        for unit in sequences(batches):
            total += np.bincount(np.concatenate([unit[-1:], unit[:-1]]).astype(np.int64) * units + unit, minlength=units * units)
        for row, counts in enumerate(total.reshape(units, units)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([counts.tobytes()])], names=["row", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(units, np.int64)
        for part in parts:
            for counts in part.column(1):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["row", "counts"])

    out, kind = np.zeros((units, units)), "row int, counts binary"
    added = rows.mapInArrow(count, kind).groupBy("row").applyInArrow(add, kind).toArrow()
    for row, counts in zip(*added.columns):
        out[row.as_py()] = np.frombuffer(counts.as_buffer(), np.int64)
    return out


def unit_bigrams(slices: DataFrame, known: np.ndarray, unit_of: np.ndarray, units: int) -> np.ndarray:
    """`bigrams` of the units of words; words outside `known` have the unit of their shape, the last ones."""
    shared = slices.sparkSession.sparkContext.broadcast((known, unit_of))
    return bigrams(slices, lambda batches: (units_of(*shared.value, words, shapes, units)[codes] for words, shapes, codes in learned_words(batches)), units)


def units_of(known: np.ndarray, unit_of: np.ndarray, words: np.ndarray, shapes: np.ndarray, units: int) -> np.ndarray:
    """The unit of each word: that in `unit_of` if it is known, else that of its shape."""
    at = places(known, words)
    rest = units - SHAPES + shapes.astype(np.int64)
    return np.where(at >= 0, unit_of[at], rest) if len(known) else rest


def exchange(bigrams: np.ndarray, free: int, classes: int, sweeps: int = 8) -> np.ndarray:
    """A class for each unit of `bigrams`: the first `free` move among `classes`, the others keep one each."""
    part = lambda x: x * np.log(np.maximum(x, 1))
    of = np.concatenate([np.arange(free) % classes, classes + np.arange(len(bigrams) - free)])
    size = classes + len(bigrams) - free
    member = np.eye(size)[of]
    pairs = member.T @ bigrams @ member
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for word in range(free):
            old, own = of[word], bigrams[word, word]
            after = np.bincount(of, bigrams[word], size)
            before = np.bincount(of, bigrams[:, word], size)
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            value = part(pairs)
            rows = (part(pairs[:classes] + after) - value[:classes]).sum(axis=1)
            columns = (part(pairs[:, :classes] + before[:, None]) - value[:, :classes]).sum(axis=0)
            at = pairs[each, each]
            corner = part(at + after[:classes] + before[:classes] + own) + part(at) - part(at + after[:classes]) - part(at + before[:classes])
            left, right = pairs[:classes].sum(axis=1), pairs[:, :classes].sum(axis=0)
            alone = part(left + after.sum() + own) - part(left) + part(right + before.sum() + own) - part(right)
            new = int(np.argmax(rows + columns + corner - alone))
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
            of[word], moved = new, moved + (new != old)
        if moved <= free // 200:
            break
    return of


def likeliest(slices: DataFrame, known: np.ndarray, kinds: np.ndarray, fixed: np.ndarray, pairs: np.ndarray, rest: bool, buckets: int) -> DataFrame:
    """The likeliest class (`kind`) and the count `n` of words, by the classes `kinds` of the `known` words beside them.

    With `rest` these are all words that aren't known, else the known ones that aren't `fixed`.
    Words that occur less than `LEAST` times get the class of their shape.  `pairs` counts the
    bigrams of the present classes.
    """
    size = len(pairs)
    classes = size - SHAPES - 1
    shared = slices.sparkSession.sparkContext.broadcast((known, kinds, fixed))
    # What one more word before or after a class adds to the likelihood, and what its growth takes away.
    gain = np.log(pairs + 0.1)
    gains = np.concatenate([gain[:, :classes], gain[:classes].T]).astype(np.float32)
    growth = (np.log(pairs.sum(axis=0) + 1) + np.log(pairs.sum(axis=1) + 1))[:classes].astype(np.float32)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kinds, fixed = shared.value
        for words, shapes, codes in learned_words(batches):
            there = places(known, words) >= 0
            free = np.flatnonzero((np.bincount(codes, minlength=len(words)) > 0) & (~there if rest else there & (places(fixed, words) < 0)))
            bucket = (words[free].view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            free, bucket = free[order], bucket[order]
            # 32 bits are enough for the cells of all but huge slices, and keep the worker small.
            number = np.full(len(words), -1, np.int32 if len(words) * 2 * size < 2**31 else np.int64)
            number[free] = np.arange(len(free))
            kind = units_of(known, kinds, words, shapes, size).astype(np.int32)[codes]
            before = np.concatenate([kind[-1:], kind[:-1]])
            at = np.flatnonzero(number[codes] >= 0)  # an end follows each of these
            row = number[codes[at]] * 2 * size
            used, cells = np.unique(np.concatenate([row + before[at], row + size + kind[at + 1]]), return_counts=True)
            each = np.bincount(used // (2 * size), minlength=len(free)).astype(np.int16)
            new = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[: len(free)])
            ends, rows = np.concatenate([[0], np.cumsum(each, dtype=np.int64)]), []
            for low, high in zip(new, np.append(new[1:], len(free))):
                some, cut = free[low:high], slice(ends[low], ends[high])
                rows.append((int(bucket[low]), words[some].tobytes(), shapes[some].tobytes(), each[low:high].tobytes(), to_bytes(used[cut] % (2 * size)), to_bytes(cells[cut])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", "words", "shapes", "each", "beside", "n"])

    def choose(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shapes, each, beside, n = zip(*(row for part in parts for row in zip(*(x.to_pylist() for x in part.columns[1:]))))
        words, shapes, each = (np.frombuffer(b"".join(x), kind) for x, kind in ((words, np.int64), (shapes, np.int8), (each, np.int16)))
        beside, n = (np.concatenate([from_bytes(x) for x in some]) for some in (beside, n))
        words, first, row = np.unique(words, return_index=True, return_inverse=True)
        sums = np.bincount(np.repeat(row, each) * 2 * size + beside, n, len(words) * 2 * size).reshape(-1, 2 * size)
        total = sums[:, :size].sum(axis=1)
        kind = (sums.astype(np.float32) @ gains - total[:, None].astype(np.float32) * growth).argmax(axis=1)
        kind = np.where(total < LEAST, classes + 1 + shapes[first], kind)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(kind.astype(np.int16)), pa.array(total.astype(np.int64))], names=["word", "kind", "n"])

    gathered = slices.mapInArrow(gather, "bucket long, words binary, shapes binary, each binary, beside binary, n binary")
    return gathered.groupBy("bucket").applyInArrow(choose, "word long, kind short, n long")


def classify_texts(docs: DataFrame, training: Column, classes: int, exchanged: int, broadcast: int, rounds: int) -> tuple[DataFrame, np.ndarray, int]:
    """The texts in slices with the class of every word, log10 probabilities of classes after classes, and the number of training tokens.

    For the parameters see `score_texts`.  `own` sums each text's probabilities of words within their classes.
    """
    spark = docs.sparkSession
    slices = stored(numbered(docs, training), "numbered-words", **LARGE_ROWS)
    learning = slices.where("trained > 0").select("trained", "words", "shapes", "codes")
    is_end = F.col("word") == END_HASH
    common = word_counts(learning).where((F.col("n") >= LEAST) | is_end).orderBy(is_end.desc(), F.desc("n"), "word").limit(broadcast + 1).toArrow()
    if not common.num_rows:  # nothing to learn from
        common = pa.table({"word": [END_HASH], "shape": [0], "n": [0]})
    known, shapes, n = (common[x].to_numpy() for x in ("word", "shape", "n"))
    order = np.argsort(known)
    # The end word comes last among the seeds, and has a class of its own, the last learned one.
    seeds = np.argsort(order)[np.append(np.arange(1, len(known))[:exchanged], 0)]
    known, shapes, n = known[order], shapes[order], n[order]
    # Units of the exchange: the seeds, then shapes; sorted by hash for lookups.
    by_hash = np.argsort(known[seeds])
    fixed = known[seeds][by_hash]
    of = exchange(unit_bigrams(learning, fixed, by_hash, len(seeds) + SHAPES), len(seeds) - 1, classes)
    size = classes + 1 + SHAPES
    kinds = (classes + 1 + shapes).astype(np.int16)
    kinds[seeds] = of[: len(seeds)]
    # A bucket's counts are held at once, in about 1 kB a word; a word counts once for each slice here.
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, (slices.agg(F.sum("distinct")).first()[0] or 0) // 30_000)
    pairs = unit_bigrams(learning, known, kinds, size)
    for _ in range(rounds if len(known) > len(seeds) else 0):
        moved = likeliest(learning, known, kinds, fixed, pairs, False, max(least, len(known) // 10_000)).toArrow()
        kinds = kinds.copy()
        kinds[places(known, moved["word"].to_numpy())] = moved["kind"].to_numpy()
        pairs = unit_bigrams(learning, known, kinds, size)
    others = stored(likeliest(learning, known, kinds, fixed, pairs, True, buckets), "word-classes")

    # Tokens and distinct words of each class; those of a shape are shared with unseen words.
    held, distinct = np.bincount(kinds, n, size), np.zeros(size)
    for x in others.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        held[x.kind] += x.n
        distinct[x.kind] = x.distinct
    n_all, n_distinct = int(held.sum()), int(distinct.sum() + np.count_nonzero(n))
    shared = np.arange(size) > classes
    unseen = DISCOUNT * np.maximum(np.where(shared, distinct, 0), 1)
    # Classes without any tokens leave everything to unseen words.
    held = np.maximum(held, 1)
    model = spark.sparkContext.broadcast((known, kinds, n))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, words in zip(*batch.columns):
                words = np.frombuffer(words.as_buffer(), np.int64)
                place = np.flatnonzero(places(model.value[0], words) < 0)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(place), key.as_py()), place.astype(np.int32), words[place])], names=["slice", "place", "word"])

    def classify(numbers: pa.Table, answers: pa.Table) -> pa.Table:
        known, kinds, n = model.value
        row = numbers.to_batches()[0]
        words, shapes = np.frombuffer(row["words"][0].as_buffer(), np.int64), np.frombuffer(row["shapes"][0].as_buffer(), np.int8)
        codes, sizes = from_bytes(row["codes"][0].as_buffer()), from_bytes(row["sizes"][0].as_buffer())
        at, kind = places(known, words), units_of(known, kinds, words, shapes, size).astype(np.int8)
        seen = np.where(at >= 0, n[at], 0)
        place = answers["place"].to_numpy()
        kind[place], seen[place] = answers["kind"].to_numpy(), answers["n"].to_numpy()
        base = np.log10((seen + 1) / (n_all + n_distinct + 1))
        own = np.log10(np.where(seen > 0, seen - DISCOUNT * shared[kind], unseen[kind]) / held[kind])
        first = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x[codes], first).tobytes() for x in ((seen > 0).astype(np.int64), base, own)]
        return pa.table([row["trained"], row["ids"], row["sizes"], pa.array([kind[codes].tobytes()]), *(pa.array([x]) for x in sums)], names=["trained", "ids", "sizes", "kinds", "known", "base", "own"])

    def classified_share(some: DataFrame) -> DataFrame:
        answers = some.select("slice", "words").mapInArrow(ask, "slice long, place int, word long").join(others, "word").select("slice", "place", "kind", "n")
        classified = some.drop("distinct").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
            classify, "trained long, ids array<long>, sizes binary, kinds binary, known binary, base binary, own binary"
        )
        return stored(classified, "classified-words", **LARGE_ROWS)

    # Slices are stored in the order of their ids, so a share is a range of ids and skips the files of the others.
    cuts, last = slices.agg(F.percentile_approx("slice", [x / SHARES for x in range(1, SHARES)]), F.max("slice")).first()
    ends = sorted({*cuts, last}) if cuts else [0]
    shares = [slices.where((F.col("slice") > low) & (F.col("slice") <= high)) for low, high in zip([-1, *ends], ends)]
    classified = reduce(DataFrame.union, map(classified_share, shares))

    def learned_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for trained, kinds in zip(*batch.columns):
                yield np.frombuffer(kinds.as_buffer(), np.int8)[: trained.as_py()]

    pairs = bigrams(classified.where("trained > 0").select("trained", "kinds"), learned_kinds, size)
    step = np.log10((pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True))
    return classified, step, n_all


@keeps_only_result
def score_texts(docs: DataFrame, training: Column, classes: int = 40, exchanged: int = 1000, broadcast: int = 100_000, rounds: int = 2) -> DataFrame:
    """Log10 probability of every text of `docs` (doc_id, text), learned from the rows where `training` holds.

    Words end at white space and are lower-cased (A-Z); each text ends with an end token.
    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (add-one word frequencies) and score (this model); one row per row of `docs`.  A null
    text counts as empty: its end token alone.  `exchanged` frequent words are clustered
    first; the `broadcast` most frequent words join their classes in `rounds`, and then all
    others that occur twice or more.
    """
    with arrow_batches(docs.sparkSession, 4 << 20):
        classified, step, n_all = classify_texts(docs, training, classes, exchanged, broadcast, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, kinds, *sums in zip(*(batch[x] for x in ("ids", "sizes", "kinds", "known", "base", "own"))):
                sizes, kind = from_bytes(sizes.as_buffer()), np.frombuffer(kinds.as_buffer(), np.int8)
                seen, base, own = (np.frombuffer(x.as_buffer(), kind_of) for x, kind_of in zip(sums, (np.int64, float, float)))
                steps = np.add.reduceat(step[np.concatenate([kind[-1:], kind[:-1]]), kind], np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([ids.values, *(pa.array(x) for x in (sizes.astype(np.int64), seen, base, own + steps))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = classified.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")


def class_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents, learned from six sevenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
