"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's evidence is its own features and those of
the lines before and after it; a transition weight ties neighbouring labels together.
Forward-backward gives each line's probability of being bad, and their mean, weighted by
line length, is the document's quality after calibration against known labels.

Labels exist for documents, not lines.  Lines of good documents are good; which lines of
a bad document are bad is estimated from the current model and refitted a few times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, coded_words, table, utf8

#: Byte classes whose share of a line is a feature.
CLASSES = (b"#*$%&<>=@~^", b"|", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of all texts, the number of lines of each text, and line lengths in bytes.

    A text has one line more than line feeds; a null or empty text has one empty line.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, counts = split.flatten(), pc.list_value_length(split).to_numpy()
    body, ends = utf8(lines)
    body, size = np.frombuffer(body, np.uint8), np.diff(ends)
    kind = np.zeros(256, np.uint8)
    for i, members in enumerate(CLASSES, 1):
        kind[list(members)] = i
    kinds = kind[body]
    per_line = lambda holds, ends: np.diff(np.concatenate([[0], np.cumsum(holds)])[ends])
    shares = [per_line(kinds == i, ends) / np.maximum(size, 1) for i in range(1, len(CLASSES) + 1)]
    codes, _, words = coded_words(lines)
    bounds = np.concatenate([[0], np.cumsum(words)])
    again = np.concatenate([[False], codes[1:] == codes[:-1]]) if len(codes) else np.zeros(0, bool)
    again[bounds[:-1][words > 0]] = False
    repeats = per_line(again, bounds) / np.maximum(words, 1)
    own = np.column_stack([*(np.minimum(1, 4 * x) for x in shares), repeats, np.log1p(words) / 5, words == 0])
    first = np.concatenate([[0], np.cumsum(counts)])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([np.ones(len(own)), own, before, after]).astype(np.float32), counts, size


def chain(score: np.ndarray, counts: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    `score` is each line's log-odds of bad from its evidence, `ties` the 2 x 2 transition
    weights.  Returns each line's probability of bad, and the expected number of each
    transition.
    """
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, longest = first[order], counts[order]
    node = np.exp(np.column_stack([-score / 2, score / 2]).clip(-30, 30))
    move = np.exp(ties)
    ahead, behind, pairs = node.copy(), np.ones_like(node), np.zeros((2, 2))
    active = [int(np.searchsorted(-longest, -t, side="left")) for t in range(int(longest[0]) if len(longest) else 0)]
    for t, n in enumerate(active):
        at = first[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = first[: active[t + 1]] + t
        next_ = node[at + 1] * behind[at + 1]
        behind[at] = next_ @ move.T
        joint = ahead[at][:, :, None] * move * next_[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at] /= behind[at].sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), pairs


def fit(x: np.ndarray, counts: np.ndarray, size: np.ndarray, bad: np.ndarray, rounds: int = 4, steps: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line weights, transition weights and calibration from documents known as good or `bad`."""
    doc = np.repeat(np.arange(len(counts)), counts)
    inside = np.concatenate([doc[1:] == doc[:-1], [False]])
    target = bad[doc].astype(float)
    weights, ties = np.zeros(x.shape[1]), np.zeros((2, 2))
    for _ in range(rounds):
        hard = target.astype(int)
        wanted = np.zeros((2, 2))
        np.add.at(wanted, (hard[:-1][inside[:-1]], hard[1:][inside[:-1]]), 1)
        speed = [np.zeros_like(weights), np.zeros_like(ties), np.zeros_like(weights), np.zeros_like(ties)]
        for step in range(1, steps + 1):  # Adam on the penalised log-likelihood
            p, pairs = chain(x @ weights, counts, ties)
            grads = x.T @ (target - p) / len(x) - 1e-4 * weights, (wanted - pairs) / len(x) - 1e-4 * ties
            for i, (value, grad) in enumerate(zip((weights, ties), grads)):
                speed[i] = 0.9 * speed[i] + 0.1 * grad
                speed[i + 2] = 0.99 * speed[i + 2] + 0.01 * grad * grad
                value += 0.3 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(speed[i + 2] / (1 - 0.99**step)) + 1e-8)
        p, _ = chain(x @ weights, counts, ties)
        # In a bad document the likeliest bad line stays bad, whatever the model says.
        most = np.zeros(len(counts))
        np.maximum.at(most, doc, p)
        target = (bad[doc] & ((p >= 0.5) | (p >= most[doc]))).astype(float)
    quality, scale = document_quality(p, counts, size), np.zeros(2)
    inputs = np.column_stack([np.ones(len(quality)), quality])
    for _ in range(30):  # Newton steps of a one-variable logistic regression
        q = 1 / (1 + np.exp(-(inputs @ scale).clip(-30, 30)))
        curve = (inputs * (q * (1 - q))[:, None]).T @ inputs + np.diag([1e-3, 1e-1])
        scale += np.linalg.solve(curve, inputs.T @ (~bad - q) - np.array([1e-3, 1e-1]) * scale)
    return weights, ties, scale


def document_quality(p: np.ndarray, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mean probability of good over the lines of each document, weighted by length."""
    first, weight = np.cumsum(counts) - counts, size + 1.0
    return np.add.reduceat((1 - p) * weight, first) / np.add.reduceat(weight, first)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """Quality of every text of `docs` (doc_id, text) as `labels` (doc_id, quality) marks it.

    Returns doc_id and score, from 0 to 1 and higher for better texts; one row per row of
    `docs`.  Null and empty texts count as one empty line.  The model is fitted on at most
    `sample` labelled documents chosen by a hash of doc_id; without both good and bad ones
    every score is 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            x, counts, size = line_features(batch.column(0))
            columns = [pa.array([a.tobytes()]) for a in (x, counts.astype(np.int64), size.astype(np.int64), batch.column(1).to_numpy(zero_copy_only=False).astype(bool))]
            yield pa.RecordBatch.from_arrays(columns, names=["x", "counts", "size", "bad"])

    rows = docs.select("doc_id", "text").join(known, "doc_id").select("text", "bad").limit(2 * sample).mapInArrow(describe, "x binary, counts binary, size binary, bad binary").collect()
    kinds = (np.float32, np.int64, np.int64, bool)
    x, counts, size, bad = (np.concatenate([np.empty(0, kind), *(np.frombuffer(row[i], kind) for row in rows)]).astype(kind) for i, kind in enumerate(kinds))
    usable = bad.any() and not bad.all()
    model = fit(x.reshape(len(size), -1), counts, size, bad) if usable else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            result = np.full(batch.num_rows, 0.5)
            if model:
                weights, ties, scale = model
                x, counts, size = line_features(batch.column(1))
                quality = document_quality(chain(x @ weights, counts, ties)[0], counts, size)
                result = 1 / (1 + np.exp(-(scale[0] + scale[1] * quality).clip(-30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
