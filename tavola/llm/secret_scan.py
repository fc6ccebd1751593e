"""Secrets in texts: known shapes, and strings that look random.

Known shapes are assignments to password-like names, access key ids and long
hexadecimal strings.  Everything else is judged by a battery of randomness tests: the
encoding of a long unbroken string is inferred from its characters, and three tests ask
whether its characters could be drawn evenly from that alphabet: chi-squared uniformity,
the number of runs above and below the middle, and serial correlation.

Their combined p-values go through a false-discovery procedure over the whole corpus,
separately for each length class because long strings are far easier to tell apart.  The
strings it rejects are ordinary text, at most `rate` of them wrongly; the others are
reported as random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.common import bounded_slices, stored, table

KINDS = ("assign", "access", "hex", "random")
#: A name, a sign and a value; the value counts from 6 characters.
ASSIGN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: An unbroken string; it may be the value of NAME=value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"
#: The same shapes without look-around, to pass over texts that hold none of them.
ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[A-Za-z0-9+/_-]{20}""")
#: Alphabets in value order, each with the sizes of the five cells of its uniformity test.
ALPHABETS = {
    "hex": ("0123456789abcdef", (4, 3, 3, 3, 3)),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (7, 6, 6, 7, 6)),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (13, 13, 13, 13, 12)),
}
#: p-values are counted by 1/8 of a power of ten, down to 1e-50.
BINS_PER_POWER, MOST_BINS = 8, 400


def randomness(text: str) -> float:
    """Combined p-value of the test battery: small for strings that are not random."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    plain = text.lower() if not re.search("[a-z]", text) or not re.search("[A-Z]", text) else text
    if set(plain) <= set(ALPHABETS["hex"][0]):
        name, text = "hex", plain
    else:
        name = "base32" if set(text) <= set(ALPHABETS["base32"][0]) else "base64"
    letters, cells = ALPHABETS[name]
    x, n, size = np.array([letters.index(c) for c in text], dtype=float), len(text), len(letters)
    expected = np.array(cells) * n / size
    seen = np.histogram(x, np.concatenate([[0], np.cumsum(cells)]) - 0.5)[0]
    uniform = float(((seen - expected) ** 2 / expected).sum()) / 2
    p = [math.exp(-uniform) * (1 + uniform)]  # chi-squared with 4 degrees of freedom
    high = x >= size / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    p.append(math.erfc(abs(runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4) / math.sqrt(2)))
    off = (x - (size - 1) / 2) / math.sqrt((size * size - 1) / 12)
    p.append(math.erfc(abs(float((off[1:] * off[:-1]).sum())) / math.sqrt(n - 1) / math.sqrt(2)))
    fisher = -sum(math.log(max(y, 1e-80)) for y in p)
    return math.exp(-fisher) * (1 + fisher + fisher * fisher / 2)  # chi-squared with 6 degrees of freedom


def p_bin(p: float) -> int:
    return min(MOST_BINS, int(-math.log10(max(p, 1e-80)) * BINS_PER_POWER))


def length_class(n: int) -> int:
    """Half powers of two of the length."""
    return int(2 * math.log2(n))


def spans_of(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """Known spans as (start, kind, end), and candidates as (start, end, length class, bin of the p-value)."""
    known = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[1]) >= 6]
    known += [(m.start(), kind, m.end()) for kind, shape in ((1, ACCESS), (2, HEX)) for m in re.finditer(shape, text)]
    known.sort()
    free, at = [], 0
    for m in re.finditer(CANDIDATE, text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, _, end in known[at : at + 4]):
            free.append((m.start(), m.end(), length_class(len(m[0])), p_bin(randomness(m[0]))))
    return known, free


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of every text of `docs` (doc_id, text), one row per row of `docs`.

    Returns doc_id and `spans`, an array of (start, kind, end) ordered by start and then
    kind (an index into KINDS), in code points with exclusive ends.  Null and empty texts
    have no spans.  Repeated rows are kept; other columns are ignored.
    """
    span, free = "struct<start:int,kind:int,end:int>", "struct<start:int,end:int,size:int,bin:int>"
    int4 = lambda *names: pa.list_(pa.struct([(name, pa.int32()) for name in names]))
    kinds = [pa.int64(), int4("start", "kind", "end"), int4("start", "end", "size", "bin")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            texts = batch.column(1)
            likely = pc.fill_null(pc.match_substring_regex(texts, ANY), False).to_numpy(zero_copy_only=False)
            found = [([], [])] * batch.num_rows
            for i in np.flatnonzero(likely).tolist():
                found[i] = spans_of(texts[i].as_py())
            known = [[dict(zip(("start", "kind", "end"), x)) for x in a] for a, _ in found]
            others = [[dict(zip(("start", "end", "size", "bin"), x)) for x in b] for _, b in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, kinds[1]), pa.array(others, kinds[2])], names=["doc_id", "known", "free"])

    found = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, known array<{span}>, free array<{free}>"),
        "secret-scan",
    )
    counts = found.select(F.explode("free").alias("x")).groupBy("x.size", "x.bin").count().collect()  # at most lengths x bins rows
    ordinary = F.create_map(*[F.lit(x) for pair in rejected_from(counts, rate).items() for x in pair]) if counts else F.lit(None).cast("map<int,int>")
    random = F.transform(
        F.filter("free", lambda x: x["bin"] < F.coalesce(ordinary[x["size"]], F.lit(MOST_BINS + 1))),
        lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), x["end"].alias("end")),
    )
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def rejected_from(counts: list, rate: float) -> dict[int, int]:
    """For each length class the first bin whose strings are ordinary text (Benjamini-Hochberg at `rate`)."""
    first: dict[int, int] = {}
    for size in {x["size"] for x in counts}:
        bins = {x["bin"]: x["count"] for x in counts if x["size"] == size}
        total, seen = sum(bins.values()), 0
        first[size] = MOST_BINS + 1
        for at in sorted(bins, reverse=True):
            seen += bins[at]
            if 10 ** (-at / BINS_PER_POWER) <= rate * seen / total:
                first[size] = at
    return first


def mask_secrets(docs: DataFrame, rate: float = 0.01, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; rows, columns and other texts stay.

    Rows are told apart by doc_id and text together, so repeated doc_ids do no harm.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    hits = find_secrets(keyed.select(F.col("__key").alias("doc_id"), "text"), rate).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
    hits = stored(hits.select(F.col("doc_id").alias("__key"), F.col("spans").alias("__spans")), "secrets")  # so that Spark knows how few they are
    joined = keyed.join(hits, "__key", "left")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def replace(a, x):
        new = x["start"] >= a["at"]
        piece = F.when(new, F.concat(a["text"], F.substr(F.col("text"), a["at"] + 1, x["start"] - a["at"]), F.lit(mask))).otherwise(a["text"])
        return F.struct(piece.alias("text"), F.greatest(a["at"], x["end"]).alias("at"))

    masked = F.aggregate("__spans", start, replace, lambda a: F.concat(a["text"], F.substr(F.col("text"), a["at"] + 1)))
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by known kind, a digest of the known spans, and all spans as text."""
    told = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ","
    )
    of = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
        F.sha2(told(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"),
    )
