"""Corpus queries against plain versions of what they return, digests included, on made-up odd texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.llm import class_model, phrase_index, quality_rules, repeated_spans, secret_scan, shingle_join, token_planes
from tavola.llm.chat_targets import chat_digests
from tavola.llm.common import shared_folder

BLANK = "[\x20\x09-\x0d]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BITS = ["one", "Two", "THREE", "é", "İstanbul", "<|ENDOFTEXT|>", "<|endoftext|>", " ", "  ", "\n", "\n\n", "\r\n", "\t", " ", "\x85", "\xa0", "#", "end.", "13", "x,", "ſ", "👍"]


def words_of(text: str | None) -> list[str]:
    return [word for word in re.split(BLANK, text or "") if word]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(7)
    texts: dict[int, str | None] = {i: " ".join(pick.choices(BITS, k=pick.randint(1, 90))) for i in range(1, 120)}
    return texts | {i: "".join(pick.choices(BITS, k=60)) for i in range(120, 160)} | {200: None, 201: "", 202: "\n", 203: "one " * 4000}


@pytest.fixture(scope="module")
def folder(spark, texts) -> str:
    path = shared_folder(spark, "texts")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.selectExpr("*", "'en' AS lang", "'a' AS source", "length(text) AS n_chars").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, texts[i] and texts[i][5:90]) for i in (*range(1, 40), 200)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_token_ids(spark, folder, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(token_planes.token_planes_job(spark, folder)), 0
    for i, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i][1:4] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_counted_statistics(spark, folder, texts):
    found = by_id(quality_rules.quality_rules_job(spark, folder))
    for i, text in texts.items():
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        twice = {x for x, n in Counter(windows).items() if n > 1}
        repeated = {at + k for at, window in enumerate(windows) if window in twice for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_base_secrets(spark):
    # Made-up credentials.
    pick = random.Random(8)
    bits = ["password", "passſword", "Api_Key", "apikey", "TOKEN", "toKen", '"', "'", " ", "=", ":", "abc123", "AKIA", "Q7" * 9, "0f" * 12, "x/+", "\n"]
    texts = {i: "".join(pick.choices(bits, k=40)) for i in range(300)}
    path = shared_folder(spark, "secrets")
    docs = spark.createDataFrame([(*x, 0) for x in texts.items()], "doc_id long, text string, start int")
    docs.write.parquet(f"{path}/documents.parquet")
    found = by_id(secret_scan.secret_scan_job(spark, path))
    patterns = [
        ("assign", re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    for i, text in texts.items():
        spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, pattern, counts) in enumerate(patterns) for m in pattern.finditer(text) if counts(m)]
        row = found[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x[1] == kind for x in spans) for kind in range(3)), text
        assert row.base_sha256 == sha256(",".join(x[2] for x in sorted(spans)).encode()).hexdigest()


def test_chat_digests(spark):
    # Made-up turns, some of control strings.
    pick = random.Random(9)
    bits = ["</s>", "[INST]", "[/INST]", "\\", " ", "ok", "é", "\n", "<s>"]
    turns = [(i, turn, ("user", "assistant")[turn % 2], pick.choice([None, "".join(pick.choices(bits, k=6))]), 0) for i in range(40) for turn in range(pick.randint(1, 7))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, n_turns int")
    found = {row.conv_id: row for row in chat_digests(table).collect()}
    for i in range(40):
        own = [(role, text or "") for conv, _, role, text, _ in turns if conv == i]
        replies = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: sha256(text.encode()).hexdigest()
        row = found[i]
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), digest(replies))
    assert chat_digests(table.limit(0)).count() == 0


def shingles_of(text: str | None, width: int) -> frozenset:
    words = words_of((text or "").translate(LOWER))
    return frozenset(tuple(words[at : at + width]) for at in range(max(1, len(words) - width + 1))) if words else frozenset()


def linked_groups(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicate_groups_of_templates(spark):
    # Pages of a few templates, each with passages of its own and some of those edited again.
    pick = random.Random(10)
    vocabulary = [f"w{i}" for i in range(400)]
    frames, texts = [pick.choices(vocabulary, k=40) for _ in range(3)], []
    while len(texts) < 260:
        own = pick.choices(vocabulary, k=pick.randint(2, 14))
        page = pick.choice(frames) + own
        for _ in range(pick.randint(1, 4)):
            page = [word if pick.random() > 0.015 else pick.choice(vocabulary) for word in page]
            texts.append(" ".join(page))
    for percent, width in ((85, 4), (80, 2), (85, 1)):
        sets = {i: shingles_of(text, width) for i, text in enumerate(texts)}
        found = by_id(shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent, width))
        assert {i: row.component_id for i, row in found.items()} == linked_groups(sets, percent)
        assert all(found[i].n_shingles == len(own) for i, own in sets.items())


def test_word_frequencies_and_probabilities(spark, folder, texts):
    found = by_id(class_model.class_model_job(spark, folder))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: words_of((text or "").translate(LOWER)) + [None] for i, text in texts.items()}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    n = sum(counts.values())
    for i, own in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(own), sum(token in counts for token in own), n)
        assert row.base_score == pytest.approx(sum(log10((counts[token] + 1) / (n + len(counts) + 1)) for token in own))


def test_class_model_probabilities_add_up_to_one(spark):
    # One-word texts: their probabilities, with that of an unseen word for all unseen ones, can't exceed 1.
    seen = [f"w{i % 17}" for i in range(400)] + [f"once{i}" for i in range(30)]
    rows = [(i, word) for i, word in enumerate(seen)] + [(1000, "")]
    scored = by_id(class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True), classes=3, exchanged=10))
    total = sum(10 ** scored[i].score for i in {word: i for i, word in rows}.values())
    assert 0.5 < total <= 1.0001


def test_benchmark_hits(spark, folder, texts):
    split = lambda text: [x for x in re.split("[\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER)) if x]
    items = {str(i): split(texts[i] and texts[i][5:90]) for i in (*range(1, 40), 200)}
    windows: dict[tuple, set] = {}
    for item, words in items.items():
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(item)
    found = by_id(phrase_index.contamination_job(spark, folder))
    for i, text in texts.items():
        words, hit, met = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    met |= own
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(met))
        assert row.items_sha256 == sha256(",".join(sorted(met)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_a_short_shared_passage_removes_nothing(spark):
    # 300,000 texts share 50 bytes and no 100.
    own = lambda salt: F.substring(F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256), 1, 50)
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(own("a"), F.lit("The same fifty bytes stand in every one of these. "), own("b")).alias("text"))
    assert repeated_spans.remove_repeats(docs).agg(F.sum("n_removed")).first()[0] == 0
