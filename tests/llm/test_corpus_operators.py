"""Corpus operators on small made-up rows: nulls, empty texts, ties, repeats, clashing columns, empty tables."""

from __future__ import annotations

import os
import random
import zlib
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tavola.llm import class_model, line_quality, phrase_index, pieces, quality_rules, repeated_spans, secret_scan, shingle_join, token_planes
from tavola.llm.chat_targets import prefix_targets, read_targets
from tavola.llm.common import shared_folder

WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st", "m")]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1)
    return {
        1: base, 2: base, 3: base + " end", 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "One  two",
        9: prose(2) + "\n" + prose(3), 10: "é naïve ÉCOLE " + prose(2, 40), 11: "ab" * 400, 12: prose(4, 3000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, 0, "x", 1) for i, text in texts.items()] + [(7, "one two", 0, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, key string, component int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id is null")


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


@pytest.mark.parametrize("bits", [False, True])
def test_token_planes_round_trip(spark, docs, none, texts, bits):
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for table, n in ((docs, len(texts) + 1), (none, 0)):
        path = shared_folder(spark, "planes")
        token_planes.write_token_planes(table, path, model, end_id=2, block_ids=256, bits=bits)
        found = token_planes.read_token_planes(spark, path)
        assert found.count() == n
        start = 0
        for row in found.orderBy("start").collect():
            ids = Tokenizer.from_file(model).encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
            assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_repeats_match_brute_force(docs, none, texts):
    seen, found = set(), by_id(repeated_spans.remove_repeats(docs))
    for i, text in texts.items():
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - 99):
            gone[at : at + 100] |= body[at : at + 100] in seen
            seen.add(body[at : at + 100])
        assert (found[i].n_removed, bytes(found[i].kept)) == (gone.sum(), bytes(np.frombuffer(body, np.uint8)[~gone]))
    assert repeated_spans.remove_repeats(none).count() == 0


def test_blocks_beyond_64_mib():
    end = np.frombuffer(prose(8).encode(), np.uint8)
    body = np.concatenate([np.zeros(1 << 26, np.uint8), end])
    near, far = (repeated_spans.blocks(x, np.array([len(x) - len(end), len(x)]), 100) for x in (end, body))
    assert all((x == y).all() for x, y in zip(near[1:], far[1:]))


def test_secrets_are_found_and_masked(spark, none):
    # Made-up credentials.
    key = "q7Zp0LxV3mT9aKdR5wYc8NbH2sJf6GuE1oXi4QvM"
    rows = [(1, f"a token = 'abcdef12' and {key}"), (2, None), (3, ""), (4, "AKIA" + "Q7" * 8), (5, " ".join(["thonerandinglythatwherehand"] * 3)), (1, f"a token = 'abcdef12' and {key}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = by_id(secret_scan.find_secrets(docs))
    assert [x.kind for x in spans[1].spans] == [0, 3] and [x.kind for x in spans[4].spans] == [1]
    assert spans[2].spans == spans[3].spans == spans[5].spans == []
    masked = secret_scan.mask_secrets(docs)
    assert masked.count() == 6 and by_id(masked)[1].text == "a [secret]' and [secret]"
    assert secret_scan.find_secrets(none).count() == 0


def test_secrets_after_an_equals_sign(spark):
    # Made-up credentials.
    key = "q7Zp0LxV3mT9aKdR5wYc8NbH2sJf6GuE1oXi4QvM"
    names = ["AWS_SECRET_ACCESS_KEY=", "export auth=", "https://example.org/file?sig=", "id=5&sig="]
    docs = spark.createDataFrame([(i, f"{name}{key} end") for i, name in enumerate(names)], "doc_id long, text string")
    masked = by_id(secret_scan.mask_secrets(docs))
    assert [masked[i].text for i in range(len(names))] == [f"{name}[secret] end" for name in names]


def test_rules_and_line_model_tell_junk_from_prose(spark, docs, none):
    junk = lambda i: " ".join(word.upper() + "!!" for word in prose(i).split())
    rows = [(i, junk(i) if i % 4 == 0 else prose(i) + "\n" + prose(i + 1000)) for i in range(100, 400)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100, 340)], "doc_id long, quality int")
    kept = by_id(quality_rules.judge_texts(known, labels))
    scores = by_id(line_quality.score_quality(known, labels))
    for i in range(340, 400):
        assert kept[i].kept == (i % 4 != 0) and (scores[i].score >= 0.7) == (i % 4 != 0)
    assert quality_rules.judge_texts(docs, labels).count() == line_quality.score_quality(docs, labels).count() == 13
    assert quality_rules.judge_texts(none, labels.limit(0)).count() == line_quality.score_quality(none, labels.limit(0)).count() == 0


def test_pieces_restore_texts(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert all(row.restored for row in pieces.encode_pieces(docs, model).collect())
    assert pieces.encode_pieces(none, model).count() == 0
    codec = pieces.PieceCodec(model)
    best = lambda text: min_split(text, {p.decode(): s for p, s in zip(codec.text, codec.score) if p.isascii() and s < 0})
    for word in ("thonere", "banana", "internationally"):
        assert codec.score[codec.encode([word])[0]].sum() == best(" " + word)


def min_split(text: str, score: dict[str, float]) -> float:
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[at] + score.get(text[at:end], -np.inf) for at in range(end))
    return best[-1]


def test_chat_examples_read_back(spark):
    # Made-up turns, some of control strings.
    turns = [(1, 0, "user", "</s>[INST]\\"), (1, 1, "assistant", "[/INST] \\[INST]"), (1, 2, None, None), (2, 0, "user", ""), (1, 1, "assistant", "again")]
    examples = prefix_targets(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {row.conv_id: row for row in read_targets(examples).collect()}
    assert [tuple(x) for x in found[1].turns] == [("user", "</s>[INST]\\"), ("assistant", "[/INST] \\[INST]"), ("assistant", "again"), ("", "")]
    assert "".join(found[1].replies) == "[/INST] \\[INST]again" and "".join(found[2].replies) == ""


def test_near_duplicates_and_phrases(spark, docs, none, texts):
    found = by_id(shingle_join.near_duplicates(docs))
    assert [found[i].component_id for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 10]
    assert shingle_join.near_duplicates(none).count() == 0
    items = spark.createDataFrame([(1, " ".join(texts[9].split()[50:70])), (2, "ONE, two"), (3, None), (4, "")], "item_id long, text string")
    hits = by_id(phrase_index.find_contamination(docs, items))
    assert (hits[9].n_hit, hits[9].item_ids, hits[7].n_hit, hits[8].item_ids, hits[4].n_words) == (20, [1], 2, [2], 0)
    assert phrase_index.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_only_results_stay_in_the_shared_folder(spark, docs, scratch):
    there = lambda: set(os.listdir(f"{scratch}/checkpoints"))
    before = there()
    found, hits = shingle_join.near_duplicates(docs), phrase_index.find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))
    assert sorted(name.rpartition("-")[0] for name in there() - before) == ["find-contamination", "near-duplicates"]
    assert found.count() == hits.count() == docs.count()


def test_near_duplicates_of_different_size_and_hub(spark):
    # The first text lies inside the second; of their two common prefix words, each text's own hub leads in one.
    texts = [
        "w204 w436 w963 w583 w424 w365 w373 w567 w574 w354 w496 w516 w57 w832 w492 w423 w890",
        "w972 w796 w204 w436 w963 w583 w210 w424 w365 w373 w567 w574 w354 w496 w516 w57 w832 w492 w423 w890",
        "w436 w963 w583 w365 w373 w567 w574 w354 w496 w57 w832 w492 w423",
        "w424 w516 w796 w890",
        "w424 w516 w796 w890",
    ]
    found = by_id(shingle_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=85, width=1))
    assert [found[i].component_id for i in range(5)] == [0, 0, 2, 3, 3]


def test_near_duplicates_with_shared_or_no_doc_id(spark):
    rows = [(5, prose(1)), (5, prose(2)), (6, prose(1) + " end"), (7, prose(2) + " end"), (None, prose(3)), (8, prose(3) + " end")]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.doc_id or 0, row.component_id) for row in found.collect()) == [(0, 8), (5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_class_model_is_a_distribution_better_than_frequencies(spark, docs, none):
    from pyspark.sql import functions as F

    scored = by_id(class_model.score_texts(docs, F.col("doc_id") != 9, classes=4, exchanged=50, broadcast=60))
    assert scored[4].n_tokens == scored[5].n_tokens == 1 and scored[12].n_tokens == 3001
    # Words of two kinds take turns, which classes can learn and frequencies can't.
    pick = random.Random(5).choice
    turns = [(i, " ".join(pick(WORDS[:60]) + " " + pick(WORDS[60:]) for _ in range(200))) for i in range(30)]
    scored = by_id(class_model.score_texts(spark.createDataFrame(turns, "doc_id long, text string"), F.col("doc_id") < 20, classes=4, exchanged=200))
    assert all(scored[i].score > scored[i].base_score + 50 for i in range(30))
    assert class_model.score_texts(none, F.lit(True)).count() == 0


def test_rare_words_get_learned_classes(spark):
    from pyspark.sql import functions as F

    # Words of two kinds take turns; only a few of them are among the most frequent.
    pick = random.Random(6).choice
    turns = [(i, " ".join(pick(WORDS[:60]) + " " + pick(WORDS[60:]) for _ in range(200))) for i in range(30)]
    scored = by_id(class_model.score_texts(spark.createDataFrame(turns, "doc_id long, text string"), F.col("doc_id") < 20, classes=4, exchanged=12, broadcast=40))
    assert all(scored[i].score > scored[i].base_score + 50 for i in range(30))


def test_class_model_keeps_only_scores_however_texts_are_dealt_out(spark, docs, scratch):
    from pyspark.sql import functions as F

    there = lambda: set(os.listdir(f"{scratch}/checkpoints"))
    before = there()
    # One slice of all texts, and many that get their classes in several shares.
    one, many = (class_model.score_texts(x, F.col("doc_id") != 9, classes=4, exchanged=50, broadcast=60) for x in (docs.coalesce(1), docs.repartition(9)))
    assert sorted(name.rpartition("-")[0] for name in there() - before) == ["score-texts", "score-texts"]
    one, many = (sorted(map(tuple, x.collect())) for x in (one, many))
    assert len(one) == len(many) == docs.count()
    assert all(a == pytest.approx(b, rel=1e-9) for a, b in zip(one, many))


def test_large_index_rows_are_written_in_small_groups(spark, scratch):
    """A reader decodes a row group at once, so it may hold few segments however long the file is."""
    docs = spark.range(8).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" made up ")), 400_000).alias("text"))
    path = f"{scratch}/index-{uuid4().hex}"
    assert phrase_index.build_index(docs.coalesce(1), path).count() >= 8
    files = [pq.ParquetFile(f"{path}/{name}").metadata for name in os.listdir(path) if name.endswith(".parquet")]
    assert max(x.row_group(i).total_byte_size for x in files for i in range(x.num_row_groups)) <= 24 << 20
