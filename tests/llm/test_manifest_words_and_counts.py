"""Spelling variants, manifests and token counts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest

from tavola.llm import merkle_manifest, spelling_variants, token_counts
from tavola.llm.common import shared_folder


@pytest.fixture(params=["true", "false"])
def tasks(spark, request):
    """Both with few and with many tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, request.param)
    yield
    spark.conf.unset(key)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def test_spelling_variants_match_brute_force(spark, tasks):
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 6))): pick.choice([1, 2, 9, 10, 100, 1000]) for _ in range(250)}
    words |= {"x" * 5000: 1, "x" * 4999: 10, "x" * 5001: 10}
    found = {row.word: row for row in spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    form = {}
    for word, n in words.items():
        near = sorted((other for other in words if one_edit(word, other)), key=lambda other: (-words[other], other))
        form[word] = near[0] if near and words[near[0]] >= 10 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), form[word], words.get(form[word]))
    for word in words:
        last = word
        while form[last]:
            last = form[last]
        assert found[word].root == last
    assert len(found) == len(words)


def test_words_are_counted_whole(spark):
    rows = [("The NATURAL naturaL, Éclairs éclairs1éclairs",), (None,), ("",), ("natural",)]
    docs = spark.createDataFrame(rows, "text string")
    assert {tuple(x) for x in spelling_variants.count_words(docs).collect()} == {("natural", 3), ("éclairs", 2)}
    assert spelling_variants.spelling_variants(spelling_variants.count_words(docs.limit(0))).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_blocks_have_one_place_for_each_node(levels):
    places = [int(x) for depth in merkle_manifest.addresses(levels) for x in depth]
    assert sorted(places) == list(range(len(places))) and places[0] == 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][at : at + 16]) for at in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        out += [x for i, x in enumerate(level[at - at % 16 : at - at % 16 + 16]) if i != at % 16]
        at //= 16
    return out


def test_manifest_finds_changed_rows(spark, tasks):
    # Source a needs two layers of blocks.
    sizes = {None: 1, "": 16, "a": 4100, "b": 17, "é": 257}
    rows = [(i, source, None if i % 7 else "en", i, "Text é" if i % 3 else None, 0) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, place int")
    path = shared_folder(spark, "manifest")
    merkle_manifest.write_manifest(docs, path)
    text = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {source: tree([digest(*map(text, row[:5])) for row in rows if row[1] == source]) for source in sizes}
    top = tree([levels[-1][0] for levels in trees.values()])
    wanted = sorted(
        (leaf, levels[-1][0], top[-1][0], digest(*siblings(levels, i), *siblings(top, at)))
        for at, levels in enumerate(trees.values())
        for i, leaf in enumerate(levels[0])
    )
    copy = docs.where("doc_id != 5").replace("Text é", "text é")
    found = merkle_manifest.verify_documents(copy, path).collect()
    assert sorted((x.leaf, x.subroot, x.root, x.proof_sha256) for x in found) == wanted
    assert all(x.verified == (x.doc_id % 3 == 0 and x.doc_id != 5) == (x.folded_root == x.root) for x in found)


def test_manifest_of_repeated_and_of_no_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'en' AS lang", "1 AS n_chars")
    for table, n in ((docs, 5), (docs.limit(0), 0)):
        path = shared_folder(spark, "manifest")
        merkle_manifest.write_manifest(table, path)
        found = merkle_manifest.verify_documents(table, path).collect()
        assert len(found) == n and all(x.verified for x in found)


def test_token_counts_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(4)
    bits = ["word", "don't", " ", "  ", "\n", "\n\n", "\t", "é", "漢字", "　", "\xa0", "\x85", "12", "!?", "<|endoftext|>", "👍", "\x1c"]
    texts = ["".join(pick.choices(bits, k=400)) for _ in range(40)] + [None, "", " ", "a" * 3000, "b c " * 100_000]
    whole = Tokenizer.from_file(path)
    count = lambda text: len(whole.encode(text or "", add_special_tokens=False).ids)
    for text in texts[:40]:
        cut = list(token_counts.parts(text, 20))
        assert len(cut) > 5 and "".join(cut) == text and sum(map(count, cut)) == count(text)
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, path, 1024).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        n = count(texts[row.doc_id])
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((texts[row.doc_id] or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(docs.limit(0), path, 1024).count() == 0
