"""Collocations against a count in dictionaries, and quotient filters against the keys they were given."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import collocations, quotient


def _expected(docs, least, covered, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    longest, rows = Counter(), {}
    phrases = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                longest[part] = max(longest[part], a)
    for (lang, *words), a in phrases.items():
        if 100 * longest[lang, *words] < covered * a:
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                                 for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
            for lang, found in rows.items() for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)
    words = ["new", "York", "city", "hall", "née", "of", "the", "The", "\x00", "x'y", "字"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choice(words if rng.random() < 0.7 else words[:3]) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [(rng.choice(["en", "de", "und", None]), t) for t in [*texts, None, "", " \n", "new york " * 3000]]


def test_collocations_equal_a_plain_count(spark, docs, monkeypatch):
    table = spark.createDataFrame(docs, "lang string, text string").withColumns(
        {"words": F.lit("x"), "n": F.lit(0), "id": F.lit(None).cast("int")}).repartition(3)
    for top, size in ((2000, 1 << 22), (7, 500)):
        monkeypatch.setattr(collocations, "SHARD_WORDS", size)
        monkeypatch.setattr(collocations, "BLOCK", size)
        found = collocations.collocations(table, top=top).collect()
        assert {tuple(r) for r in found} == _expected(docs, 30, 80, top) and len(found) > 20


def test_long_texts_are_split_in_blocks(monkeypatch):
    text = "so it  is. Is it so\tor  not " * 50
    codes = []
    for block in (1 << 22, 7):
        monkeypatch.setattr(collocations, "BLOCK", block)
        shard = collocations._Shard()
        shard.add("en", [text, "", text])
        codes.append(np.concatenate(shard.codes).tolist())
    assert codes[0] == codes[1] and len(codes[0]) == 2 * 50 * 9 + 3


def test_rare_words_give_no_phrases(spark):
    table = spark.createDataFrame([("en", "so it is")], "lang string, text string")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.where("lang is null")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_filters_give_back_their_keys(n):
    rng = np.random.default_rng(n)
    first, second = rng.integers(0, n // 2 + 1, n).astype(np.uint64) << np.uint64(32), rng.integers(0, 3, n).astype(np.uint64)
    filters = quotient.encode(*quotient.count_keys(quotient.scatter(first, second), second), 3)
    found = Counter()
    for row in filters:
        scattered, rest, counts = quotient.decode(*row, 3)
        found.update(dict(zip(zip(quotient.restore(scattered, rest).tolist(), rest.tolist()), counts.tolist())))
    assert found == Counter(zip(first.tolist(), second.tolist()))
