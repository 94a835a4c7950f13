"""Best-fit packing: bounds against exhaustive search, pieces against the tokenizer itself."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.best_fit import best_fit, fewest_sequences, pack_best_fit
from tidemark.llm.word_tokens import word_encoder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fewest(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, rooms[:j] + [room - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    rng = np.random.default_rng(3)
    for _ in range(150):
        capacity = int(rng.choice([10, 31, 64]))
        lengths = np.sort(rng.integers(1, capacity + 1, rng.integers(1, 10)))[::-1]
        sequence, offset, room = best_fit(lengths, capacity)
        assert fewest_sequences(lengths, capacity) <= _fewest(lengths.tolist(), capacity) <= len(room)
        assert (np.bincount(sequence, lengths) + room == capacity).all() and (room >= 0).all()


def test_ids_equal_the_tokenizers(vocabulary):
    rng, encode, exact = random.Random(2), word_encoder(vocabulary), Tokenizer.from_file(vocabulary)
    letters = list("aabcdeèéßÀÇ's'tx'll''re \n\t.,;:!?12²³¼_-–“”€™ŁłµªÿĀſŉİ\x1c\xa0́Σσς字")
    texts = ["".join(rng.choices(letters[:rng.choice([20, 40, len(letters)])], k=rng.randrange(30))) for _ in range(5000)]
    texts += ["one<|endoftext|>Two <|startoftext|>", "", " "]
    assert [list(encode(t)) for t in texts] == [e.ids for e in exact.encode_batch(texts, add_special_tokens=False)]


def _check(packed, texts, vocabulary, capacity):
    """Every id lies in exactly one piece, and sequences have neither gaps nor overlaps."""
    exact, documents, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for r in packed:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = exact.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(documents.pop(doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (i, at, len(ids[at:at + capacity]), zlib.crc32(array("I", ids[at:at + capacity]).tobytes()))
            for i, at in enumerate(range(0, len(ids), capacity))]
    assert not documents
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    return len(sequences)


def test_groups_exchange_until_few_sequences_are_left(spark, vocabulary):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choices(["so", "the", "of", "a"], k=rng.choice([0, 3, 9, 12, 17, 40, 63, 64, 200]))) for i in range(900)}
    texts[900] = None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns(
        {"row": F.lit("x"), "length": F.lit(0), "bin": F.lit(None).cast("int")})
    lengths = np.array([r.length for r in pack_best_fit(docs, vocabulary, capacity=64).collect()])
    for group in (1 << 16, 100):
        packed = pack_best_fit(docs, vocabulary, capacity=64, group=group).collect()
        assert _check(packed, texts, vocabulary, 64) <= fewest_sequences(lengths, 64) * 1.01 + 1


def test_odd_tables(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (7, "a b"), (7, "a b")], "doc_id long, text string")
    packed = pack_best_fit(docs, vocabulary).collect()
    assert sorted(r.length for r in packed) == [1, 3, 3, 3] and len({r.sequence_id for r in packed}) == 1
    assert pack_best_fit(docs.where("doc_id < 0"), vocabulary).count() == 0
