"""Packing, hard negatives and collocations against brute-force versions, on small invented rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from mallscope.llm import collocations, hard_negatives, packing


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_fullest_combination_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        counts = Counter(rng.choices(range(1, 30), k=rng.randrange(6)))
        room = rng.randrange(60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_sequences_hold_every_piece_once_and_without_gaps():
    rng = random.Random(2)
    counts = Counter(rng.choices(range(1, 65), k=3000)) + Counter({64: 500, 1: 40})
    runs = packing.fill_sequences(counts, 64)
    lengths = np.repeat(sorted(counts), [counts[x] for x in sorted(counts)])
    number = np.arange(len(lengths))
    run = runs[np.searchsorted(runs[:, 0], number, side="right") - 1]
    placed = sorted(zip((run[:, 1] + number - run[:, 0]).tolist(), run[:, 2].tolist(), lengths.tolist()))
    ends = {}
    for sequence, offset, length in placed:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 64 and len(ends) <= 1.01 * lengths.sum() / 64 + 1


def test_packed_documents_come_back_whole(spark):
    """Made-up texts, with long, empty, missing and repeated ones, and other columns with names that the operator uses."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abdeiknorst", k=rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(rng.choice((3, 30, 200)))) for _ in range(80)] + [None, "", "word " * 3000]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(3, texts[3], 1, "x"), (None, texts[4], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece long, tokens string").repartition(5)
    packed = packing.pack_documents(docs, file("byte_bpe_50k.json"), 2, size=100)
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    found = {}
    for r in packed.collect():
        ids = np.frombuffer(bytes(r.tokens), "<u4").tolist()
        assert len(ids) == r.length <= 100 and (r.length == 100 or r.piece == 0 or r.start == 0)
        found.setdefault((r.doc_id, r.piece), []).append((r.start, ids))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = [found[i, k] for k in range(-(-len(ids) // 100))]
        assert {len(p) for p in pieces} == {2 if i == 3 else 1}
        assert [x for p in pieces for x in p[0][1]] == ids and pieces[0][0][0] == 0
    whole = packing.sequences(packed).collect()
    total = sum(len(ids) for pieces in found.values() for _, ids in pieces)
    assert sum(len(r.tokens) for r in whole) == 4 * total and len(whole) <= total // 100 + 3


@pytest.mark.parametrize("block, scale", [(8192, 256), (40, 256), (40, 2**27)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, scale):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 10)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 20))
    vectors = (centres[rng.integers(0, 6, 300)] + 0.6 * rng.standard_normal((300, 20))).astype(np.float32)
    vectors[200:240] = vectors[10]  # ties
    vectors[250] = 0
    labels = np.where(np.arange(300) % 3 == 0, 0, rng.integers(0, 6, 300))
    rows = [(i, v.tolist(), int(label), 0.0) for i, (v, label) in enumerate(zip(vectors, labels))]
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1), ([], 1), ([nan] * 20, 1), ([inf] * 20, 1), ([None] * 20, 1), ([1.0] * 20, None), ([1.0, 2.0], 1)]
    rows += [(1000 + 10 * i, v, label, 0.0) for i, (v, label) in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score double")
    found = hard_negatives.mine_hard_negatives(df, "vec_id % 10 = 0", scale=scale).collect()
    whole = np.floor(scale * vectors.astype(np.float64)).astype(np.int64).astype(object)
    expected = []
    for a in range(0, 300, 10):
        scores = whole @ whole[a]
        order = sorted((i for i in range(300) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected += [(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:10])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_automata_give_back_their_phrases():
    rng = random.Random(5)
    counts = [Counter(tuple(rng.choices((b"a", b"b", b"ab", b"c"), k=rng.randint(1, 4))) for _ in range(200)) for _ in range(3)]
    automata = [collocations.Automaton(sorted(c.items())) for c in counts]
    assert [dict(a.items()) for a in automata] == counts
    united = list(collocations.union(automata))
    assert united == sorted(sum(counts, Counter()).items())
    assert dict(automata[0].compose(automata[1])) == {k: counts[1][k] for k in counts[0].keys() & counts[1].keys()}
    assert len(automata[0].states) < len(counts[0])  # equal endings are shared


def test_rare_phrases_are_left_out_without_reading_what_continues_them():
    """Uniting costs as much as the frequent phrases, not as all that were ever seen."""
    counts = [{(b"a", b"b"): 3, (b"a", b"b", b"c"): 2, (b"a", b"d"): 1, (b"a", b"d", b"e"): 1}, {(b"a", b"b"): 2, (b"a", b"b", b"c"): 2}]
    automata = [collocations.Automaton(sorted(c.items())) for c in counts]
    read = []

    class Watched(list):
        def __getitem__(self, at):
            read.append(super().__getitem__(at))
            return read[-1]

    automata[0].states = Watched(automata[0].states)
    assert list(collocations.union(automata, 4)) == [((b"a", b"b"), 5), ((b"a", b"b", b"c"), 4)]
    assert len(read) == 5  # the start, a, a b, a b c and a d, but not a d e


def test_automata_of_a_shard_hold_its_phrases_by_range():
    """Made-up texts; every pair counts as frequent."""

    class Everything:
        has = staticmethod(lambda hashes: np.ones(len(hashes), bool))

    rng = random.Random(7)
    texts = [b" ".join(rng.choices([b"a", b"b", b"B", b"c", b"d", b"x.", b", y"], k=rng.randrange(12))) for _ in range(300)]
    expected = Counter()
    for piece in re.split(rb"[.,]", b".".join(texts).lower()):
        words = piece.split()
        expected.update((b"en", *words[i : i + k]) for k in (2, 3, 4) for i in range(len(words) - k + 1))
    borders = [(b"de", b"a", b"b"), (b"en", b"a", b"b"), (b"en", b"b", b"bb"), (b"en", b"bb", b"a")]
    borders += [(b"en", b"zz", b"a"), (b"fr", b"a", b"a")]
    shard = collocations.Shard(b"en", Everything)
    for start in range(0, 300, 100):
        shard.add_phrases(texts[start : start + 100])
    found = {at: automaton for at, automaton in shard.automata(borders)}
    assert sorted(found) == sorted({sum(b <= key for b in borders) for key in expected}) == [1, 2, 3, 4]
    for at, automaton in found.items():
        items = [(key, n) for key, n in sorted(expected.items()) if sum(b <= key for b in borders) == at]
        assert list(automaton.items()) == items
        assert len(automaton.states) == len(collocations.Automaton(items).states)  # equal endings are shared


@pytest.mark.parametrize("held", [3_000_000, 200])
def test_collocations_match_brute_force(spark, monkeypatch, held):
    """Made-up texts of few words, with one hot word and pair, odd white space, punctuation and missing values."""
    monkeypatch.setattr(collocations, "RANGE", 300)
    monkeypatch.setattr(collocations, "HELD", held)
    rng = random.Random(6)
    words = ["the", "The", "of", "new york", "é", "漢字", "x y", "a", "b", "c", "rare", "the the the", "\tlate", "\x01"]
    ends = [" ", " ", " ", " ", ", ", ".", "\n", "\r\n", "  ", " ! "]
    rows = [
        ("".join(w + rng.choice(ends) for w in rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "en", None, "und", "d e"]), i, "x")
        for i in range(400)
    ] + [(None, "en", 1, "x"), ("", "fr", 1, "x"), (" , ", None, 1, "x")]
    docs = spark.createDataFrame(rows, "text string, lang string, n long, phrase string").repartition(3)
    found = collocations.mine_collocations(docs, least=10, top=25).collect()
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").replace("T", "t")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(piece)
            counts.update((lang, *piece[i : i + k]) for k in range(1, 5) for i in range(len(piece) - k + 1))
    some = {k: a for k, a in counts.items() if len(k) > 2 and a >= 10}
    covered = {
        (k[0], *k[i:j]) for k, a in some.items() for i, j in combinations_with_replacement(range(1, len(k) + 1), 2)
        if 2 <= j - i < len(k) - 1 and 100 * a >= 80 * counts[k[0], *k[i:j]]
    }
    ranked: dict = {}
    for k in some.keys() - covered:
        sides = [(counts[k[:c]], counts[k[0], *k[c:]]) for c in range(2, len(k))]
        best = min(sides, key=lambda s: 2_000_000 * some[k] // sum(s))
        phrase = " ".join(k[1:]).encode()
        ranked.setdefault(k[0], []).append((-(2_000_000 * some[k] // sum(best)), -some[k], phrase, *best))
    expected = {
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, all_ in ranked.items() for i, (score, a, phrase, left, right) in enumerate(sorted(all_)[:25])
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 25


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert packing.pack_documents(docs, file("byte_bpe_50k.json"), 2).count() == 0
    assert collocations.mine_collocations(docs).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
