"""Collocations: phrases whose words stand together more often than their parts suggest, per language.

Phrases are counted by weighted acyclic automata.  A shard sorts the places
where phrases start and builds automata from them, last words first; automata
of one range of the sorted phrases are united and their counts summed; and the
counts of a phrase's parts come from composing an automaton of parts with one
of counts.
Keys are tuples of a language and words, all as UTF-8 bytes.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.common import materialised, work_dir

#: Lower-cases A to Z and makes a full stop of all that a phrase can't cross: punctuation and line ends.
PLAIN = bytes.maketrans(b",;:!?\x0A\x0B\x0C\x0D" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))
#: Places of phrases that a task holds before it counts them and sends them on, and texts that it handles at once.
HELD, ROWS = 1_500_000, 500
#: Phrase places per range to aim for, and most ranges.
RANGE, RANGES = 500_000, 4096
#: Texts from which the borders of the ranges are chosen.  They decide only how evenly the work is dealt.
BORDER_TEXTS = 1000
#: Most bits of the filters that drop phrases with an infrequent part before they are sent.
FILTER_BITS = 1 << 28

Key = tuple[bytes, ...]
State = tuple[int, tuple[tuple[bytes, int], ...]]  # weight, and arcs with the words and numbers of the next states


class Automaton:
    """Minimal acyclic automaton over words; a state's weight is the count of the phrase that ends there."""

    def __init__(self, items: Iterable[tuple[Key, int]]):
        """Build from items in ascending order: once the next phrase leaves a branch, equal states are merged."""
        known: dict[State, int] = {}
        path: list[tuple[bytes, int, list]] = [(b"", 0, [])]  # word, weight and finished arcs

        def finish(depth: int) -> None:
            while len(path) > depth:
                word, weight, arcs = path.pop()
                state = known.setdefault((weight, tuple(arcs)), len(known))
                if path:
                    path[-1][2].append((word, state))

        last: Key = ()
        for key, weight in items:
            same = 0
            while same < len(last) and last[same] == key[same]:
                same += 1
            finish(same + 1)
            path.extend((word, 0, []) for word in key[same:])
            path[-1] = (path[-1][0], weight, path[-1][2])
            last = key
        finish(0)
        self.states = list(known)

    @classmethod
    def of_levels(cls, levels: Iterable[tuple[Iterable[bytes], list[int], list[int], list[int]]]) -> Automaton:
        """Build from the phrases' beginnings of each length, longest first, each length in ascending order.

        A level has the last words, the weights, and where the longer ones
        that continue each start and end in the level before.  The last level
        is the empty phrase.
        """
        known: dict[State, int] = {}
        arcs: list[tuple[bytes, int]] = []
        for words, weights, starts, ends in levels:
            states = [known.setdefault((n, tuple(arcs[a:b])), len(known)) for n, a, b in zip(weights, starts, ends)]
            arcs = list(zip(words, states))
        made = cls.__new__(cls)
        made.states = list(known)
        return made

    def items(self, state: int = -1, before: Key = ()) -> Iterator[tuple[Key, int]]:
        """All phrases with their counts, in ascending order."""
        weight, arcs = self.states[state]
        if weight:
            yield before, weight
        for word, target in arcs:
            yield from self.items(target, (*before, word))

    def compose(self, counts: Automaton, state: int = -1, other: int = -1, before: Key = ()) -> Iterator[tuple[Key, int]]:
        """The phrases of this automaton that ``counts`` holds too, with the weights there."""
        (wanted, arcs), (weight, targets) = self.states[state], counts.states[other]
        if wanted and weight:
            yield before, weight
        targets = dict(targets)
        for word, target in arcs:
            if word in targets:
                yield from self.compose(counts, target, targets[word], (*before, word))


def union(automata: Iterable[Automaton], least: int = 1) -> Iterator[tuple[Key, int]]:
    """All phrases of several automata in ascending order, with their weights summed.

    Where the sum is above zero but below ``least``, the phrase is left out
    with all that continue it: they stand no more often.
    """

    def walk(together: list[tuple[list[State], tuple]], before: Key) -> Iterator[tuple[Key, int]]:
        sums: dict[bytes, int] = {}
        below: dict[bytes, list] = {}
        for states, arcs in together:
            for word, target in arcs:
                weight, more = states[target]
                sums[word] = sums.get(word, 0) + weight
                if more:
                    below.setdefault(word, []).append((states, more))
        for word in sorted(w for w, n in sums.items() if n >= least or not n):
            key = (*before, word)
            if sums[word]:
                yield key, sums[word]
            if word in below:
                yield from walk(below[word], key)

    return walk([(x.states, x.states[-1][1]) for x in automata], ())


def word_hashes(lang: bytes, words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit number for each word of a language."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of words, from the words' numbers."""
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ (mixed >> np.uint64(32))


class Filter:
    """Bloom filter over words or pairs of words; it holds all that were put in, and hardly any other."""

    def __init__(self, hashes: DataFrame):
        """Fill from a column ``hash``: tasks set the bits, the driver gets at most ``FILTER_BITS`` of them."""
        self.size = min(FILTER_BITS, 1 << (16 * hashes.count() + 64).bit_length())
        places = F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("place")
        place = hashes.select(places).select(F.col("place").bitwiseAND(F.lit(self.size - 1)).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        table = place.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(self.size // 64, np.int64)
        self.bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        last = np.uint64(size - 1)
        return hashes & last, hashes >> np.uint64(32) & last

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of these words or pairs may have been put in."""
        first, second = (
            self.bits.view(np.uint64)[x >> np.uint64(6)] >> (x & np.uint64(63)) & np.uint64(1) for x in self.places(hashes, self.size)
        )
        return (first & second).astype(bool)


class Numbers(dict):
    """Numbers words in the order in which they come; a break is number 0."""

    def __init__(self):
        self[b"."] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def words_and_breaks(texts: Iterable[bytes]) -> list[bytes]:
    """Words of all texts (A to Z lower-cased), with a full stop wherever a phrase can't continue."""
    return b".".join(texts).translate(PLAIN).replace(b".", b" . ").split()


class Shard:
    """What a task has found in the texts of one language."""

    def __init__(self, lang: bytes, held: Filter):
        self.lang, self.held = lang, held
        self.numbers, self.hashes, self.places, self.size = Numbers(), np.zeros(0, np.uint64), [], 0

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and hashes of all words and breaks of some texts."""
        words = words_and_breaks(texts)
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))
        new = islice(self.numbers, len(self.hashes), None)
        self.hashes = np.concatenate([self.hashes, word_hashes(self.lang, new)])
        return ids, self.hashes[ids]

    def keep(self, found: np.ndarray) -> None:
        self.places.append(found)
        self.size += len(found)

    def add_pairs(self, texts: list[bytes]) -> None:
        """Note the hashes of all pairs of frequent words."""
        ids, hashes = self.read(texts)
        fits = (ids > 0) & self.held.has(hashes)
        at = np.flatnonzero(fits[:-1] & fits[1:])
        self.keep(pair_hashes(hashes[at], hashes[at + 1]))

    def add_phrases(self, texts: list[bytes]) -> None:
        """Note all places where phrases start, with up to four words as long as every pair is frequent."""
        ids, hashes = self.read(texts)
        fits = (ids[:-1] > 0) & (ids[1:] > 0)
        fits[fits] = self.held.has(pair_hashes(hashes[:-1][fits], hashes[1:][fits]))
        at, fits, ids = np.flatnonzero(fits), np.r_[fits, False, False], np.r_[ids, np.zeros(2, np.int32)]
        found = ids[at[:, None] + np.arange(4)]
        third = fits[at + 1]
        found[~third, 2] = found[~(third & fits[at + 2]), 3] = -1
        self.keep(found)

    def automata(self, borders: list[Key]) -> Iterator[tuple[int, Automaton]]:
        """The phrases of two to four words with the number of their places: an automaton for each range they fall into."""
        found, names = np.concatenate(self.places), list(self.numbers)
        used = sorted(np.flatnonzero(np.bincount(found.ravel() + 1, minlength=1)[1:]).tolist(), key=names.__getitem__)
        words = [names[i] for i in used]
        rank = np.full(len(names) + 1, -1, np.int64)  # the last one stands for no word
        rank[used] = np.arange(len(used))
        pairs, rest = (rank[found[:, i]] * (1 << 32) + rank[found[:, i + 1]] for i in (0, 2))
        order = np.lexsort((rest, pairs))
        found, pairs = rank[found[order]].astype(np.int32), pairs[order]

        # For each length: where its phrases start among the sorted places, their last words and numbers of places.
        starts, last, counts = [], [], []
        new = np.zeros(len(found), bool)
        new[:1] = True
        for column in found.T:
            new[1:] |= column[1:] != column[:-1]
            start = np.flatnonzero(new)
            count = np.diff(start, append=len(found))
            real = column[start] >= 0
            starts.append(start[real])
            last.append(column[starts[-1]])
            counts.append(count[real])
        inside = [
            (np.searchsorted(longer, start), np.searchsorted(longer, start + n)) for start, n, longer in zip(starts, counts, starts[1:])
        ]
        inside.append((np.zeros(len(starts[3]), np.int64),) * 2)

        first, end = bisect_left(borders, (self.lang,)), bisect_left(borders, (self.lang + b"\0",))
        cuts = np.searchsorted(pairs[starts[1]], [_place(words, *border[1:]) for border in borders[first:end]])
        cuts = [0, *cuts.tolist(), len(starts[1])]
        for at, (low, high) in enumerate(zip(cuts, cuts[1:]), first):
            if low == high:
                continue
            # The range's phrases of each length; its first and last single word may have more pairs in other ranges.
            begin, stop = np.searchsorted(starts[0], starts[1][[low, high - 1]], "right")
            parts = [slice(begin - 1, stop), slice(low, high)]
            for a, b in inside[1:3]:
                part = parts[-1]
                parts.append(slice(a[part.start], b[part.stop - 1]) if part.start < part.stop else slice(0, 0))
            levels = []
            for size, part, longer in reversed(list(zip(range(4), parts, [*parts[1:], slice(0, 0)]))):
                a, b = (np.clip(x[part], longer.start, longer.stop) - longer.start for x in inside[size])
                weights = counts[size][part].tolist() if size else [0] * len(a)  # single words are counted elsewhere
                levels.append((map(words.__getitem__, last[size][part].tolist()), weights, a.tolist(), b.tolist()))
            yield at, Automaton.of_levels([*levels, ([self.lang], [0], [0], [len(a)]), ([b""], [0], [0], [1])])


def _place(words: list[bytes], first: bytes, second: bytes) -> int:
    """Number of the first pair of these sorted words that is no less than the given one."""
    one = bisect_left(words, first)
    return (one << 32) + (bisect_left(words, second) if words[one : one + 1] == [first] else 0)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """Some texts of one language at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            some: dict[bytes, list[bytes]] = {}
            part = batch.slice(start, ROWS)
            for lang, text in zip(*(part.column(c).cast(pa.binary()).to_pylist() for c in ("lang", "text"))):
                some.setdefault(lang, []).append(text)
            yield from some.items()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of times that each word stands in a shard."""
    found: dict[bytes, Counter] = {}

    def send() -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            del counts[b"."]
            columns = [pa.array([lang] * len(counts), pa.binary()), pa.array(counts.keys(), pa.binary())]
            columns = [x.cast(pa.string()) for x in columns] + [pa.array(counts.values(), pa.int64())]
            columns.append(pa.array(word_hashes(lang, counts).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n", "hash"])
        found.clear()

    for lang, texts in _texts(batches):
        found.setdefault(lang, Counter()).update(words_and_breaks(texts))
        if sum(map(len, found.values())) > HELD // 5:
            yield from send()
    yield from send()


def _scan(held: Filter, add: Callable, send: Callable):
    """Task that lets ``add`` note what it seeks in all texts; ``send`` turns full shards into rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[bytes, Shard] = {}
        for lang, texts in _texts(batches):
            if lang not in shards:
                shards[lang] = Shard(lang, held)
            add(shards[lang], texts)
            if sum(x.size + len(x.numbers) for x in shards.values()) > HELD:
                yield from send(shards)
                shards = {}
        if shards:
            yield from send(shards)

    return run


def _frequent_pairs(texts: DataFrame, held: Filter, least: int) -> DataFrame:
    """Hashes of the pairs of words that stand in all texts at least ``least`` times."""

    def send(shards: dict[bytes, Shard]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate([p for x in shards.values() for p in x.places]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    counted = texts.mapInArrow(_scan(held, Shard.add_pairs, send), "hash long, n long")
    return counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def _sliced(items: Iterable[tuple[Key, int]], borders: list[Key]) -> Iterator[tuple[int, bytes]]:
    """The automaton of each range that ``items``, in ascending order, fall into."""
    at = 0

    def place(item: tuple[Key, int]) -> int:
        nonlocal at
        while at < len(borders) and borders[at] <= item[0]:
            at += 1
        return at

    for found, part in groupby(items, place):
        yield found, pickle.dumps(Automaton(part))


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema)


SENT = pa.schema([("at", pa.int32()), ("asker", pa.int32()), ("automaton", pa.binary())])
SENT_SQL = "at int, asker int, automaton binary"


def _phrases(texts: DataFrame, held: Filter, borders: list[Key], least: int) -> DataFrame:
    """``(at, lang, phrase, n)`` of the phrases of two to four words that stand in all texts at least ``least`` times."""

    def send(shards: dict[bytes, Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards.values():
            yield from _batch(((at, 0, pickle.dumps(x)) for at, x in shard.automata(borders)), SENT).to_batches()

    schema = pa.schema([("at", pa.int32()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        summed = union(map(pickle.loads, table.column("automaton").to_pylist()), least)
        return _batch(((key[0].as_py(), k[0].decode(), b" ".join(k[1:]).decode(), n) for k, n in summed), schema)

    sent = texts.mapInArrow(_scan(held, Shard.add_phrases, send), SENT_SQL).repartition(len(borders) + 1, "at")
    return sent.groupBy("at").applyInArrow(unite, "at int, lang string, phrase string, n long")


def _borders(docs: DataFrame, places: int) -> list[Key]:
    """Phrases that cut all phrases into ranges of about equal size; frequent words are cut at their next words."""
    ranges = min(RANGES, 1 + places // RANGE)
    share = min(1.0, BORDER_TEXTS / max(1, docs.count()))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _texts(batches):
            words = words_and_breaks(texts)
            every = 1 + len(words) // (20 * len(texts))
            some = [pickle.dumps((lang, *pair)) for pair in zip(words[::every], words[1::every])]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["start"])

    some = sorted(pickle.loads(r.start) for r in docs.sample(share, 1).mapInArrow(starts, "start binary").collect())
    return sorted({some[i * len(some) // ranges] for i in range(1, ranges)}) if some else []


def _key(lang: str, phrase: str) -> Key:
    return (lang.encode(), *phrase.encode().split(b" "))


def _scored(counts: DataFrame, borders: list[Key]) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for all phrases of two or more words in ``counts``.

    Each range asks the ranges of its phrases' parts for their counts, every
    part once, so that a part of very many phrases is no hot key.
    """
    rows = lambda t: sorted((_key(g, p), n) for g, p, n in zip(*(t.column(c).to_pylist() for c in ("lang", "phrase", "n"))))
    cuts = lambda key: ((key[:k], (key[0], *key[k:])) for k in range(2, len(key)))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        parts = {part for phrase, _ in rows(table) for cut in cuts(phrase) for part in cut}
        return _batch(((at, key[0].as_py(), x) for at, x in _sliced([(p, 1) for p in sorted(parts)], borders)), SENT)

    def answer(table: pa.Table, asked: pa.Table) -> pa.Table:
        known, out = Automaton(rows(table)), []
        for asker, wanted in zip(asked.column("asker").to_pylist(), asked.column("automaton").to_pylist()):
            out.append((asker, 0, pickle.dumps(Automaton(pickle.loads(wanted).compose(known)))))
        return _batch(out, SENT)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string())] + [(c, pa.int64()) for c in ("a", "l", "r", "score")])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts, out = dict(union(map(pickle.loads, answers.column("automaton").to_pylist()))), []
        for key, a in rows(table):
            if len(key) > 2:
                sides = [(parts[first], parts[rest]) for first, rest in cuts(key)]
                left, right = min(sides, key=lambda s: 2_000_000 * a // sum(s))  # the first of equals
                out.append((key[0].decode(), b" ".join(key[1:]).decode(), a, left, right, 2_000_000 * a // (left + right)))
        return _batch(out, schema)

    tasks = len(borders) + 1
    by_range = lambda df: df.repartition(tasks, "at").groupBy("at")
    asked = by_range(counts).applyInArrow(ask, SENT_SQL)
    answers = by_range(counts).cogroup(by_range(asked)).applyInArrow(answer, SENT_SQL)
    return by_range(counts).cogroup(by_range(answers)).applyInArrow(
        score, "lang string, phrase string, a long, l long, r long, score long"
    )


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two to four words.

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; words
    are separated by spaces and tabs.  A phrase counts if it stands ``a >= least``
    times, overlaps included.  It is cut in two where the halves' counts ``l``
    and ``r`` give the lowest score, ``2000000 * a / (l + r)`` rounded down; the
    first of several such cuts holds.  Phrases inside a longer one that stands at
    least ``covered`` percent as often are dropped.  ``n`` is the number of all words of the language.

    All texts are read three times: for words, for hashes of pairs, and for
    phrases.  A phrase can't be frequent if a part isn't, so each pass counts
    only what is made of frequent parts.  Null texts are empty, a null language is
    ``und``, repeated rows count again, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_words, "lang string, phrase string, n long, hash long").groupBy("lang", "phrase")
    words = materialised(words.agg(F.sum("n").alias("n"), F.max("hash").alias("hash")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    frequent = words.where(F.col("n") >= least)
    borders = _borders(texts, words.agg(F.sum("n")).first()[0] or 0)
    pairs = materialised(_frequent_pairs(texts, Filter(frequent), least))
    phrases = _phrases(texts, Filter(pairs), borders, least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
            at = pa.array([bisect_right(borders, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([at, *batch.columns], ["at", *batch.schema.names])

    placed = frequent.drop("hash").mapInArrow(place, "at int, lang string, phrase string, n long")
    folder = work_dir(spark, "phrases")
    placed.unionByName(phrases).write.parquet(folder)
    counts = spark.read.parquet(folder)

    word = F.split("phrase", " ")
    inner = F.expr(
        "flatten(transform(sequence(2, size(w) - 1), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))"
    )
    covers = (
        counts.select("lang", "n", word.alias("w")).where("size(w) > 2")
        .select("lang", "n", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    kept = _scored(counts, borders).join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"
    )
