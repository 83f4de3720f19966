"""Passage dedup: remove every byte that a 50-byte string of an earlier document covers.

Documents are dealt into shards of a few megabytes.  Comparing all suffixes of
all shards would move fifty times the text, so a pass over the shards first
finds where repeats are possible at all:

1. In every 50-byte string, the 16-byte string with the smallest hash is its
   anchor.  Equal strings have equal anchors at equal places.  Each shard sends
   its distinct anchors to bins, and learns which of them other shards have too.
2. Around each repeated anchor, a shard sends the block that holds all 50-byte
   strings with that anchor to a bin.  There, suffix arrays with common
   prefixes find equal strings and the smallest document that has each.
3. The shards remove what an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.common import texts
from mallscope.llm.suffix_array import common_prefixes, suffix_array

WIDTH = 50
GRAM = 16
#: Places where a string can start relative to its anchor, less one.
REACH = WIDTH - GRAM
#: Bytes around an anchor that its strings can cover.
BLOCK = WIDTH + REACH
#: A byte that UTF-8 never uses: stands between documents and beyond their ends.
GAP = 0xFF
#: Text bytes of a shard; a longer document fills one alone.
SHARD_BYTES = 4_000_000
#: Blocks per suffix array.  Anchors with more are split by the strings around them.
ROWS = 20_000
#: Odd multipliers of the rolling and block hashes.
MIX = np.random.default_rng(50).integers(2**62, 2**63, 64, np.uint64) | np.uint64(1)


def _slide(values: np.ndarray, pick: np.ufunc, width: int) -> np.ndarray:
    """Smallest or largest of every ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in a text, and their keys."""
    places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    step = 1 << 15  # bytes that stay in the processor's cache
    for start in range(0, len(data), step):
        low = max(0, start - REACH)
        grams = data[low : start + step + REACH + GRAM - 1].astype(np.uint64) * MIX[0]
        for k in range(4):
            grams = grams[: -(1 << k)] * MIX[k + 1] + grams[1 << k :]
        if len(grams) <= REACH:
            break
        grams ^= grams >> np.uint64(31)
        least = np.zeros(len(grams) + REACH, np.uint64)
        least[REACH:-REACH] = _slide(grams, np.minimum, REACH + 1)
        chosen = np.flatnonzero(_slide(least, np.maximum, REACH + 1) == grams)
        chosen = chosen[(chosen + low >= start) & (chosen + low < start + step)]
        keys.append(grams[chosen] * MIX[5])  # smallest hashes are no even spread over bins
        places.append(chosen + low)
    return np.concatenate(places), np.concatenate(keys)


def block_hash(blocks: np.ndarray) -> np.ndarray:
    words = np.zeros((len(blocks), -(-blocks.shape[1] // 8) * 8), np.uint8)
    words[:, : blocks.shape[1]] = blocks
    words = words.view(np.uint64)
    total = np.zeros(len(blocks), np.uint64)
    for k in range(words.shape[1]):
        total = (total ^ words[:, k]) * MIX[10 + k]
        total ^= total >> np.uint64(29)
    return total


def equal_blocks(blocks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal blocks side by side, smallest document first, and where each kind starts in it."""
    hashes = block_hash(blocks)
    order = np.lexsort((docs, hashes))
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = np.flatnonzero(same)
    same[at] = (blocks[order[at + 1]] == blocks[order[at]]).all(axis=1)
    return order, np.flatnonzero(np.r_[True, ~same][: len(order)])


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Places where a new value starts in a sorted array."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])


class Shard:
    """The documents of one shard in ascending order of their ids, joined into one text."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id")
        self.docs = table.column("doc_id").to_numpy()
        parts = table.column("text").cast(pa.binary()).to_pylist()
        sizes = np.array([len(x) for x in parts], np.int64)
        self.ends = np.cumsum(sizes + 1) - 1 + BLOCK
        self.starts = self.ends - sizes
        gap = bytes([GAP])
        self.data = np.frombuffer(gap * BLOCK + gap.join(parts) + gap * BLOCK, np.uint8)
        places, keys = anchors(self.data)
        doc = np.searchsorted(self.starts, places, "right") - 1
        inside = (doc >= 0) & (places + GRAM <= self.ends[doc]) & (sizes[doc] >= WIDTH)
        places, keys, doc = places[inside], keys[inside], doc[inside]
        order = np.argsort(keys, kind="stable")
        self.places, self.keys, self.doc = places[order], keys[order], doc[order]
        self.first = group_starts(self.keys)
        self.counts = np.diff(np.r_[self.first, len(self.keys)])

    def pieces(self, replies: dict[int, np.ndarray], bins: int) -> np.ndarray:
        """For each anchor's place: over how many bins its blocks are spread; 0 if nothing else has the anchor."""
        known = np.concatenate([replies[b] for b in sorted(replies)]) if replies else np.zeros(0, np.uint16)
        several = np.maximum.reduceat(self.doc, self.first) > np.minimum.reduceat(self.doc, self.first) if len(self.doc) else np.zeros(0, bool)
        return np.repeat(np.maximum(known, several), self.counts)

    def repeated_blocks(self, pieces: np.ndarray) -> None:
        """Distinct blocks around repeated anchors, each with its first document."""
        use = pieces > 0
        self.at, self.owner = self.places[use], self.doc[use]
        view = np.lib.stride_tricks.sliding_window_view(self.data, BLOCK)
        blocks = view[self.at - REACH]
        low, high = self.starts[self.owner], self.ends[self.owner]
        cut = np.flatnonzero((self.at - REACH < low) | (self.at + WIDTH > high))  # reaches beyond its document
        columns = np.arange(BLOCK) + (self.at[cut] - REACH)[:, None]
        blocks[cut] = np.where((columns < low[cut, None]) | (columns >= high[cut, None]), GAP, blocks[cut])
        order, first = equal_blocks(blocks, self.owner)
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
        chosen = order[first]
        self.blocks, self.block_doc = blocks[chosen], self.owner[chosen]
        self.block_key, self.block_pieces = self.keys[use][chosen], pieces[use][chosen]

    def removed(self, masks: np.ndarray) -> np.ndarray:
        """Whether each byte is covered by a string of an earlier document; ``masks``: such strings of each block."""
        low = np.maximum(self.at - REACH, self.starts[self.owner])
        high = np.minimum(self.at, self.ends[self.owner] - WIDTH)
        later = self.docs[self.owner] > self.docs[self.block_doc[self.kind]]  # an earlier document of this shard has the same block
        change = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(change, low[later], 1)
        np.add.at(change, high[later] + 1, -1)
        starts = change.cumsum()[:-1] > 0
        row, bit = _bits(masks[self.kind[~later]]).nonzero()
        starts[self.at[~later][row] - REACH + bit] = True
        count = np.r_[np.zeros(WIDTH, np.int64), starts.cumsum()]
        return count[WIDTH:] > count[:-WIDTH]


def _bits(masks: np.ndarray) -> np.ndarray:
    """Matrix of the ``REACH + 1`` lowest bits."""
    return (masks[:, None] >> np.arange(REACH + 1, dtype=np.uint64)) & np.uint64(1)


def _valid(blocks: np.ndarray) -> np.ndarray:
    """Mask of the strings in each block that lie within the document."""
    gaps = np.zeros((len(blocks), BLOCK + 1), np.int16)
    np.cumsum(blocks == GAP, axis=1, out=gaps[:, 1:])
    whole = gaps[:, WIDTH:] == gaps[:, :-WIDTH]
    return (whole.astype(np.uint64) << np.arange(REACH + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def earlier_strings(blocks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each block, a mask of its strings that a block of an earlier document has too."""
    masks = np.zeros(len(blocks), np.uint64)
    if not len(blocks):
        return masks
    # Of equal blocks, all but those of the first document are covered.
    order, first = equal_blocks(blocks, docs)
    least = np.repeat(docs[order[first]], np.diff(np.r_[first, len(order)]))
    masks[order] = np.where(docs[order] > least, np.uint64(2 ** (REACH + 1) - 1), np.uint64(0))
    kinds = order[first]
    # Only different blocks around one anchor can share strings.
    anchor = block_hash(blocks[kinds, REACH : REACH + GRAM])
    by_anchor = np.argsort(anchor, kind="stable")
    sizes = np.diff(np.r_[group_starts(anchor[by_anchor]), len(anchor)])
    rivals = by_anchor[np.repeat(sizes > 1, sizes)]
    kinds, anchor = kinds[rivals], anchor[rivals]
    least_doc = np.empty((len(kinds), REACH + 1), np.int64)  # smallest document of each string
    shards = [slice(a, a + ROWS) for a in range(0, len(kinds), ROWS)]
    for rows in shards:
        least_doc[rows] = _least_docs(blocks[kinds[rows]], docs[kinds[rows]])
    for a, b in combinations(shards, 2):
        if anchor[b.start] == anchor[a.stop - 1]:
            _merge(blocks, kinds, anchor, least_doc, a, b)
    covered = (least_doc < docs[kinds, None]).astype(np.uint64) << np.arange(REACH + 1, dtype=np.uint64)
    found = np.zeros(len(blocks), np.uint64)
    found[kinds] = covered.sum(axis=1, dtype=np.uint64)
    return masks | found


def _least_docs(blocks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Smallest document of every string, by a suffix array over the blocks."""
    order, place = suffix_array(blocks)
    prefixes = common_prefixes(blocks, order, place, WIDTH)
    first = np.flatnonzero(prefixes < WIDTH)
    least = np.minimum.reduceat(docs[order // BLOCK], first)
    least = np.repeat(least, np.diff(np.r_[first, len(order)]))
    return least[place].reshape(len(blocks), BLOCK)[:, : REACH + 1]


def _merge(blocks, kinds, anchor, least_doc, a: slice, b: slice) -> None:
    """Look up the strings of one suffix array in another by binary search, around the anchor that both hold."""
    shared = anchor[b.start]
    rows = [np.arange(s.start, min(s.stop, len(kinds)))[anchor[s] == shared] for s in (a, b)]
    strings = []
    for r in rows:
        view = np.lib.stride_tricks.sliding_window_view(blocks[kinds[r]], WIDTH, axis=1)
        strings.append(np.ascontiguousarray(view).reshape(-1, WIDTH).view(f"S{WIDTH}").ravel())
    order = np.argsort(strings[1], kind="stable")
    at = np.minimum(np.searchsorted(strings[1], strings[0], sorter=order), len(order) - 1)
    same = np.flatnonzero(strings[1][order[at]] == strings[0])
    one, two = least_doc[rows[0]].ravel(), least_doc[rows[1]].ravel()
    # Equal strings of the second array all carry the same smallest document.
    one[same] = np.minimum(one[same], two[order[at[same]]])
    back = np.argsort(strings[0], kind="stable")
    at = np.minimum(np.searchsorted(strings[0], strings[1], sorter=back), len(back) - 1)
    same = np.flatnonzero(strings[0][back[at]] == strings[1])
    two[same] = np.minimum(two[same], one[back[at[same]]])
    least_doc[rows[0]], least_doc[rows[1]] = one.reshape(-1, REACH + 1), two.reshape(-1, REACH + 1)


def _bin_slices(keys: np.ndarray, bins: int) -> Iterator[tuple[int, slice]]:
    """Bins of sorted keys, each with its part of the array."""
    numbers = (keys >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    first = group_starts(numbers)
    for a, b in zip(first, np.r_[first[1:], len(keys)]):
        yield int(numbers[a]), slice(a, b)


ROWS_SCHEMA = pa.schema([("bin", pa.int64()), ("shard", pa.int64()), ("step", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])
SQL_SCHEMA = "bin long, shard long, step long, a binary, b binary, c binary"


def _row(number: int, shard: int, step: int, *values: np.ndarray) -> dict:
    return {"bin": number, "shard": shard, "step": step} | {k: v.tobytes() for k, v in zip("abc", values)}


def _send_anchors(bins: int):
    def run(table: pa.Table) -> pa.Table:
        shard = Shard(table)
        number, keys = table.column("shard")[0].as_py(), shard.keys[shard.first]
        counts = np.minimum(shard.counts, 65535).astype(np.uint16)
        rows = [_row(b, number, 1, keys[s], counts[s]) for b, s in _bin_slices(keys, bins)]
        return pa.Table.from_pylist(rows, ROWS_SCHEMA)

    return run


def _match_anchors(table: pa.Table) -> pa.Table:
    """Tell each shard which of its anchors other shards have, and over how many bins to spread their blocks."""
    rows = table.to_pylist()
    keys = [np.frombuffer(r["a"], np.uint64) for r in rows]
    merged = np.unique(np.concatenate(keys))
    shards, total = np.zeros(len(merged), np.int64), np.zeros(len(merged), np.int64)
    places = [np.searchsorted(merged, k) for k in keys]
    for at, row in zip(places, rows):
        shards[at] += 1
        total[at] += np.frombuffer(row["b"], np.uint16)
    pieces = np.where(shards > 1, np.minimum(1 + total // ROWS, 65535), 0).astype(np.uint16)
    return pa.Table.from_pylist([_row(r["bin"], r["shard"], 1, pieces[at]) for r, at in zip(rows, places)], ROWS_SCHEMA)


def _replies(table: pa.Table, step: int) -> dict[int, bytes]:
    return {r["bin"]: r["a"] for r in table.to_pylist() if r["step"] == step}


def _with_blocks(docs: pa.Table, replies: pa.Table, bins: int) -> tuple[Shard, np.ndarray, np.ndarray, np.ndarray]:
    """A shard with its repeated blocks; and of each block sent: its bin, its place and the mask of strings asked for."""
    shard = Shard(docs)
    known = {b: np.frombuffer(a, np.uint16) for b, a in _replies(replies, 1).items()}
    shard.repeated_blocks(shard.pieces(known, bins))
    valid, pieces = _valid(shard.blocks), shard.block_pieces
    home = ((shard.block_key >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    plain = np.flatnonzero(pieces == 1)
    sent = [(home[plain], plain, valid[plain])]
    hot = np.flatnonzero(pieces > 1)
    if len(hot):  # each of a hot anchor's strings goes to a bin of its own choice
        view = np.lib.stride_tricks.sliding_window_view(shard.blocks[hot], WIDTH, axis=1)
        hashes = block_hash(np.ascontiguousarray(view).reshape(-1, WIDTH)).reshape(len(hot), -1)
        target = (home[hot, None] + (hashes % pieces[hot, None].astype(np.uint64)).astype(np.int64)) % bins
        for number in np.unique(target):
            mask = ((target == number).astype(np.uint64) << np.arange(REACH + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            some = np.flatnonzero(mask & valid[hot])
            sent.append((np.full(len(some), number), hot[some], (mask & valid[hot])[some]))
    number, place, mask = (np.concatenate(x) for x in zip(*sent))
    order = np.argsort(number, kind="stable")
    return shard, number[order], place[order], mask[order]


def _parts(number: np.ndarray) -> Iterator[tuple[int, slice]]:
    first = group_starts(number)
    for a, b in zip(first, np.r_[first[1:], len(number)]):
        yield int(number[a]), slice(a, b)


def _send_blocks(bins: int):
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return ROWS_SCHEMA.empty_table()
        shard, number, place, _ = _with_blocks(docs, replies, bins)
        own = docs.column("shard")[0].as_py()
        first = shard.docs[shard.block_doc]
        rows = [_row(b, own, 2, shard.blocks[place[s]], first[place[s]]) for b, s in _parts(number)]
        rows += replies.to_pylist()  # the last step needs them again
        return pa.Table.from_pylist(rows, ROWS_SCHEMA)

    return run


def _match_blocks(table: pa.Table) -> pa.Table:
    """Tell each shard which strings of its blocks an earlier document has."""
    rows = [r for r in table.to_pylist() if r["step"] == 2]
    passed = table.filter(pa.compute.equal(table.column("step"), 1)).cast(ROWS_SCHEMA)
    if not rows:
        return passed
    blocks = np.concatenate([np.frombuffer(r["a"], np.uint8).reshape(-1, BLOCK) for r in rows])
    docs = np.concatenate([np.frombuffer(r["b"], np.int64) for r in rows])
    masks = np.split(earlier_strings(blocks, docs), np.cumsum([len(r["b"]) // 8 for r in rows])[:-1])
    found = pa.Table.from_pylist([_row(r["bin"], r["shard"], 2, m) for r, m in zip(rows, masks)], ROWS_SCHEMA)
    return pa.concat_tables([passed, found])


RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("kept", pa.binary())])


def _remove(bins: int):
    def run(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return RESULT.empty_table()
        shard, _, place, asked = _with_blocks(docs, replies, bins)
        masks = np.zeros(len(shard.blocks), np.uint64)
        answers = _replies(replies, 2)
        if answers:
            found = np.concatenate([np.frombuffer(answers[b], np.uint64) for b in sorted(answers)])
            np.bitwise_or.at(masks, place, found & asked)
        removed = shard.removed(masks)
        rows = []
        for doc, a, b in zip(shard.docs.tolist(), shard.starts.tolist(), shard.ends.tolist()):
            gone = removed[a:b]
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False].view(np.int8)))
            kept = shard.data[a:b][~gone] if len(edges) else shard.data[a:b]
            rows.append({"doc_id": doc, "n_bytes": b - a, "starts": edges[::2], "ends": edges[1::2], "kept": kept.tobytes()})
        return pa.Table.from_pylist(rows, RESULT)

    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller ``doc_id``.

    Whole texts count, as UTF-8 bytes, and strings are judged on the input, not
    on what is left.  Returns ``doc_id``, ``n_bytes``, ``starts`` and ``ends``
    of the removed runs, and ``kept``, the remaining bytes, which may cut a
    character in two.  Null texts are empty; rows without a ``doc_id`` are left
    out; rows that repeat a ``doc_id`` don't shorten each other.
    """
    docs = texts(docs).where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    by_shard = dealt.groupBy("shard")
    sent = by_shard.applyInArrow(_send_anchors(shards), SQL_SCHEMA)
    known = sent.groupBy("bin").applyInArrow(_match_anchors, SQL_SCHEMA)
    blocks = by_shard.cogroup(known.groupBy("shard")).applyInArrow(_send_blocks(shards), SQL_SCHEMA)
    covered = blocks.groupBy("bin").applyInArrow(_match_blocks, SQL_SCHEMA)
    result = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"
    return by_shard.cogroup(covered.groupBy("shard")).applyInArrow(_remove(shards), result)


def removal_digests(found: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs, and SHA-256 of the remaining bytes."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
