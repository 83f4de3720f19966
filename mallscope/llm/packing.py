"""Packing: fill training sequences of a fixed length with whole documents, leaving as little room as possible."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.common import sized_broadcast, texts, work_dir
from mallscope.llm.token_files import load

#: Documents per output batch, so that a task holds the tokens of few documents at once.
ROWS = 1000
PIECES = "doc_id long, piece int, start long, length int, tokens binary, part int, place long"


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """Copies of each available length whose sum comes as close to ``room`` as any choice of pieces does.

    Bit ``s`` of ``reach[i]`` tells whether some choice among the first ``i``
    lengths adds up to ``s``.  Lengths are taken from the longest down and only
    until the room can be filled, so of equally full choices one with long
    pieces wins, and short ones are kept for later gaps.
    """
    lengths, reach, mask = [], [1], (2 << room) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        bits, left, copies = reach[-1], min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            bits |= bits << copies * length & mask
            left, copies = left - copies, 2 * copies
        lengths.append(length)
        reach.append(bits)
        if bits >> room:
            break
    total, chosen = reach[-1].bit_length() - 1, {}
    for length, before in zip(reversed(lengths), reversed(reach[:-1])):
        copies = 0
        while not before >> total & 1:
            copies, total = copies + 1, total - length
        if copies:
            chosen[length] = copies
    return chosen


def fill_sequences(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Places for pieces, of which ``counts`` gives the number per length, in sequences of ``size`` tokens.

    Each sequence takes the longest piece left and the fullest combination of
    others beside it (minimum bin slack).  A combination is repeated while its
    pieces last, so the work depends on the number of different lengths and
    hardly on the number of pieces.  With all pieces numbered from 0 by rising
    length, the rows ``(number, sequence, offset)`` say where runs of pieces
    start to go: each next piece of a run goes to the next sequence.
    """
    left = {length: n for length, n in counts.items() if n}
    number = dict(zip(sorted(left), np.cumsum([0, *(left[x] for x in sorted(left))]).tolist()))
    sequence, runs = 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, size - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            for _ in range(copies):
                runs.append((number[length], sequence, offset))
                number[length] += times
                offset += length
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _cut(config: str, size: int, end: bytes):
    """Task that encodes documents, cuts them into pieces and numbers the pieces of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = load(config), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                some, rows = batch.slice(first, ROWS), []
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    ids += end
                    # Only the first piece of a long document may be shorter.
                    cuts = [0, *range(len(ids) % (4 * size) or 4 * size, len(ids) + 1, 4 * size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        length = (b - a) // 4
                        rows.append((doc_id, piece, a // 4, length, ids[a:b], part, seen[length]))
                        seen[length] += 1
                if rows:
                    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                    names = [x.split()[0] for x in PIECES.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024) -> DataFrame:
    """Encode documents, end each with ``end_id``, and pack them into as few sequences of ``size`` tokens as found.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``tokens`` (little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``, where it begins there.
    Pieces stand side by side from offset 0.  Only documents longer than a
    sequence are cut, into full pieces after a first one that may be shorter.

    Which lengths share a sequence depends only on the number of pieces of
    each length, at most ``size`` numbers, so that is planned on the driver by
    :func:`fill_sequences`; tasks then place their own pieces.  Null and empty
    texts hold only ``end_id``; repeated rows and rows without a ``doc_id`` are
    packed like all others; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    folder = work_dir(spark, "pieces")
    texts(docs).mapInArrow(_cut(config, size, struct.pack("<I", end_id)), PIECES).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)

    per_part = pieces.groupBy("length", "part").agg(F.count("length").alias("n"))
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # up to ``size`` rows
    runs = fill_sequences(counts, size)
    shorter = np.cumsum([0, *(counts.get(x, 0) for x in range(size + 1))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = shorter[batch.column("length").to_numpy()] + batch.column("before").to_numpy() + batch.column("place").to_numpy()
            run = runs[np.searchsorted(runs[:, 0], number, side="right") - 1]
            columns = [*batch.columns[:5], pa.array(run[:, 1] + number - run[:, 0]), pa.array(run[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(sized_broadcast(before), ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "tokens", "before", "place"]
    schema = "doc_id long, piece int, start long, length int, tokens binary, sequence_id long, offset long"
    return numbered.select(*columns).mapInArrow(place, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, tokens, doc_ids)`` of packed pieces: whole training sequences, in the order of their pieces."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("tokens").alias("tokens"))))
    joined = pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
    return joined.select("sequence_id", F.unhex(F.array_join("parts.tokens", "")).alias("tokens"), F.col("parts.doc_id").alias("doc_ids"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece went, with the CRC-32 of its tokens' bytes in place of the tokens."""
    return pieces.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "sequence_id", "offset",
    )
