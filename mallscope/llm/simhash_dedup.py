"""SimHash near-dedup: tiled exact comparison of 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.common import connected_components, materialised, texts
from mallscope.llm.links import merge_roots

#: A fingerprint's tile is given by the population counts of its four 16-bit parts.
PARTS = 4
#: Fingerprints of one tile that a task compares at once; larger tiles are split.
TILE = 8192


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of a lower-cased text (A to Z only) as an unsigned 64-bit number.

    A bit is set if it is set in over half the XXH64 values of the text's word
    shingles, repeats included.  A shorter text is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    spans = zip(starts, ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined) + 1)]
    hashes = b"".join([digest(joined[a : b - 1], seed) for a, b in spans])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)``: every document's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x, shingle) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.mapInArrow(run, "doc_id long, bits long")


def _compare(radius: int):
    """Task that compares the two tiles of each row and yields links that connect what belongs together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (batch.column(c)[row].values for c in ("tile", "other"))
                a, b = (x.field("bits").to_numpy().view(np.uint64) for x in (left, right))
                docs = np.concatenate([x.field("doc").to_numpy() for x in (left, right)])
                root = np.arange(len(docs))
                for start in range(0, len(a), 128):
                    near = np.bitwise_count(a[start : start + 128, None] ^ b) <= radius
                    i, j = near.nonzero()
                    root = merge_roots(root, i + start, j + len(a))
                linked = docs != docs[root]
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[root[linked]])], ["a", "b"])

    return run


def near_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` document ids that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints.  Those within the radius differ by
    no more in the population counts of their parts, summed over the parts; all
    other pairs of tiles are skipped.  A tile with more than ``TILE``
    fingerprints is split, and every two of its pieces meet in one task.
    """
    part = 64 // PARTS
    counts = [F.bit_count(F.shiftrightunsigned(F.shiftleft("bits", part * k), 64 - part)) for k in range(PARTS)]
    tiled = prints.select("doc", "bits", sum((c * 17**k for k, c in enumerate(counts)), F.lit(0)).alias("key"))
    sizes = tiled.groupBy("key").agg(F.ceil(F.count("key") / TILE).alias("pieces"))  # 17 ** PARTS rows at most
    piece = F.pmod(F.xxhash64("bits"), "pieces").alias("piece")
    tiles = materialised(
        tiled.join(F.broadcast(sizes), "key")
        .groupBy("key", piece)
        .agg(F.collect_list(F.struct("doc", "bits")).alias("tile"))
    )
    near = [x for x in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, x)) <= radius]
    # Of two opposite steps one is enough; a step can't leave the range of counts unnoticed, as no tile lies there.
    steps = [sum(d * 17**k for k, d in enumerate(x)) for x in near]
    steps = F.array(*[F.lit(s) for s in sorted({s for s in steps if s >= 0})])
    left = tiles.select(F.col("key").alias("own"), F.col("piece").alias("own_piece"), "tile", F.explode(steps).alias("step"))
    right = tiles.select("key", "piece", F.col("tile").alias("other"))
    pairs = left.join(right, F.col("own") + F.col("step") == F.col("key")).where("step > 0 or own_piece <= piece")
    return pairs.select("tile", "other").mapInArrow(_compare(radius), "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: near copies share the smallest reachable ``doc_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    all such links count, over whole texts.  Equal fingerprints are compared
    once, so large groups of copies cost no more than one document.  Null and
    empty texts have fingerprint 0 and link like any other; repeated rows are
    judged alike; rows without a ``doc_id`` are left out.
    """
    prints = materialised(fingerprints(texts(docs).where("doc_id is not null"), shingle))
    distinct = materialised(prints.groupBy("bits").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(near_pairs(distinct, radius))
    named = distinct.join(groups, F.col("doc") == F.col("id"), "left").select(
        "bits", F.coalesce("component_id", "doc").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns."""
    first = simhash_groups(docs, shingle, radius).where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(first, F.col("row.doc_id") == F.col("first"), "left_semi").select("row.*")
