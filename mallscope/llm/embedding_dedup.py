"""Embedding near-dedup: links between vectors of high cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.common import connected_components, materialised, sized_broadcast
from mallscope.llm.links import merge_roots

#: Vectors of one bucket that a task compares at once; larger buckets are split.
TILE = 2048
#: Vectors per bucket to aim for.
BUCKET = 64
#: Confidence of the inner-product estimates in standard deviations.
SIGMAS = 6.0


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; the largest component goes first, so nothing overflows."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def code(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of unit vectors, and each code's inner product with its vector, which corrects estimates."""
    turned = vectors @ rotation(vectors.shape[1], 0)
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def buckets(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each table, ``bits`` signs of rotated coordinates as one number."""
    size = vectors.shape[1]
    turns = ceil(bits * tables / size)
    signs = np.hstack([vectors @ rotation(size, 1 + t) for t in range(turns)])[:, : bits * tables] >= 0
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def tables_needed(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per bucket key, and tables so that a pair at the threshold shares a bucket with this chance."""
    bits = max(1, ceil(log2(max(count, 2) / BUCKET)))
    return bits, ceil(log(1 - recall) / log(1 - (1 - acos(threshold) / pi) ** bits))


class Tile:
    """Vectors of one bucket, with what the comparison needs."""

    def __init__(self, table: pa.Table):
        column = lambda name: table.column(name).combine_chunks()
        self.doc, self.copies = column("doc").to_numpy(), column("copies").to_numpy()
        self.side, self.factor = column("side").to_numpy(), column("factor").to_numpy()
        self.vectors = unit(column("embedding").values.to_numpy(zero_copy_only=False).reshape(len(self.doc), -1))
        self.keys = column("keys").values.to_numpy().reshape(len(self.doc), -1)
        packed = np.frombuffer(b"".join(column("code").to_pylist()), np.uint8).reshape(len(self.doc), -1)
        size = self.vectors.shape[1]
        self.codes = (2.0 * np.unpackbits(packed, axis=1, count=size) - 1).astype(np.float32) / np.float32(np.sqrt(size))

    def links(self, threshold: float, table: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places with at least the threshold's cosine that no earlier table has brought together."""
        size = self.vectors.shape[1]
        turned = (self.vectors @ rotation(size, 0)).astype(np.float32)
        spread = np.sqrt(np.maximum(1 - self.factor**2, 0) / max(size - 1, 1)) / self.factor
        least = (threshold - SIGMAS * spread) * self.factor - 1e-5
        halves = self.side.any()
        for start in range(0, len(self.doc), 256):
            rows = slice(start, start + 256)
            near = self.codes[rows] @ turned.T >= least[rows, None]
            i, j = near.nonzero()
            i += start
            use = (self.side[i] == 0) & (self.side[j] == 1) if halves else i < j
            i, j = i[use], j[use]
            exact = np.einsum("ij,ij->i", self.vectors[i], self.vectors[j]) >= threshold
            i, j = i[exact], j[exact]
            for earlier in range(table):
                new = self.keys[i, earlier] != self.keys[j, earlier]
                i, j = i[new], j[new]
            yield i, j


def _compare(threshold: float):
    """Task over rows sorted by tile: yields each vector's new links and one other vector it belongs with."""
    place = ["number", "key", "size", "low", "high"]

    def found(table: pa.Table) -> pa.RecordBatch:
        tile = Tile(table)
        links, root = np.zeros(len(tile.doc), np.int64), np.arange(len(tile.doc))
        for i, j in tile.links(threshold, table.column("number")[0].as_py()):
            np.add.at(links, i, tile.copies[j])
            np.add.at(links, j, tile.copies[i])
            root = merge_roots(root, i, j)
        some = links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(tile.doc[some]), pa.array(links[some]), pa.array(tile.doc[root[some]])], ["doc", "links", "with"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = np.stack([batch.column(c).to_numpy() for c in place])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(a, b - a)
                if waiting and any(waiting[-1].column(c)[-1] != part.column(c)[0] for c in place):
                    yield found(pa.concat_tables(waiting))
                    waiting = []
                waiting.append(part)
        if waiting:
            yield found(pa.concat_tables(waiting))

    return run


def _keyed(bits: int, tables: int):
    """Task that adds code, correction factor and bucket keys to distinct vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
                vectors = unit(flat.reshape(part.num_rows, size))
                codes, factors = code(vectors)
                keys = buckets(vectors, bits, tables)
                columns = [*part.columns, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(factors)]
                columns.append(pa.array(list(keys), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "code", "factor", "keys"])

    return run


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: link vectors whose cosine reaches the threshold.

    Equal vectors are compared once.  Vectors meet in buckets of several
    tables, keyed by signs of randomly rotated coordinates; ``recall`` is the
    chance that a pair exactly at the threshold meets, and closer pairs meet
    more surely.  Within a bucket, stored binary codes with correction factors
    give unbiased estimates of all inner products, and only pairs whose
    confidence bound reaches the threshold are recomputed from the vectors in
    double precision.  Each link is counted in the first table that finds it.
    Buckets beyond ``TILE`` vectors are split, and every two pieces meet.

    Null and zero vectors and vectors with null or non-finite components link
    with nothing, as do vectors of different lengths.  Other columns are ignored.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~bad & F.exists(value, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))).alias("same"),
        "embedding",
    )
    distinct = materialised(
        rows.where("same is not null and vec_id is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("doc"), F.count("same").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )
    bits, tables = tables_needed(distinct.count(), threshold, recall)
    held = distinct.select("doc", "copies", "size", F.col("embedding").cast("array<double>").alias("embedding"))
    schema = "doc long, copies long, size int, embedding array<double>, code binary, factor double, keys array<long>"
    keyed = materialised(held.mapInArrow(_keyed(bits, tables), schema))
    spread = keyed.select("*", F.posexplode("keys").alias("number", "key"))
    bucket = ["number", "key", "size"]
    large = materialised(
        spread.groupBy(*bucket).agg(F.ceil(F.count("key") / TILE).alias("pieces")).where("pieces > 1")
    )
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("doc"), pieces)
    tiles = (
        spread.join(sized_broadcast(large), bucket, "left")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
        .select(
            *[c for c in spread.columns],
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
        .repartition(*bucket, "low", "high")
        .sortWithinPartitions(*bucket, "low", "high")
    )
    found = materialised(tiles.mapInArrow(_compare(threshold), "doc long, links long, with long"))
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "doc", "with")
    named = (
        distinct.select("same", "doc", "copies")
        .join(counts, "doc", "left")
        .join(groups, F.col("doc") == F.col("id"), "left")
        .select(
            "same",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "doc").alias("component_id"),
        )
    )
    joined = rows.select("vec_id", "same").join(named, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
