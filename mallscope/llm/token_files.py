"""Token-id files: compressed frames that can be read one by one, and a table of all frames."""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mallscope.llm.common import texts

#: Ids per frame before it is closed; a longer document fills a frame alone.
FRAME_IDS = 250_000
#: Frames that one task reads, of about a megabyte each.
FRAMES_PER_TASK = 64
#: Characters of text parts whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 8_000_000
#: Magic numbers of the public seekable format for zstandard: skippable frame, and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAMES = "path string, frame long, at long, size long, first_doc long, last_doc long, n_tokens long"

#: White space with the word after it, and full stops and commas that end a word, so that a word is learned
#: once however it ends.  The byte-level split always cuts at these places.  Separators 1C to 1F are white
#: space to Python, but not to the tokenizers library.
PART = re.compile(
    r"(?<=[^\W_])[.,]+(?=[^\S\x1C-\x1F]|\Z)|[^\S\x1C-\x1F]*(?:[^\W_]+(?=[.,\s])|[\S\x1C-\x1F]+)|\s+"
)
#: Parts that can stand one after another in a text without a change of their tokens.
JOINABLE = re.compile(r"[^\S\x1C-\x1F].*\S", re.DOTALL)


class WordEncoder:
    """Encodes texts word by word with the tokenizers library and remembers each word's ids."""

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        size = self.tokenizer.get_vocab_size()
        # In a byte-level vocabulary, every character of a token stands for one byte.
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():  # these are spelled as in the text
            self.n_bytes[i] = len(token.content.encode())
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: list[str]) -> None:
        """Ids of new parts: those that can follow each other are encoded as one text and told apart by their bytes."""
        joinable = [x for x in parts if JOINABLE.fullmatch(x)]
        for part in set(parts).difference(joinable):
            self.known[part] = self._ids(part).tobytes()
        for start in range(0, len(joinable), 1000):
            some = joinable[start : start + 1000]
            ids = self._ids("".join(some))
            ends = np.searchsorted(self.n_bytes[ids].cumsum(), np.cumsum([len(x.encode()) for x in some])) + 1
            data, places = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(some, [data[a:b] for a, b in zip([0, *places], places)]))
        self.held += sum(map(len, parts))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        split = [PART.findall(x) for x in batch]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        self._learn(list(set(chain.from_iterable(split)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, x)) for x in split]


@lru_cache(maxsize=1)
def load(config: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept for the worker's later tasks."""
    return WordEncoder(config)


def pack(docs: list[tuple[int, bytes]]) -> bytes:
    """Content of a frame: number of documents, their ids, their token counts, all tokens."""
    heads = np.array([[d for d, _ in docs], [len(x) // 4 for _, x in docs]], "<i8")
    return struct.pack("<q", len(docs)) + heads.tobytes() + b"".join(x for _, x in docs)


def unpack(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Documents of a frame, with their tokens."""
    (n,) = struct.unpack_from("<q", content)
    ids, counts = np.frombuffer(content, "<i8", 2 * n, 8).reshape(2, n)
    tokens = np.frombuffer(content, "<u4", offset=8 + 16 * n)
    yield from zip(ids.tolist(), np.split(tokens, counts.cumsum()[:-1]))


def write_file(path: str, docs: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
    """Write a token file and yield a row for each frame.

    Frames are independent and carry a checksum of their own.  The seek table
    at the end lists their compressed and full sizes and checksums.
    """
    system, name = pa.fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    packer, table, at, waiting = zstandard.ZstdCompressor(level=3, write_checksum=True), [], 0, []
    with system.open_output_stream(name, compression=None) as out:

        def frame() -> dict:
            nonlocal at
            content = pack(waiting)
            data = packer.compress(content)
            out.write(data)
            table.append(struct.pack("<III", len(data), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            row = {"path": path, "frame": len(table) - 1, "at": at, "size": len(data)}
            row |= {"first_doc": waiting[0][0], "last_doc": waiting[-1][0], "n_tokens": sum(len(x) for _, x in waiting) // 4}
            at += len(data)
            waiting.clear()
            return row

        held = 0
        for doc in docs:
            if waiting and held + len(doc[1]) > 4 * FRAME_IDS:
                yield frame()
                held = 0
            waiting.append(doc)
            held += len(doc[1])
        if waiting:
            yield frame()
        out.write(struct.pack("<II", SKIPPABLE, 12 * len(table) + 9) + b"".join(table))
        out.write(struct.pack("<IBI", len(table), 0x80, SEEKABLE))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode all documents into token files under ``folder``, in ascending ``doc_id`` order.

    Returns the table of frames, which is also written to ``folder``: path,
    place and size, first and last document, number of tokens and ``start``,
    the number of tokens in all frames before.  Files of lost or repeated
    attempts are not in the table.  Null and empty texts hold only ``end_id``;
    rows without a ``doc_id`` have no place in the order and are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        config = file.read()
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(config)

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    ids = encoder.encode(part.column("text").to_pylist())
                    yield from ((d, x + end) for d, x in zip(part.column("doc_id").to_pylist(), ids))

        first = next(docs_of_task := encoded(), None)
        if first:
            rows = list(write_file(f"{folder}/tokens/{uuid.uuid4().hex}.zst", chain([first], docs_of_task)))
            yield pa.RecordBatch.from_pylist(rows)

    ordered = texts(docs).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FRAMES).write.parquet(f"{folder}/frames")
    return read_frames(docs.sparkSession, folder)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The table of frames under ``folder``, with the number of tokens before each."""
    frames = spark.read.schema(FRAMES).parquet(f"{folder}/frames")
    before = Window.orderBy("file_first", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = frames.groupBy("path").agg(F.min("first_doc").alias("file_first"), F.sum("n_tokens").alias("n"))
    files = files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("path").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    inside = frames.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return inside.join(files, "path").withColumn("start", F.col("before") + F.col("inside")).drop("before", "inside")


def read_tokens(frames: DataFrame) -> DataFrame:
    """``(doc_id, start, tokens)`` of the documents in the given frames; only those are read and decompressed.

    ``tokens`` are little-endian unsigned 32-bit integers.  To read some
    documents, filter the frames by ``first_doc`` and ``last_doc`` first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                system, name = pa.fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    content = unpacker.decompress(file.read_at(row["size"], row["at"]))
                ids, tokens = zip(*unpack(content))
                lengths = np.array([len(x) for x in tokens], np.int64)
                starts = row["start"] + lengths.cumsum() - lengths
                columns = [pa.array(ids, pa.int64()), pa.array(starts), pa.array([x.tobytes() for x in tokens], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "tokens"])

    # Rows of frames are too small for adaptive execution to see the work behind them, so the number of tasks is set.
    tasks = 1 + frames.count() // FRAMES_PER_TASK
    placed = frames.select("path", "at", "size", "start").repartition(tasks, "path", "at")
    return placed.mapInArrow(run, "doc_id long, start long, tokens binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document: place and number of its tokens, and the CRC-32 of their bytes."""
    count = (F.octet_length("tokens") / 4).cast("long")
    return tokens.select("doc_id", "start", count.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
