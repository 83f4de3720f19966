"""Encode and decode texts with a merge-type sentencepiece vocabulary."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.common import texts

SPACE = "▁"
#: Segments after which a worker starts a new memory; of the one before it keeps what is used again.
REMEMBERED = 400_000
#: Documents per output batch, so that a task holds the ids of few documents at once.
ROWS = 500


class Codec:
    """One vocabulary: merges adjacent symbols best score first, and remembers the segments it has seen."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, n = self.library, self.library.get_piece_size()
        special = {i for i in range(n) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.pieces = {lib.id_to_piece(i): i for i in range(n) if i not in special}
        self.ranks = {piece: -lib.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = lib.is_byte(self.bytes[0])
        self.prefix = lib.normalize("a")[:-1]
        # No piece crosses into a new word, so words can be merged one by one.
        self.by_word = self.prefix == SPACE and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, text: str) -> bytes:
        """Ids of a normalised segment.

        The agenda holds every adjacent pair of symbols that forms a piece,
        ordered by the piece's score and then from the left, as the places
        where its symbols start and end.  Merging a pair offers its new
        neighbours; entries whose symbols have changed since are stale and
        skipped.
        """
        ranks, n = self.ranks, len(text)
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # of the symbol that starts, or ends, at a place
        found = map(ranks.get, map(add, text, text[1:]))
        agenda = [(rank, i, i + 1, i + 2) for i, rank in enumerate(found) if rank is not None]
        heapify(agenda)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if end < n and (rank := ranks.get(text[start : ends[end]])) is not None:
                heappush(agenda, (rank, start, end, ends[end]))
            if start and (rank := ranks.get(text[starts[start] : end])) is not None:
                heappush(agenda, (rank, starts[start], start, end))
        ids: list[int] = []
        start = 0
        while start < n:
            symbol = text[start : ends[start]]
            start = ends[start]
            if (found := self.pieces.get(symbol)) is not None:
                ids.append(found)
            elif self.has_bytes:
                ids.extend(self.bytes[b] for b in symbol.encode())
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return array("i", ids).tobytes()

    def segments(self, text: str) -> list[str]:
        """Words of a normalised text, each without the one space mark that precedes it."""
        if not text:
            return []
        if not self.by_word:
            return [text.removeprefix(self.prefix)]
        if SPACE * 2 in text or text[-1] == SPACE:
            return [x[1:] for x in re.findall(f"{SPACE}+[^{SPACE}]*", text)]
        return text[1:].split(SPACE)

    def _learn(self, new: list[str]) -> None:
        """Merge new segments and check them against the library."""
        expected = self.library.encode([x.replace(SPACE, " ") for x in new], num_threads=1)
        for segment, right in zip(new, expected):
            ids = self.merge(self.prefix + segment)
            # The library gives an empty text no space mark, so a mark at a text's end can't be checked alone.
            if segment and ids != array("i", right).tobytes():
                raise ValueError(f"merging {segment!r} gives ids {array('i', ids).tolist()}, but the library gives {right}")
            self.known[segment] = ids

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers; segments new to this worker are checked against the library."""
        split = [self.segments(x) for x in self.library.normalize(batch)]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = set(chain.from_iterable(split)).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(list(missing - again))
        return [b"".join(map(self.known.__getitem__, x)) for x in split]


@lru_cache(maxsize=1)
def load(model: bytes) -> Codec:
    """The codec of a model file's content, kept for the worker's later tasks."""
    return Codec(model)


def encode_texts(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of whole texts, with ``decoded`` as the library decodes the ids if asked.

    Ids equal those of the sentencepiece library without begin and end marks.
    Null and empty texts have no ids and decode to an empty text; repeated
    rows are encoded alike; other columns are ignored.  The driver reads
    ``model_file`` and sends it to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = codec.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = np.frombuffer(b"".join(ids), np.int32)
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
                if decode:
                    texts_again = [codec.library.decode(np.frombuffer(x, np.int32).tolist()) for x in ids]
                    columns.append(pa.array(texts_again, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>" + ", decoded string" * decode)


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the comma-joined ids and of the decoded text."""
    encoded = encode_texts(docs, model_file, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
