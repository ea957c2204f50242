"""Harmonic packing of tokenised documents into fixed-length training sequences.

Lengths fall into reciprocal-capacity classes: class k holds pieces that fit k times into
a sequence but not k + 1 times. Every bin of class k takes exactly k pieces, so a worker
packs its own documents in one pass, with at most k - 1 waiting pieces a class and no
word with other workers.

Because documents may be cut, a piece much shorter than its class allows is cut down to
the next class's exact share (capacity // (k + 1)), and the rest goes on to a class of its
own; only pieces small enough to waste little stay whole. What is left waiting when a
worker's input ends is laid end to end into full sequences, and the last part of it into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
GPT2_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> Callable[[str], np.ndarray]:
    """Text to token ids, as the byte-level BPE ``tokenizer.json`` at this path defines.

    The file's ranks are run by tiktoken, which gives the same ids several times faster. It
    gives up on white space of many thousand characters; such texts take the slower way.
    """
    # Needed in tasks only.
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer")
    # Byte-level BPE writes each byte as a printable character: itself, or one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=GPT2_SPLIT, mergeable_ranks=ranks, special_tokens=special
    )
    slower = Tokenizer.from_file(tokenizer_path)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pieces_of(length: int, capacity: int, waste: float) -> Iterator[tuple[int, int, int]]:
    """Cuts a document: (start, length, class) of each piece, in order.

    A piece stays whole if a bin of its class then pads at most ``waste`` of its capacity,
    or if it is under a 32nd of it.
    """
    start = 0
    while length > start:
        rest = length - start
        if rest >= capacity:
            size, k = capacity, 1
        else:
            k = capacity // rest
            size = rest
            if k < 32 and capacity - k * rest > waste * capacity:
                size = capacity // (k + 1)
                k = capacity // size
        yield start, size, k
        start += size


class Packer:
    """One worker's bins. ``emit`` gets (pieces, sequence number); a piece is
    (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, waste: float, emit: Callable[[list, int], None]):
        self.capacity, self.waste, self.emit = capacity, waste, emit
        self.waiting: dict[int, list] = {}
        self.sequences = 0

    def _close(self, pieces: list) -> None:
        self.emit(pieces, self.sequences)
        self.sequences += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for start, size, k in pieces_of(len(ids), self.capacity, self.waste):
            bin_ = self.waiting.setdefault(k, [])
            bin_.append((doc_id, start, ids[start : start + size], len(ids)))
            if len(bin_) == k:
                self._close(self.waiting.pop(k))

    def finish(self) -> None:
        """Lays the waiting pieces end to end, cut where a sequence ends."""
        left = [piece for k in sorted(self.waiting) for piece in self.waiting[k]]
        self.waiting = {}
        total = sum(len(piece[2]) for piece in left)
        room, pieces = 0, []
        for doc_id, start, ids, doc_tokens in left:
            while len(ids):
                if not room:
                    room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, part, doc_tokens))
                start, room, total = start + len(part), room - len(part), total - len(part)
                if not room:
                    self._close(pieces)
                    pieces = []


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    waste: float = 0.01,
) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) placed in a sequence of at most ``capacity``.

    One row per piece: ``ids`` holds its token ids as little-endian 32-bit integers,
    ``start`` counts its document's tokens before it, ``offset`` is its place in the
    sequence. A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Repeated rows are packed each; a null doc_id stays null; an empty
    table gives no rows. Other columns are ignored. Sequence ids are unique, and a lost
    task that runs again packs its whole input again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        first_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def emit(pieces: list, sequence: int) -> None:
            offset = 0
            for doc_id, start, ids, doc_tokens in pieces:
                rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, first_id + sequence, offset))
                offset += len(ids)

        def written() -> pa.RecordBatch:
            columns = [*zip(*rows)] or [[]] * 7
            rows.clear()
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        packer = Packer(capacity, waste, emit)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                packer.add(doc_id.as_py(), ids)
                if len(rows) >= 5000:
                    yield written()
        packer.finish()
        yield written()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece lies, with a CRC-32 of its ids in place of the ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
