"""Token ids from a SentencePiece model, with the bytes of the original text that each token stands for.

A text is first normalised: the model's character map replaces the longest sequence that starts at
each place, and spaces become visible marks.  For every normalised byte the original place is kept.
The normalised text is then encoded, and each piece is projected back to original bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from regiscope.llm.shingles import text_buffer
from regiscope.llm.staging import text_chunks

MARK = "▁"  # stands for a space
MARK_BYTES = np.frombuffer(MARK.encode(), np.uint8)
#: Bytes of one text that are turned into arrays at a time.
WINDOW = 1 << 20


class CharacterMap:
    """The compiled map from character sequences to replacements: a double-array trie and its strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64) if compiled else np.zeros(0, np.int64)
        self.strings = compiled[4 + size :]

    @staticmethod
    def children(unit: np.ndarray) -> np.ndarray:
        """How far a node's children lie from it."""
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and replacements' places of the longest mapped sequence at each place that has one."""
        end, value = np.zeros((2, len(data)), np.int64)
        at = np.arange(len(data) if len(self.trie) else 0)
        node = np.full(len(at), self.children(self.trie[0]) if len(self.trie) else 0)
        length = 0
        while len(at):
            byte = data[at + length]
            node = node ^ byte
            unit = self.trie[node]
            goes_on = (unit & 0x800000FF) == byte
            at, unit = at[goes_on], unit[goes_on]
            node = node[goes_on] ^ self.children(unit)
            length += 1
            full = (unit & 256) > 0
            end[at[full]] = at[full] + length
            value[at[full]] = self.trie[node[full]] & 0x7FFFFFFF
            inside = at + length < len(data)
            at, node = at[inside], node[inside]
        starts = np.flatnonzero(end)
        return starts, end[starts], value[starts]

    def apply(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mapped bytes, and where each of them comes from."""
        parts, origins, done = [], [], 0
        for start, end, value in zip(*(x.tolist() for x in self.longest(data)), strict=True):
            if start >= done:
                new = np.frombuffer(self.strings[value : self.strings.index(b"\0", value)], np.uint8)
                parts += [data[done:start], new]
                origins += [np.arange(done, start), np.full(len(new), start)]
                done = end
        if not parts:
            return data, np.arange(len(data))
        return np.concatenate([*parts, data[done:]]), np.concatenate([*origins, np.arange(done, len(data))])

    def windows(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of about ``WINDOW`` bytes; each but the first starts at a space after a letter or digit.

        No mapped sequence crosses from one stretch to the next, so each can be normalised on its own.
        """
        start, step = 0, WINDOW
        while len(data) - start > step:
            near = data[start + step - WINDOW // 2 : start + step]
            before = near[:-1] | 32
            cuts = np.flatnonzero((near[1:] == 32) & (((before >= 97) & (before <= 122)) | ((near[:-1] >= 48) & (near[:-1] <= 57)))) + 1
            held = np.zeros(len(near) + 1, np.int64)
            starts, ends, _ = self.longest(near)
            np.add.at(held, starts, 1)
            np.add.at(held, ends, -1)
            cuts = cuts[np.cumsum(held)[cuts - 1] == 0]
            if not len(cuts):
                step += WINDOW // 2
                continue
            end = start + step - WINDOW // 2 + int(cuts[-1])
            yield start, end
            start, step = end, WINDOW
        yield start, len(data)


class PieceEncoder:
    """Encodes texts as the SentencePiece library does, keeping track of the original bytes."""

    def __init__(self, model: bytes):
        proto = ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        texts = [p.piece for p in proto.pieces]
        own = {p.type for p in proto.pieces}
        kinds = ModelProto.SentencePiece
        if not proto.trainer_spec.byte_fallback or kinds.USER_DEFINED in own or any(re.search(f"[^{MARK}]{MARK}", t) for t in texts):
            raise ValueError("the model needs byte fallback, no pieces of the user, and no piece that goes on after a word")
        if not spec.escape_whitespaces:
            raise ValueError("the model must mark spaces")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.collapse, self.lead = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # Texts come normalised, so this processor must leave them as they are.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ends = [[i] if i >= 0 else [] for i in (self.processor.bos_id(), self.processor.eos_id())]

    def normalised(self, data: np.ndarray, first: bool, last: bool) -> tuple[bytes, np.ndarray]:
        """The normalised bytes of one stretch, and where each of them comes from."""
        out, origin = self.map.apply(data)
        if self.collapse and len(out):
            space = out == 32
            keep = ~(space & np.r_[first, space[:-1]])
            if last:
                keep &= np.cumsum(~space[::-1])[::-1] > 0
            out, origin = out[keep], origin[keep]
        if first and self.lead and len(out) + (not self.collapse and len(data)):
            out, origin = np.r_[np.uint8(32), out], np.r_[0, origin]
        wide = np.where(out == 32, 3, 1)
        origin = np.repeat(origin, wide)
        marks = np.repeat(out == 32, wide)
        out = np.repeat(out, wide)
        out[marks] = np.tile(MARK_BYTES, int(marks.sum()) // 3)
        return out.tobytes(), origin

    def encode(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends) of one text given as UTF-8 bytes, begin and end ids included."""
        ids, starts, stops = [self.ends[0]], [[0] * len(self.ends[0])], [[0] * len(self.ends[0])]
        for start, end in self.map.windows(data):
            text, origin = self.normalised(data[start:end], start == 0, end == len(data))
            some = self.processor.encode_as_numpy(text.decode())  # no piece crosses the words where stretches meet
            place = np.r_[0, np.cumsum(self.lengths[some])]
            origin = np.r_[origin, end - start] + start
            ids.append(some)
            starts.append(origin[place[:-1]])
            stops.append(origin[place[1:]])
        ids.append(self.ends[1])
        starts.append([len(data)] * len(self.ends[1]))
        stops.append([len(data)] * len(self.ends[1]))
        return tuple(np.concatenate(x).astype(np.int32) for x in (ids, starts, stops))


def piece_model(path: str) -> bytes:
    """The model file, read once where the job starts and sent to its tasks (under 1 MB for 32,000 pieces)."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def decoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def encoded_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, starts, ends) per row of ``documents``.

    Piece k stands for the bytes ``starts[k]`` up to ``ends[k]`` of the UTF-8 text.  Begin and end ids
    and the space that the model adds in front stand for no bytes of their own.  A character that is
    spelt out in byte pieces has one byte for each.  NULL texts count as empty.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(shared.value)
        for chunk in text_chunks(batches, "text"):
            data, bounds = text_buffer(chunk.column("text"))
            rows = [pieces.encode(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in rows)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    columns = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, columns)


def decoded_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) per row: the text that the library makes of the ids.  NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decoder(shared.value).decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
