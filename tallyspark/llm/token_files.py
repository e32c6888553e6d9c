"""Token ids as binary record files, with an offset index for shuffled reads.

A data file is a sequence of records: payload length (8 bytes, little-endian), masked
checksum of these 8 bytes, payload, masked checksum of the payload. A payload holds one
document: a flag byte (bytes per id, plus 128 if the document has no id), the document id
(8 bytes), then the token ids, in 2 bytes each if the vocabulary allows it, else in 4. The
file's index lists the byte offset and the number of ids of every record, so a reader can
fetch documents in any order without scanning.

Documents are range-partitioned by id, so that files in order hold ascending ids. Tasks
write under a name of their own and move the file to its final name when it is whole; a task
that runs again replaces equal content.

Odd rows: a null or empty text becomes a record with the end id alone; a null document id
sorts first; rows with the same id follow each other, ordered by text; an empty table gives
an empty result.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored, work_dir

END_ID = 2
#: Text pieces whose ids are kept in memory by each worker, in two generations of up to so many.
MAX_CACHED = 450_000
MARKS = frozenset(".,;:!?")
#: Ids of one file that a task reads, about, and records that it reads before it passes them on.
PART_TOKENS, READ_AT_ONCE = 20_000_000, 1_000


def byte_letters() -> dict[int, str]:
    """The letters by which byte-level tokenizers write bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts with a byte-level BPE tokenizer; maps pieces of text to their ids.

    Such a tokenizer splits texts before merging, and always splits before a single space
    that stands between two other characters. Pieces cut there are encoded once and then
    looked up. Texts with other white space next to a space, or with a token that was added to
    the vocabulary, such as an end mark written out, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}
        self.merge = self.tokenizer.model.tokenize if self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel) else None
        self.letters = byte_letters()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}").tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Encode a new piece, unless the older generation has it; its words are shared with other pieces."""
        if (known := self.older.get(piece)) is not None:
            self[piece] = known
            return known
        if piece == " " or piece[1:2].isspace() or piece[-1:].isspace():
            raise ValueError("white space next to a space")
        if self.merge and piece.lstrip(" ").isalpha() and max(piece) < "\u0250":  # one word of Latin letters, which is never split before merging
            ids = [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.letters))]
            self[piece] = packed = struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)
            return packed
        parts = parts_of(piece)
        ids = self.whole(piece) if len(parts) == 1 else b"".join([self[p] if p != "\n" else self.whole(p) for p in parts])
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian integers of ``width`` bytes."""
        if not text:
            return b""
        if len(self) > MAX_CACHED:  # pieces not used since the last time are forgotten
            self.older = dict(self)
            self.clear()
        if "\0" not in text and not any(token in text for token in self.added):
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
            except ValueError:
                pass
        return self.whole(text)


def parts_of(piece: str) -> list[str]:
    """A piece cut further where the tokenizer always splits: around a single line break, and
    between a letter or digit and a last punctuation mark."""
    lines = piece.split("\n") if "\n" in piece else [piece]
    if len(lines) > 1 and any(not x or x[-1].isspace() or i and x[0].isspace() for i, x in enumerate(lines)):
        return [piece]
    out: list[str] = []
    for line in lines:
        out += ["\n"] if out else []
        out += [line[:-1], line[-1]] if line[-1:] in MARKS and line[-2:-1].isalnum() else [line]
    return out


@lru_cache(1)
def encoder_of(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, as its cache pays off over time."""
    return Encoder(path)


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(data: bytes, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ValueError if a checksum is wrong."""
    length, check = struct.unpack_from("<QI", data, offset)
    if masked(data[offset : offset + 8]) != check:
        raise ValueError(f"record length at byte {offset} is damaged")
    payload = data[offset + 12 : offset + 12 + length]
    if len(payload) != length or masked(payload) != struct.unpack_from("<I", data, offset + 12 + length)[0]:
        raise ValueError(f"record at byte {offset} is damaged")
    return payload


def put(system: fs.FileSystem, path: str, chunks: Iterator[bytes]) -> None:
    own = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        for chunk in chunks:
            out.write(chunk)
    system.move(own, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` to record files in ``folder``; returns file, n_documents, n_tokens for each file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder, offsets, lengths = encoder_of(tokenizer), [0], []

        def framed(ids: list, texts: list) -> Iterator[bytes]:
            end = end_id.to_bytes(encoder.width, "little")
            for doc_id, tokens in zip(ids, map(encoder.encode, texts), strict=True):
                record = frame(struct.pack("<Bq", encoder.width + 128 * (doc_id is None), doc_id or 0) + tokens + end)
                offsets.append(offsets[-1] + len(record))
                lengths.append(len(tokens) // encoder.width + 1)
                yield record

        name = f"part-{TaskContext.get().partitionId():06d}"
        records = chain.from_iterable(framed(*(c.to_pylist() for c in b.columns)) for b in chain([first], batches))
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        put(system, f"{path}/{name}.records", records)
        put(system, f"{path}/{name}.index", iter([np.array([offsets[:-1], lengths], "<i8").tobytes()]))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(lengths)], pa.int64()), pa.array([sum(lengths)], pa.int64())], ["file", "n_documents", "n_tokens"])

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(in_order.mapInArrow(write, "file string, n_documents bigint, n_tokens bigint"), "token_files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids in all records before), n_tokens and ids_crc32 of each record, from the files themselves.

    Long files are read in several parts, each in a task of its own, record by record through the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for name, start, part, parts in (row.values() for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{name}.index") as index:
                offsets, lengths = np.frombuffer(index.read(), "<i8").reshape(2, -1)
            starts = start + np.cumsum(lengths) - lengths
            first, end = (len(offsets) * p // parts for p in (part, part + 1))
            with system.open_input_file(f"{path}/{name}.records") as records:
                ends = np.append(offsets[1:], records.size())
                for begin in range(first, end, READ_AT_ONCE):
                    rows = []
                    for i in range(begin, min(begin + READ_AT_ONCE, end)):
                        payload = unframe(records.read_at(int(ends[i] - offsets[i]), int(offsets[i])), 0)
                        flags, doc_id = struct.unpack_from("<Bq", payload)
                        ids = np.frombuffer(payload, f"<u{flags & 127}", offset=9).astype("<u4")
                        rows.append((None if flags & 128 else doc_id, starts[i], len(ids), zlib.crc32(ids.tobytes())))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint"))
    count = F.ceil(F.col("n_tokens") / PART_TOKENS).cast("int")
    placed = files.select("file", before.alias("start"), count.alias("parts"))
    parts = placed.select("file", "start", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts")
    tasks = files.agg(F.sum(count)).first()[0] or 1  # given as a number, so that adaptive execution does not merge these small rows into one task
    return parts.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder under the shared folder and describe each document as read back."""
    folder = work_dir(docs.sparkSession, "tokens")
    files = write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(files, folder)
