"""Token sequences as length-delimited binary records.

A data file is a run of records, each

    u64 length | u32 masked crc32 of the length | payload | u32 masked crc32 of the payload

with little-endian numbers. A payload is ``u8 flags | i64 id | token ids``;
flag 1 means that the id is null, flag 2 that tokens take four bytes instead
of two. Beside each data file lies an index file with a row of three u64 per
record: its offset, the tokens before it in the file, and its tokens, so a
loader can read records in any order. Masking is a rotation by 15 bits plus a
constant, which keeps checksums of data that hold checksums sound.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.session import fresh_folder, ship_package

#: Words that a Python worker learns before it forgets those not seen since as many before.
REMEMBERED = 1_000_000
NULL_ID, WIDE = 1, 2
#: Layout of a payload's flags and id.
_KEY = "<Bq"
_KEY_BYTES = struct.calcsize(_KEY)
_MASK = 0xA282EAD8
FILES = "part int, path string, records long, tokens long, bytes long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def records(source) -> Iterator[bytes]:
    """The payloads of an open data file, each checked against its checksums."""
    while head := source.read(12):
        size, crc = struct.unpack("<QI", head)
        if crc != masked_crc(head[:8]):
            raise ValueError("a record's length does not match its checksum")
        payload = source.read(size)
        if len(payload) != size or struct.unpack("<I", source.read(4))[0] != masked_crc(payload):
            raise ValueError("a record does not match its checksum")
        yield payload


#: What byte-level tokenizers write for each byte: itself where it prints in Latin-1, else a character from 256 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
_LETTERS = {byte: 256 + place for place, byte in enumerate(_HIDDEN)}


#: The splitting rule of tokenizers that can encode word by word.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _by_word(rules: dict) -> bool:
    """Whether a tokenizer ignores case and keeps words apart from white space and from marks behind them."""
    steps = lambda part, key: (part or {}).get(key) or [part or {}]
    normal, split = steps(rules["normalizer"], "normalizers"), steps(rules["pre_tokenizer"], "pretokenizers")
    return (
        [step.get("type") for step in normal] == ["NFC", "Replace", "Lowercase"] and normal[1]["pattern"] == {"Regex": r"\s+"}
        and [step.get("type") for step in split] == ["Split", "ByteLevel"] and split[0]["pattern"] == {"Regex": _WORDS}
        and not split[1]["add_prefix_space"] and not split[1]["use_regex"] and not rules["model"].get("dropout"))


def _plain(word: str) -> bool:
    """Whether normalising and splitting would leave a word as it is: small Latin letters only."""
    return word.isalpha() and word.islower() and (word.isascii() or word == word.lower() and max(word) < "\u0250")


class Encoder(dict):
    """Token ids of texts.

    If the tokenizer ignores case and splits at white space, each word is
    encoded once, however it is written, and remembered. Words not seen for a
    while are forgotten. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.by_word = _by_word(json.load(file))
        self.model = self.tokenizer.model
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.codes = [token.to_bytes(int(self.kind[2:]), "little") for token in range(self.tokenizer.get_vocab_size())]
        self.older: dict[str, bytes] = {}
        self[""] = b""
        self.marks = {mark: self._packed(self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ",."}

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join([self.codes[token] for token in ids])

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is not None:
            pass
        elif chunk[-1] in self.marks and chunk[-2:-1].isalnum() and chunk[-2] < "\u0250" and chunk[-2] != "\u0130":
            # in lower case, that last letter ends in a mark of its own
            ids = self[chunk[:-1]] + self.marks[chunk[-1]]
        elif _plain(chunk):  # the model alone gives the same ids
            letters = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(_LETTERS)
            ids = b"".join([self.codes[token.id] for token in self.model.tokenize(letters)])
        elif chunk.isalpha() and max(chunk) < "\u0250" and chunk != chunk.lower():
            ids = self[chunk.lower()]
        else:
            ids = self._packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        self[chunk] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed in ``kind``."""
        if not self.by_word:
            return [self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for the worker's next tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write data and index files; returns the table of files.

    Documents are in ascending order of id, null ids first, equal ids by text;
    ``part`` orders the files. Each text is followed by ``end_id``, a null or
    empty text is that id alone. A retried task writes a file of its own name,
    and only files in the returned table count. ``tokenizer`` is any file of the
    tokenizers library that every executor can read. An empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(tokenizer)
        end, wide = np.array([end_id], coder.kind).tobytes(), WIDE * (coder.kind == "<u4")
        width = len(end)
        part = TaskContext.get().partitionId()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}"
        out, index, count, tokens, offset = None, None, 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                piece = batch.iloc[start:start + 256]
                out = out or system.open_output_stream(f"{path}.records")
                index = index or system.open_output_stream(f"{path}.index")
                for key, ids in zip(piece["id"], coder.encode(piece["text"].tolist()), strict=True):
                    null = pd.isna(key)
                    record = frame(struct.pack(_KEY, NULL_ID * null | wide, 0 if null else int(key)) + ids + end)
                    length = len(ids) // width + 1
                    out.write(record)
                    index.write(struct.pack("<3Q", offset, tokens, length))
                    count, tokens, offset = count + 1, tokens + length, offset + len(record)
        if out:
            out.close()
            index.close()
            yield pd.DataFrame({"part": [part], "path": [f"{path}.records"], "records": [count], "tokens": [tokens], "bytes": [offset]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.coalesce(text_col, F.lit("")).alias("text"))
        .repartitionByRange(parts, "order").sortWithinPartitions("order", "text").select("id", "text"))
    return stored(ordered.mapInPandas(write, FILES), "record-files")


def read_digests(files: DataFrame, folder: str) -> DataFrame:
    """Read record files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the tokens of all documents before it, in the order of the
    files; the checksum is over the ids as little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                rows = []
                with system.open_input_stream(path, buffer_size=1 << 20) as source:
                    for payload in records(source):
                        flags, key = struct.unpack_from(_KEY, payload)
                        ids = np.frombuffer(payload, "<u4" if flags & WIDE else "<u2", offset=_KEY_BYTES)
                        rows.append((None if flags & NULL_ID else key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _digests(rows)
                            rows = []
                if rows:
                    yield _digests(rows)

    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        files.select("path", before.alias("start")).repartition(tasks)
        .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _digests(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
    return table.astype({"doc_id": "Int64"})


def token_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token records under the workspace and return what the files hold."""
    folder = fresh_folder(docs.sparkSession, "token-records")
    folder = folder if ":" in folder else f"file://{folder}"
    return read_digests(write_records(docs, tokenizer, end_id, folder), folder)
