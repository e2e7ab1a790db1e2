"""Token ids in a bit-packed store.

Every id takes the fewest bits that hold the whole vocabulary. Ids are kept
in blocks of whole documents, one Parquet row each: ``part`` and ``block``
(place in the store), ``first`` (ids of the same part in earlier blocks),
``width`` (bits per id), ``doc_ids``, ``counts`` (ids per document) and
``payload``. Id ``i`` of a block starts at bit ``i * width`` of its payload,
low bits first, so numpy unpacks a block, or any slice of it, without a loop
over ids. Any store that Spark can write to will do, and commits are atomic.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.sources.storage import new_location
from stargaze.sources.tables import read_table

#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18
#: Encoded text pieces that a task remembers.
MEMO_PIECES = 1 << 20
BLANKS = re.compile(r" (?=\S)")
BLANK_BEFORE_SPACE = re.compile(r" (?!\S)")
#: Bytes of text whose pieces are looked up together.
TEXT_BYTES = 1 << 24
#: Words of letters up to this one are split from others alike by any version of Unicode.
LAST_LETTER = "\u024f"
SINGLE_BREAKS = re.compile(r"(?<=\S)(\n)(?=\S)")
#: Visible ASCII without apostrophes, which may belong to the letters after them.
PLAIN = re.compile(r"[!-&(-~]+")
RUNS = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]+")
VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

#: Byte-level models read bytes as characters: visible Latin-1 ones stand for
#: themselves, the others for those from 256 on, in order.
BYTE_CHARACTERS = {
    byte: 256 + at for at, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
BLANK = chr(BYTE_CHARACTERS[ord(" ")])

STORE_SCHEMA = (
    "part int, block int, first bigint, width int, doc_ids array<bigint>, counts array<bigint>, payload binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each (1 to 32), low bits first."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), width), np.uint8)  # eight ids fill ``width`` bytes
    for k in range(8):
        bit = k * width
        for byte in range(bit // 8, (bit + width - 1) // 8 + 1):
            shift = byte * 8 - bit
            moved = groups[:, k] >> np.uint64(shift) if shift >= 0 else groups[:, k] << np.uint64(-shift)
            out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * width // 8)]


def unpack(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed payload, reading only their bytes."""
    first = start // 8
    groups = -(-stop // 8) - first
    part = np.frombuffer(payload, np.uint8)[first * width : (first + groups) * width]
    data = np.zeros((groups, width), np.uint8)
    data.reshape(-1)[: len(part)] = part
    out = np.zeros((groups, 8), np.uint64)
    for k in range(8):
        bit = k * width
        for byte in range(bit // 8, (bit + width - 1) // 8 + 1):
            shift = byte * 8 - bit
            value = data[:, byte].astype(np.uint64)
            out[:, k] |= value << np.uint64(shift) if shift >= 0 else value >> np.uint64(-shift)
    out &= np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - first * 8 : stop - first * 8].astype(np.uint32)


class _Pieces(dict):
    """Ids, as bytes, of text pieces by a byte-level tokenizer; worked out once.

    With ``inner`` the pieces follow a blank, which is not part of them but of
    their ids; ``inner`` then has the ids of what follows something else.
    """

    def __init__(
        self, encode: Callable[[str], bytes], encode_run: Callable[[str, str], bytes], inner: _Pieces | None = None
    ) -> None:
        super().__init__()
        self._encode = encode
        self._encode_run = encode_run
        self._before = "" if inner is None else " "
        self._inner = self if inner is None else inner

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMO_PIECES:
            self.clear()
        ids = self._encode_run(self._before, piece) if piece.isalpha() else self._by_parts(piece)
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def _by_parts(self, piece: str) -> bytes:
        """Ids of a piece that is no word, cut further where a new token always starts."""
        if PLAIN.fullmatch(piece):
            parts = RUNS.findall(piece)
            if len(parts) == 1:
                return self._encode_run(self._before, piece)
        elif "\n" in piece and len(lines := SINGLE_BREAKS.split(piece)) > 1:
            parts = lines
        elif piece[-1:] in (",", ".") and piece[-2:-1].isalpha():
            parts = [piece[:-1], piece[-1]]
        else:
            return self._encode(self._before + piece)
        return self[parts[0]] + b"".join(map(self._inner.__getitem__, parts[1:]))


class Encoder:
    """Ids of texts by a tokenizer of the ``tokenizers`` library.

    Byte-level tokenizers without a normalizer always start a new token at a
    blank before a character that is not white space, around a single line
    break, and between a letter and a comma or full stop. Their texts are cut
    there, and ids of pieces seen before are remembered. New words, and ASCII
    runs of digits or of signs, go straight to the tokenizer's model. Texts that hold an added token, such as a
    special one, are encoded whole.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        kind = json.loads(tokenizer)
        added = [re.escape(token["content"]) for token in kind.get("added_tokens") or []]
        self._added = re.compile("|".join(added)) if added else None
        splitter = kind.get("pre_tokenizer") or {}
        self._cut = (
            kind.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self._model = self._tokenizer.model
        self._inner = _Pieces(self._encode, self._encode_run)
        self._pieces = _Pieces(self._encode, self._encode_run, self._inner)

    def _encode_run(self, before: str, run: str) -> bytes:
        """Ids of letters, digits or signs, with a blank or nothing ``before`` them."""
        if run.isascii():
            mapped = run
        elif max(run) <= LAST_LETTER:
            mapped = run.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        else:
            return self._encode(before + run)
        tokens = self._model.tokenize(BLANK + mapped if before else mapped)
        return array("I", [token.id for token in tokens]).tobytes()

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not self._cut or (self._added and self._added.search(text)):
            return np.frombuffer(self._encode(text), "<u4")
        first, *others = BLANKS.split(text)
        return np.frombuffer(self._inner[first] + b"".join(map(self._pieces.__getitem__, others)), "<u4")

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; pieces that neighbouring texts share are looked up once."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        bounds = [0, *(np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1).tolist(), len(texts)]
        for start, stop in zip(bounds, bounds[1:]):
            some = texts.slice(start, stop - start)
            values = some.to_pylist()
            cut = [self._cut and bool(text) and not self._whole(text) for text in values]
            pieces = pc.split_pattern(some.filter(pa.array(cut, pa.bool_())), " ")
            coded = pieces.flatten().dictionary_encode()
            known = pa.array(map(self._pieces.__getitem__, coded.dictionary.to_pylist()), pa.large_binary())
            # The ids of all pieces in a row, and where each piece starts.
            found = known.take(coded.indices)
            starts = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] // 4
            ids = np.frombuffer(found.buffers()[2] or b"", "<u4")
            firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())]).astype(np.int64)
            at = 0
            for text, is_cut in zip(values, cut, strict=True):
                if is_cut:
                    # No blank comes before a text's first piece.
                    first = np.frombuffer(self._inner[text.partition(" ")[0]], "<u4")
                    yield np.concatenate([first, ids[starts[firsts[at] + 1] : starts[firsts[at + 1]]]])
                    at += 1
                else:
                    yield self(text)

    def _whole(self, text: str) -> bool:
        """Whether a text holds an added token, or a blank that starts no piece."""
        return bool((self._added and self._added.search(text)) or BLANK_BEFORE_SPACE.search(text))


def id_width(tokenizer: str, end_id: int) -> int:
    """Fewest bits that hold every id of a tokenizer and the end id."""
    from tokenizers import Tokenizer

    largest = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    return max(1, int(largest).bit_length(), int(end_id).bit_length())


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in doc_id order.

    ``tokenizer`` is the text of a tokenizer file. Every document ends with
    ``end_id``; a null text has that id alone. Documents with equal ids follow
    each other by text, and null ids come first.
    """
    spark = docs.sparkSession
    width = id_width(tokenizer, end_id)
    # A worker keeps the broadcast dictionary, and with it the encoder, from task to task.
    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})
    schema = spark.createDataFrame([], STORE_SCHEMA).toArrow().schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared.value.get("encoder")
        if encoder is None:
            encoder = shared.value["encoder"] = Encoder(shared.value["tokenizer"])
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            counts = [len(x) for x in ids]
            row = [part, block, first, width, doc_ids, counts, pack(flat, width)]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], field.type) for value, field in zip(row, schema, strict=True)], schema=schema
            )

        size = 0
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield packed()
                    block, first, size, doc_ids, ids = block + 1, first + size, 0, [], []
        if ids:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, STORE_SCHEMA).write.parquet(path)


def with_starts(store: DataFrame) -> DataFrame:
    """Blocks with ``start``, the number of ids before each in the whole store.

    Sums one row per part, of which there are as many as write tasks.
    """
    from pyspark.sql import Window

    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum(size).alias("ids"))
    starts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return store.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_documents(store: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a store.

    The checksum covers the unpacked ids as little-endian 32-bit integers.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["counts"])
                ids = unpack(row["payload"], row["width"], 0, int(ends[-1]))
                starts = ends - row["counts"]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(row["counts"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = ["start", "width", "doc_ids", "counts", "payload"]
    return with_starts(store).select(*columns).mapInArrow(
        unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def read_ids(store: DataFrame, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the whole store, reading only their blocks."""
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    wanted = with_starts(store).where((F.col("start") < stop) & (F.col("start") + size > start)).orderBy("start")
    found = [
        unpack(bytes(row["payload"]), row["width"], max(0, start - row["start"]), min(sum(row["counts"]), stop - row["start"]))
        for row in wanted.collect()
    ]
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a new store.

    ``tokenizers_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_location(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), tokenizer, path)
    return read_documents(spark.read.schema(STORE_SCHEMA).parquet(path))
