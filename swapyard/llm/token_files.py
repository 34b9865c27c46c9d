"""Token ids of a corpus in Arrow files with fixed-length sequences.

The ids of all documents, each closed by an end id, form one long stream in ascending
``doc_id`` order. The stream is stored in parts. A part has two Arrow IPC files:

``<part>.arrow``
    rows of ``ids`` (fixed-size list of unsigned integers) and ``mask`` (fixed-size list of
    booleans, false where the last row is padded). All rows have the same length, so row
    ``i`` sits at a known offset and can be read from a memory map without copying.
``<part>.docs.arrow``
    one row per document: ``doc_id`` and ``n_tokens``.

Ids take 16 bits where the vocabulary allows it, else 32.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapyard.llm.arrow_tasks import arrow_schema, batch_of, slices, texts
from swapyard.sources.storage import materialize, new_run_dir

SEQUENCE_LENGTH = 2048
#: Sequences per record batch of a file.
_ROWS = 256
#: Words and pieces of words that a Python worker remembers before it starts over.
REMEMBERED = 600_000


class WordEncoder:
    """Encodes texts with a BPE tokenizer that drops white space and encodes words apart.

    Such a tokenizer cuts a text into pieces (letters, digits, signs) and treats them
    independently, so the ids of a text are the joined ids of its pieces, and a piece is encoded
    once and then remembered. Texts of printable Latin characters, on which Unicode normalization
    changes nothing, are cut here. In other texts, this is done with the words that have only such
    characters, and every other word takes the tokenizer's whole path.
    """

    #: White space and printable Latin characters that are their own NFC form.
    _PLAIN = re.compile(r"[\t-\r -~¡-¬®-ɏ]*").fullmatch
    #: The tokenizer's pieces of a plain text in lower case. Letters are listed up to ``ʯ``, as some
    #: capitals before ``ɏ`` have their small letter there, and two (``ⱥⱦ``) even later.
    _PIECES = re.compile(
        r"[a-zªµºß-öø-ʯⱥⱦ]+|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼½¾]|[^\sa-z0-9ªµºß-öø-ʯⱥⱦ²³¹¼½¾]+"
    ).findall

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Byte-level vocabularies write each byte as one visible character: printable Latin-1
        # bytes as themselves, the others as the characters from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.byte_chars = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.pieces = _Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else "".join(map(self.byte_chars.__getitem__, piece.encode()))
        return np.array([t.id for t in self.tokenizer.model.tokenize(shown)], self.dtype).tobytes()

    def _is_plain(self, text: str) -> bool:
        # "<|" may open a special token.
        return "<|" not in text and self._PLAIN(text) is not None

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self._PIECES(text.lower())))

    def _mixed(self, batch: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in batch]
        rest = []
        for word in {w for words in split for w in words}.difference(self.words):
            if self._is_plain(word):
                self.words[word] = self._plain(word)
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, self.dtype).tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``dtype``."""
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.forget()
        plain = [self._is_plain(t) for t in batch]
        mixed = iter(self._mixed([t for t, is_plain in zip(batch, plain) if not is_plain]))
        return [self._plain(t) if is_plain else next(mixed) for t, is_plain in zip(batch, plain)]


class _Remembered(dict):
    """Values of a function by its argument, computed when first asked for."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.find(key)
        return found


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return WordEncoder(tokenizer_file)


class _SequenceWriter:
    """Cuts a stream of ids into rows of equal length and writes them as they fill up."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        self.dtype, self.length = dtype, length
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
        ])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held = bytearray()

    def add(self, ids: bytes) -> None:
        self.held += ids
        size = _ROWS * self.length * self.dtype.itemsize
        whole = len(self.held) // size * size
        if whole:
            self._write(np.frombuffer(bytes(self.held[:whole]), self.dtype))
            del self.held[:whole]

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (padded, mask)
        ]
        batch = pa.RecordBatch.from_arrays(columns, schema=self.schema)
        for start in range(0, rows, _ROWS):
            self.file.write_batch(batch.slice(start, _ROWS))

    def close(self) -> None:
        if self.held:
            self._write(np.frombuffer(bytes(self.held), self.dtype))
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode every document and write the ids to Arrow files under ``folder``.

    ``folder`` is a URI or path that every machine reaches; by default a new one under the
    session's checkpoint directory. Each task writes its part under a name of its own, and
    only parts of tasks that succeeded are listed, so a repeated task leaves no doubt.
    Returns the list of parts: ``part`` (their order), ``path`` and ``start`` (ids in all
    parts before it). Null texts hold just the end id; rows with equal ``doc_id`` follow each
    other in an order fixed by their text. An empty table has no parts.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        batches = slices(batches)
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        total = 0
        doc_schema = pa.schema([("doc_id", first.schema.field("doc_id").type), ("n_tokens", pa.int64())])
        with store.open_output_stream(f"{root}/{name}.arrow") as sink, \
                store.open_output_stream(f"{root}/{name}.docs.arrow") as doc_sink, \
                pa.ipc.new_file(doc_sink, doc_schema) as doc_file:
            sequences = _SequenceWriter(sink, encoder.dtype, length)
            while first is not None:
                encoded = [ids + end for ids in encoder.encode(texts(first.column("text")))]
                sequences.add(b"".join(encoded))
                sizes = pa.array([len(ids) // encoder.dtype.itemsize for ids in encoded], pa.int64())
                doc_file.write_batch(pa.RecordBatch.from_arrays([first.column("doc_id"), sizes], schema=doc_schema))
                total += sum(sizes.to_pylist())
                first = next(batches, None)
            sequences.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([total], pa.int64())],
            ["part", "path", "n_tokens"],
        )

    order = ["doc_id", F.xxhash64("text")]
    parts = (
        docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(write, "part int, path string, n_tokens long")
    )
    # One row per file: the running sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(parts, "token-parts").select(
        "part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )


def _open(path: str) -> pa.NativeFile:
    """A memory map of a local file, else the store's own random-access file."""
    store, name = fs.FileSystem.from_uri(path)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)


def read_documents(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """The documents of one part in stored order: id and token ids."""
    with _open(f"{path}.arrow") as source, _open(f"{path}.docs.arrow") as doc_source:
        sequences, doc_file = pa.ipc.open_file(source), pa.ipc.open_file(doc_source)
        held, batch = np.zeros(0, np.uint16), 0
        for i in range(doc_file.num_record_batches):
            for row in doc_file.get_batch(i).to_pylist():
                pieces, missing = [held], row["n_tokens"] - len(held)
                while missing > 0:
                    rows = sequences.get_batch(batch)
                    pieces.append(rows.column("ids").flatten().to_numpy(zero_copy_only=True))
                    missing -= len(pieces[-1])
                    batch += 1
                held = np.concatenate(pieces) if len(pieces) > 1 else held
                yield row["doc_id"], held[: row["n_tokens"]]
                held = held[row["n_tokens"] :]


def token_file_digests(parts: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Read the listed files back: one row per document, in the stored stream.

    Returns ``doc_id``, ``start`` (ids before it in the whole stream), ``n_tokens`` (with the
    end id) and ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit integers.
    """

    ddl = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    schema = arrow_schema(ddl)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                start, rows = part["start"], []
                for doc_id, ids in read_documents(part["path"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield batch_of(rows, schema)

    n = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(n, "part").mapInArrow(read, ddl)
