"""SentencePiece encoding and decoding through a table of distinct chunks.

In most vocabularies no piece has a white-space marker after another character.
Merges then never cross the place where a marker follows a word, so a text's ids
are the ids of its marked words one after another.  Each worker keeps a table of
the distinct marked words it has met, segments each of them once with the
library, and joins the ids back by position.  A vocabulary without that property
(or with a normaliser) is applied to whole texts instead, each distinct text once.
"""

from __future__ import annotations

import hashlib
import re
import threading
import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pomona.llm.frames import give_back_memory, with_text_columns

MARKER = "▁"

#: Distinct chunks a worker remembers, and their characters; a full table is emptied and filled anew.
TABLE_CHUNKS = 300_000
TABLE_CHARACTERS = 4_000_000

#: Bytes of text encoded at once; what a slice needs beside the table grows with it.
ENCODED_BYTES = 1 << 18

#: Seconds after its last use that a worker keeps a table; tasks of other jobs need the memory.
IDLE_SECONDS = 3

_word_end = re.compile(r"(?<=[^ ]) ")
_tables: dict[tuple, ChunkTable] = {}


class ChunkTable(dict):
    """Code of each distinct chunk; ids of all chunks lie in one flat array."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.last_use = time.monotonic()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        probe = "ﬁ  Ａ\t́ "
        self.by_word = not any(MARKER in p.lstrip(MARKER) for p in pieces) and (
            self.processor.decode(self.processor.encode(probe)) == probe
        )
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(len(pieces))])
        self._empty()

    def _empty(self) -> None:
        self.clear()
        self._characters = 0
        self._new: list[str] = []
        self._ids = np.zeros(0, np.int32)
        self._from = np.zeros(1, np.int64)

    def __missing__(self, chunk: str) -> int:
        code = self[chunk] = len(self)
        self._new.append(chunk)
        return code

    def chunks(self, text: str) -> list[str]:
        """The text cut before the marker that follows each word; that marker is left out."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if MARKER in text:
            text = text.replace(MARKER, " ")
        if "  " in text or text[0] == " ":
            return _word_end.split(text)
        return text.split(" ")

    def _segment_new(self) -> None:
        lone_marker = [self.processor.piece_to_id(MARKER)]
        ids = [i or lone_marker for i in self.processor.encode(self._new, num_threads=1)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for i in ids for x in i), np.int32, int(sizes.sum()))
        self._ids = np.concatenate([self._ids, flat])
        self._from = np.concatenate([self._from, self._from[-1] + np.cumsum(sizes)])

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, codes): text ``i`` has the chunks ``codes[first[i]:first[i + 1]]``; null counts as empty."""
        self.last_use = time.monotonic()
        if len(self) > TABLE_CHUNKS or self._characters > TABLE_CHARACTERS:
            self._empty()
        codes, counts = [], np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            chunks = self.chunks(text or "")
            counts[row] = len(chunks)
            codes.append(np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks)))
        if self._new:
            self._segment_new()
            self._characters += sum(map(len, self._new))
            self._new = []
        return np.concatenate([[0], np.cumsum(counts)]), np.concatenate(codes) if codes else np.zeros(0, np.int64)

    def ids(self, first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids): text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        sizes = self._from[codes + 1] - self._from[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(self._from[codes] - ends[:-1], sizes)
        return ends[first], self._ids[place]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each whole text, see ``ids``."""
        return self.ids(*self.codes(texts))


def _drop_unused() -> None:
    while _tables:
        time.sleep(1)
        if all(time.monotonic() - table.last_use > IDLE_SECONDS for table in list(_tables.values())):
            _tables.clear()
            give_back_memory()


def kept_table(key: tuple, make: Callable[[], ChunkTable]) -> ChunkTable:
    """The table known by ``key``, kept by this worker between the tasks that use it; it keeps one at a time."""
    table = _tables.get(key)
    if table is None:
        _tables.clear()
        table = _tables[key] = make()
        threading.Thread(target=_drop_unused, daemon=True).start()
    table.last_use = time.monotonic()
    return table


def chunk_table(model: bytes) -> ChunkTable:
    """This worker's table for a model."""
    return kept_table((hashlib.sha256(model).digest(),), lambda: ChunkTable(model))


def read_model(path: str) -> bytes:
    """A SentencePiece model file (a few hundred kB), to be sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the SentencePiece ids of each whole text, as the library's ``encode`` gives them.

    Null and empty texts get an empty list.  A column named like ``ids`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def prepare():
        table = chunk_table(model.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            offsets, flat = table.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))]

        return encode

    return with_text_columns(docs, text, f"`{ids}` array<int>", prepare, ENCODED_BYTES)


def decode_pieces(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids, as the library's ``decode`` gives it.

    A null list gives a null text, an empty one an empty text.
    """
    from collections.abc import Iterator

    from pyspark.sql.types import StringType, StructField, StructType

    from pomona.session import ship_package

    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    kept = [f for f in docs.schema if f.name.lower() != text.lower()]
    names = [f.name for f in kept]
    source = docs.select(*[docs[f"`{n}`"] for n in names], docs[ids].alias("__ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = chunk_table(model.value).processor
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [None if x is None else processor.decode(x) for x in part.column(len(names)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*names, text])

    return source.mapInArrow(run, StructType([*kept, StructField(text, StringType())]))
