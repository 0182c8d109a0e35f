"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary file.

A piece of text starts as a doubly linked list of byte symbols.  A priority queue holds the merge rank of each
neighbouring pair; the lowest rank, leftmost first, is merged, and entries whose symbols have changed meanwhile are
skipped.  Pieces repeat a lot, so each task remembers the tokens of recent ones.
"""

from __future__ import annotations

import heapq
import json
import os
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, table

#: How byte-level vocabularies of this kind split a text; merges never cross pieces.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Remembered pieces of a task, some 100 MB.  When full, the newer half is forgotten: common pieces come early.
REMEMBERED = 500_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary(dict):
    """A tokenizer file's merges and strings; as a dict, it maps pieces of text to their packed tokens."""

    def __init__(self, content: str):
        super().__init__()
        self.content = content
        file = json.loads(content)
        model, letters = file["model"], _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        ids = {raw(token): k for token, k in model["vocab"].items()}
        self.first = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(raw, pair if isinstance(pair, list) else pair.split(" "))
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.strings = {k: s for s, k in ids.items()} | {k: s.encode() for s, k in self.special.items()}
        self.pieces = regex.compile(PIECE)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __reduce__(self):
        return Vocabulary, (self.content,)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            for old in list(islice(reversed(self), REMEMBERED // 2)):
                del self[old]
        self[piece] = packed = np.array(self.merged(piece.encode("utf-8", "replace")), "<u4").tobytes()
        return packed

    def merged(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        first, merges = self.first, self.merges
        symbols = [first[b] for b in piece]
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(*merges[pair], k, k + 1, *pair) for k, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, joined, left, right, a, b = heapq.heappop(queue)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right] = joined, -1
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (pair := (joined, symbols[right])) in merges:
                    heapq.heappush(queue, (*merges[pair], left, right, *pair))
            if (right := before[left]) >= 0 and (pair := (symbols[right], joined)) in merges:
                heapq.heappush(queue, (*merges[pair], right, left, *pair))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """Tokens of a text as little-endian unsigned 32-bit integers."""
        parts = self.marks.split(text) if self.marks and any(s in text for s in self.special) else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out += [self[piece] for piece in self.pieces.findall(part)]
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of the tokens in a row; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def _broadcast(spark: SparkSession, vocabulary_file: str):
    """The vocabulary for all tasks; its size is that of the file, a few megabytes whatever the data."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))


def encode(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, tokens) per document; ``tokens`` packs the token ids as little-endian unsigned 32-bit integers.

    Special tokens are recognised in the text and none are added.  A null text is encoded as an empty one.
    """
    vocabulary = _broadcast(docs.sparkSession, vocabulary_file)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def run(batch: pa.RecordBatch) -> dict:
        known = vocabulary.value
        return {"id": batch["id"], "tokens": pa.array((known.encode(t.as_py()) for t in batch["text"]), pa.binary())}

    kind = rows.schema["id"].dataType.simpleString()
    return map_arrow(rows, run, f"id {kind}, tokens binary").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """All columns of ``tokens`` and the decoded ``text`` of its column ``tokens``."""
    vocabulary = _broadcast(tokens.sparkSession, vocabulary_file)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)

    def run(batch: pa.RecordBatch) -> dict:
        known = vocabulary.value
        return {c: batch[c] for c in batch.schema.names} | {"text": pa.array((known.decode(t.as_py()) for t in batch["tokens"]), pa.string())}

    return map_arrow(tokens, run, f"{schema}, text string")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them.

    The vocabulary file lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = decode(encode(table(spark, root, "documents"), file), file)
    n_tokens = (F.length("tokens") / 4).cast("long")
    return found.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
