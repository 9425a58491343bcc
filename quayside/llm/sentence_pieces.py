"""SentencePiece encoding and decoding that splits giant documents.

A model of the BPE kind merges pairs of symbols by rank.  A sequence of
pieces is its result exactly if each two neighbours, merged on their own,
stay apart.  That makes encoding a best-path problem over piece ends, with
weight 0 for neighbours that stay apart and minus infinity for others.

Giant texts are cut into chunks.  Each chunk yields a matrix with the best
weight from each state at its start to each at its end, where a state is the
piece that crosses the cut.  Products of these matrices in the max-plus
algebra give the true states at all cuts, and each chunk is then encoded on
its own between them.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quayside.llm.batches import id_and_text, map_texts
from quayside.session import read_table, work_folder

MODEL = "piece_bpe_32k.model"
CHUNK = 1 << 16
SPACE = "▁"
# A normalizer setting appended to a model: no space is put before the text.
_NO_PREFIX = bytes([0x1A, 2, 0x18, 0])
# Text passed along on both sides of a chunk; no piece may be longer.
MARGIN = 64
# Words that a task remembers, before those of its current texts.
MAX_WORDS = 200_000
_WORD = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
_WORD_END = re.compile(f"[^{SPACE}](?={SPACE})")


class PieceModel:
    """The library's encoder without its leading space, and the pieces' lattice."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.encoder = sentencepiece.SentencePieceProcessor(model_proto=file.read() + _NO_PREFIX)
        listed = [(i, self.encoder.id_to_piece(i)) for i in range(self.encoder.get_piece_size())]
        self.pieces = {piece for i, piece in listed if self.encoder.encode(piece) == [i]}  # those that merges can reach
        self.longest = max(map(len, self.pieces))
        if self.longest > MARGIN or any(map(_WORD_END.search, self.pieces)):
            raise ValueError("pieces must be short and must not reach over the end of a word")
        self.apart = lru_cache(1 << 20)(self._apart)
        self.words: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text.  Words are encoded apart, as no piece reaches over
        their ends, and those of recent texts are remembered."""
        split = [_WORD.findall(t) for t in texts]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        new = list({w for words in split for w in words}.difference(self.words))
        self.words.update(zip(new, self.encoder.encode(new, num_threads=1)))
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]

    def _apart(self, left: str, right: str) -> bool:
        return self.encoder.encode(left + right) == self.encoder.encode(left) + self.encoder.encode(right)

    def crossing(self, text: str, cut: int, ending: bool = False) -> list[tuple[int, int]]:
        """States at a cut: start and end of each piece that may cover the
        character before it; at the end of the text, none goes further."""
        return [(s, e) for s in range(max(0, cut - self.longest), cut)
                for e in range(cut, cut + 1 if ending else min(len(text), s + self.longest) + 1)
                if self._is_piece(text[s:e])]

    def _is_piece(self, part: str) -> bool:
        return len(part) == 1 or part in self.pieces

    def reach(self, text: str, entry: tuple[int, int], exits: list[tuple[int, int]]) -> list[float]:
        """Best weight from the piece ``entry`` to each of ``exits``."""
        last = {entry[1]: entry}
        for end in range(entry[1] + 1, max(e for _, e in exits) + 1):
            for start in range(max(entry[1], end - self.longest), end):
                before = last.get(start)
                if before and self._is_piece(text[start:end]) and (
                        before[0] == before[1] or self.apart(text[before[0]:before[1]], text[start:end])):
                    last[end] = (start, end)
                    break
        return [0.0 if last.get(e) == (s, e) else -np.inf for s, e in exits]


    def transfer(self, text: str, entries: list[tuple[int, int]], exits: list[tuple[int, int]]) -> np.ndarray:
        """Best weights from each entry to each exit.

        No piece reaches over the end of a word, so all paths meet there, and
        only the stretches before the first and after the last one matter.
        """
        first = _WORD_END.search(text, max(e for _, e in entries))
        if not first:
            return np.array([self.reach(text, x, exits) for x in entries])
        first = first.end()
        last = first
        for found in _WORD_END.finditer(text, max(first, min(s for s, _ in exits) - 4096), min(s for s, _ in exits)):
            last = found.end()
        head = [max(self.reach(text, x, self.crossing(text[:first], first, ending=True))) for x in entries]
        return np.add.outer(head, self.reach(text, (last, last), exits))


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product with max for sum and sum for product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def true_states(transfers: list[np.ndarray]) -> list[int]:
    """State at each cut on the best path through all chunks.

    Products from the left give the best weight up to each state, products
    from the right that from there to the end; the true state has both.
    """
    ahead = [np.zeros((1, transfers[0].shape[0]))]
    for matrix in transfers:
        ahead.append(max_plus(ahead[-1], matrix))
    behind = [np.zeros((transfers[-1].shape[1], 1))]
    for matrix in reversed(transfers):
        behind.append(max_plus(matrix, behind[-1]))
    return [int(np.argmax(x[0] + y[:, 0])) for x, y in zip(ahead, reversed(behind))]


ID_SCHEMA = StructType([StructField("doc_id", LongType()), StructField("part", IntegerType()),
                        StructField("ids", ArrayType(IntegerType()))])
TEXT_SCHEMA = StructType([*ID_SCHEMA.fields, StructField("text", StringType())])


def encode_texts(docs: DataFrame, model_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK) -> DataFrame:
    """Piece ids of each text, equal to the library's (doc_id, part, ids).

    A text of over ``chunk`` characters comes back in several parts, whose
    ids follow each other; parts count from 0.  A null text counts as empty
    and has one part without ids.  Repeated rows give repeated parts.
    """
    spark, path = docs.sparkSession, os.path.join(model_dir, MODEL)
    rows = id_and_text(docs, id_col, text_col)

    def whole():
        model = load_model(path)

        def apply(batch):
            texts = [SPACE + t if t else "" for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "part": [0] * len(texts), "ids": model.encode(texts)}
        return apply

    short = map_texts(rows.where(f"text IS NULL OR length(text) <= {chunk}"), whole, ID_SCHEMA)

    # Chunks are stored with their margins: each lost task reads the same ones again.
    folder = work_folder(spark, "text-chunks")
    giant = rows.where(f"length(text) > {chunk}").select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text")).withColumn("size", F.length("text"))
    giant.select("doc_id", "row", "size", "text", F.explode(F.expr(f"sequence(0, (size - 1) DIV {chunk})")).alias("part")).select(
        "doc_id", "row", "size", "part", F.expr(f"greatest(part * {chunk} - {MARGIN}, 0)").alias("at"), F.expr(
            f"substring(text, greatest(part * {chunk} - {MARGIN}, 0) + 1,"
            f" least(part, 1) * {MARGIN} + {chunk} + {MARGIN})").alias("text")).write.parquet(folder)
    chunks = spark.read.parquet(folder)

    def weigh():
        model = load_model(path)

        def one(text, part, at, size):
            start, end = part * chunk - at, min((part + 1) * chunk, size) - at
            entries = model.crossing(text, start) if part else [(0, 0)]
            exits = model.crossing(text, end, ending=end + at == size)
            return len(entries), model.transfer(text, entries, exits).ravel().tolist(), [e + at for _, e in exits]

        def apply(batch):
            found = [one(*x) for x in zip(batch["text"], batch["part"], batch["at"], batch["size"])]
            return {"row": batch["row"], "part": batch["part"]} | {
                name: [x[i] for x in found] for i, name in enumerate(("entries", "weights", "ends"))}
        return apply

    weights = map_texts(chunks, weigh, StructType.fromDDL(
        "row long, part int, entries int, weights array<double>, ends array<long>"))

    def trace(parts):
        parts = parts.sort_values("part")
        states = true_states([np.array(w).reshape(n, -1) for w, n in zip(parts["weights"], parts["entries"])])
        ends = [int(e[s]) for e, s in zip(parts["ends"], states[1:])]
        return parts[["row", "part"]].assign(start=[0, *ends[:-1]], end=ends)

    spans = weights.groupBy("row").applyInPandas(trace, "row long, part int, start long, end long")

    def between():
        model = load_model(path)

        def apply(batch):
            own = [t[s - at:e - at] for t, s, e, at in zip(batch["text"], batch["start"], batch["end"], batch["at"])]
            return {"doc_id": batch["doc_id"], "part": batch["part"], "ids": model.encode(own)}
        return apply

    return short.union(map_texts(chunks.join(spans, ["row", "part"]), between, ID_SCHEMA))


def decode_ids(encoded: DataFrame, model_dir: str) -> DataFrame:
    """Text of each part from its ids (doc_id, part, ids, text).

    Joined in order, the parts give the document's text back, but for the
    character U+2581, which comes back as a space.  A character whose bytes
    lie in two parts can't occur: parts end between pieces of whole ones.
    """
    path = os.path.join(model_dir, MODEL)

    def make():
        model = load_model(path)

        def apply(batch):
            texts = model.encoder.decode([x or [] for x in batch["ids"]], num_threads=1)
            return {c: batch[c] for c in ID_SCHEMA.names} | {
                "text": [t[1:] if part == 0 else t for t, part in zip(texts, batch["part"])]}
        return apply

    return map_texts(encoded.withColumn("text", F.lit("")), make, TEXT_SCHEMA)


def document_pieces(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with a checksum of the text they decode to."""
    folder = model_dir or os.environ["TOKENIZER_DIR"]
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), folder), folder)
    return decoded.select("doc_id", "part", F.size("ids").alias("n_ids"), "ids",
                          F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
