"""Pack tokenized documents into training sequences of one fixed length.

Documents are cut into pieces of at most one sequence.  Pieces are then
placed, longest first, by the sum-of-squares rule: into the open sequence
that leaves the number of open sequences per gap most even, measured by the
sum of their squares.  That keeps a choice of gaps for the pieces to come.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from quayside.llm.batches import id_and_text, map_texts
from quayside.session import read_table, work_folder

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# Strings with an id of their own wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
# Pieces packed together by one task.  A larger group wastes less: this one
# ends within a few sequences of the least possible number.
GROUP_ROWS = 20_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


PIECE_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("piece", IntegerType()), StructField("start", LongType()),
    StructField("length", LongType()), StructField("ids", BinaryType())])


def token_pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each text plus an end mark, in pieces of ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  Of a text that
    needs several pieces, the first takes what is left over; all others are
    full.  A null text counts as empty and gives the end mark alone.
    Repeated rows give repeated pieces.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def make():
        tokenizer = load_tokenizer(path)

        def apply(batch):
            out = {name: [] for name in PIECE_SCHEMA.names}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    for name, value in zip(PIECE_SCHEMA.names,
                                           (doc_id, piece, start, end - start, ids[start:end].tobytes())):
                        out[name].append(value)
            return out
        return apply

    return map_texts(id_and_text(docs, id_col, text_col), make, PIECE_SCHEMA)


def place_by_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, taken longest first.

    Moving a sequence from gap g to gap h changes the sum of squares by
    2 * (open[h] - open[g]) + 2, and by 1 - 2 * open[g] if it becomes full.
    A new sequence is opened only if no open one has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        old = gaps[size:]
        change = np.where(old > 0, 2 * (gaps[:capacity + 1 - size] - old) + 2, np.iinfo(np.int64).max)
        if old[0]:
            change[0] = 1 - 2 * old[0]
        left = int(change.argmin())
        if old[left]:
            gap = left + size
            gaps[gap] -= 1
            sequence[i], offset[i] = members[gap].pop(), capacity - gap
        else:
            left = capacity - size
            sequence[i] = made
            made += 1
        if left:
            gaps[left] += 1
            members[left].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to
    ``capacity``.  Pieces fill each sequence from offset 0 without gaps.

    The rows are first written to the shared folder, each with the random
    number that deals it to a group, so that a lost task is repeated on the
    same group.  Pass only narrow columns; existing ones of these two names
    are replaced.
    """
    spark = pieces.sparkSession
    path = work_folder(spark, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("__deal", F.rand(11)).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = max(1, -(-stored.count() // group_rows))
    schema = StructType([f for f in stored.schema if f.name != "__deal"]
                        + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_by_squares(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=["__deal", "__group"]).assign(
            sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    return (stored.withColumn("__group", F.floor(F.col("__deal") * groups)).groupBy("__group")
            .applyInPandas(place, schema))


def fill_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from placed pieces with their
    ``ids``: one row each, with the ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Place of every piece of ``docs``, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_dir)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
