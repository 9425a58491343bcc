"""Remove passages that repeat across documents.

Every run of three consecutive sentences is hashed.  Runs are compared over
all documents, and a sentence is covered if any run that holds it occurred
earlier: in a document with a smaller id, or further up in the same one.
A covered stretch grows by the words around it that are the same where it
occurred first, so that it ends where the copied passage does.  It is removed
if it is long enough to be a copy rather than a common phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quayside.llm.batches import id_and_text, map_texts, text_slices
from quayside.session import read_table, stored

RUN = 3
# Shorter repeated passages are common phrases; the usual limit for copies is 50 tokens, about so many words.
MIN_WORDS = 35
# Sentences of so many words or more are also cut within, at least once in as many words, so that
# long ones don't hide a passage.
WINDOW = 12
# Words that a stretch can grow by on each side, and bits by which each is compared: both sides fit into 64
# bits.  Different words look alike once in seven times, which costs a sixth of a word a side on average.
AROUND, BITS = 10, 3

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_WIDE_STOPS = [c.encode() for c in "。！？"]


class Sentences(NamedTuple):
    """Words and sentences of a text: start and end byte and hash of each
    word, and the first word of each sentence, followed by the number of words."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    edges: np.ndarray


def _words(low: bytes, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word.  In scripts written without spaces
    (Chinese, Japanese, Thai, Lao) each character is one."""
    space = np.concatenate([[True], _SPACE[a], [True]])
    opens = space[:-1] & ~space[1:]
    if not low.isascii():
        b = np.append(a[1:], np.uint8(0))
        wide = np.flatnonzero((a >= 0xE3) & (a <= 0xE9) | (a == 0xEF) & (b >= 0xBC) & (b <= 0xBD)
                              | (a == 0xE0) & (b >= 0xB8) & (b <= 0xBB))
        opens[wide] = True
        opens[wide + 3] |= ~space[wide + 4]
    return np.flatnonzero(opens), np.flatnonzero(~space[:-1] & (space[1:] | opens))


def split_sentences(data: bytes) -> Sentences:
    """Sentences of a UTF-8 text.

    A sentence ends at a word that closes with a full stop, an exclamation or
    a question mark, or before a line break.  Longer ones are cut after the
    word with the lowest hash of each ``WINDOW`` words, which depends only on
    the words around the cut.  A-Z count as lower case.
    """
    low = data.lower()
    a = np.frombuffer(low, np.uint8)
    starts, ends = _words(low, a)
    if not len(starts):
        return Sentences(starts, ends, starts, np.zeros(1, np.int64))
    lengths = ends - starts
    tail = [a[ends - k].astype(np.uint32) * (lengths >= k) for k in (1, 2, 3, 4)] if len(a) > 3 else [
        np.where(lengths >= k, a[np.maximum(ends - k, 0)], 0).astype(np.uint32) for k in (1, 2, 3, 4)]
    codes = (tail[0] | tail[1] << np.uint32(8) | tail[2] << np.uint32(16) | tail[3] << np.uint32(24)) * np.uint32(0x9E3779B1)
    codes ^= codes >> np.uint32(15)
    last = _STOP[a[ends - 1]]
    for stop in _WIDE_STOPS:
        if stop in low:
            last |= (tail[2] == stop[0]) & (tail[1] == stop[1]) & (tail[0] == stop[2])
    line = np.searchsorted(np.flatnonzero(a == 10), starts)
    last[:-1] |= line[1:] > line[:-1]
    last[-1] = True
    n = len(starts) - WINDOW + 1
    if n > 0:
        sentence = np.cumsum(last) - last
        order = codes.astype(np.uint64) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64)
        while len(order) > n:  # each value becomes the lowest of twice as many, up to WINDOW
            step = min(len(codes) - len(order) + 1, len(order) - n)
            order = np.minimum(order[:-step], order[step:])
        cuts = (order[sentence[WINDOW - 1:] == sentence[:n]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        last[cuts[(cuts == 0) | (codes[cuts] != codes[cuts - 1])]] = True  # a word that only repeats is no cut
    return Sentences(starts, ends, codes, np.concatenate([[0], np.flatnonzero(last) + 1]))


def run_hashes(data: bytes, text: Sentences) -> np.ndarray:
    """Hash of the ``RUN`` sentences from each sentence on."""
    low, digest = data.lower(), xxhash.xxh3_64_intdigest
    firsts, lasts = text.starts[text.edges[:-RUN]], text.ends[text.edges[RUN:] - 1]
    return np.array([digest(low[s:e]) for s, e in zip(firsts.tolist(), lasts.tolist())], np.uint64).view(np.int64)


def words_around(text: Sentences, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Short codes of the ``AROUND`` words before word ``first`` and of those
    from word ``end`` on, the nearest lowest; 0 beyond the text."""
    none = np.zeros(AROUND, np.int64)
    codes = np.concatenate([none, 1 + text.codes.astype(np.int64) % ((1 << BITS) - 1), none])
    out = np.zeros(len(first), np.int64)
    for k in range(AROUND):
        out |= codes[first + (AROUND - 1 - k)] << BITS * k | codes[end + (AROUND + k)] << BITS * (AROUND + k)
    return out


def _equal_words(a: int, b: int) -> tuple[int, int]:
    """How many words before and after are the same in two such codes."""
    mask, found = (1 << BITS) - 1, []
    for side in (0, AROUND):
        n = 0
        while n < AROUND and (a >> BITS * (side + n)) & mask == (b >> BITS * (side + n)) & mask != 0:
            n += 1
        found.append(n)
    return found[0], found[1]


def drop_runs(text: str, removed: dict[tuple[int, int], int], min_words: int) -> tuple[str, int, int]:
    """Text without the passages that ``removed`` runs cover, with the numbers
    of sentences before and removed.

    ``removed`` gives, by first sentence and hash, the words around the run
    where it occurred first.
    """
    data = text.encode()
    parts = split_sentences(data)
    starts, edges = parts.starts, parts.edges
    sentences, dropped = len(edges) - 1, 0
    hashes = run_hashes(data, parts).tolist() if removed else []
    found = {i: removed[i, code] for i, code in enumerate(hashes) if (i, code) in removed}
    covered = np.zeros(sentences + 2, np.int8)
    for i in found:
        covered[i + 1:i + 1 + RUN] = 1
    gone = np.zeros(len(starts) + 2, np.int8)
    for i, j in np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist():
        first, end = int(edges[i]), int(edges[j])
        around = int(words_around(parts, edges[i:i + 1], edges[j:j + 1])[0])
        first -= _equal_words(around, found[i])[0]
        end += _equal_words(around, found[j - RUN])[1]
        if end - first >= min(min_words, len(starts)):
            gone[first + 1:end + 1] = 1
            dropped += j - i
    if not dropped:
        return text, sentences, 0
    places = np.append(starts, len(data))
    bounds = [0, *places[np.flatnonzero(np.diff(gone))].tolist(), len(data)]
    return b"".join(data[s:e] for s, e in zip(bounds[::2], bounds[1::2])).decode(), sentences, dropped


_RUNS = StructType([StructField("doc_id", LongType()), StructField("at", IntegerType()), StructField("run", LongType()),
                    StructField("around", LongType())])
CLEAN_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("text", StringType()), StructField("n_sentences", LongType()),
    StructField("n_removed", LongType())])


def sentence_runs(rows: DataFrame) -> DataFrame:
    """Every run of ``rows`` (doc_id, text): doc_id, first sentence, hash, and the words around it."""
    def make():
        def apply(batch):
            ids, columns = [], [[np.zeros(0, np.int64)] for _ in range(3)]
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = (text or "").encode()
                parts = split_sentences(data)
                hashes = run_hashes(data, parts)
                ids.extend([doc_id] * len(hashes))
                if len(hashes):
                    for column, values in zip(columns, (
                            np.arange(len(hashes)), hashes, words_around(parts, parts.edges[:-RUN], parts.edges[RUN:]))):
                        column.append(values)
            return {"doc_id": ids} | {f: np.concatenate(c) for f, c in zip(_RUNS.names[1:], columns)}
        return apply

    return map_texts(rows, make, _RUNS)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          others: bool = False, min_words: int = MIN_WORDS) -> DataFrame:
    """Each text without passages that occurred earlier (doc_id, text,
    n_sentences, n_removed), one row per input row.

    The first occurrence of a run stays: that in the smallest id, then the
    highest up.  Passages of under ``min_words`` words stay, unless they are
    a whole text.  Of exact copies all but the first end up empty; rows are
    never dropped.  Texts of under three sentences stay as they are, a
    null text stays null.  Rows that share an id (or have none) count as
    one document: what repeats only among them stays if it stands at the
    same place.  With ``others``, all columns but the text come back too, in
    a struct of that name.
    """
    rows = id_and_text(docs, id_col, text_col)
    runs = sentence_runs(rows)
    repeated = runs.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at", "around")).alias("first")).where("n > 1")
    # Both aggregates are stored before they are joined, so that frequent runs and ids can be split over tasks.
    later = runs.select("doc_id", "at", "run").join(stored(repeated.select("run", "first"), "repeated-runs"), "run").where(
        "NOT (doc_id <=> first.doc_id AND at = first.at)")
    removed = stored(later.groupBy(F.col("doc_id").alias("own")).agg(
        F.collect_set(F.struct("at", "run", "first.around")).alias("removed")), "removed-runs")
    schema = CLEAN_SCHEMA
    if others:
        kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("others")
        rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), kept)
        schema = StructType([*CLEAN_SCHEMA, rows.schema["others"]])
    marked = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("own")), "left").drop("own")

    def clean(batches):
        for batch in text_slices(batches):
            lists = batch.column("removed")
            at, run, around = (c.to_pylist() for c in lists.flatten().flatten())
            stops = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            found = [(None, 0, 0) if t is None else drop_runs(t, dict(zip(zip(at[s:e], run[s:e]), around[s:e])), min_words)
                     for t, s, e in zip(batch.column("text").to_pylist(), [0, *stops], stops)]
            texts, before, gone = zip(*found)
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([batch.column("others")] if others else []), names=schema.names)

    return marked.mapInArrow(clean, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents"))
