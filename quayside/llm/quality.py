"""Quality rules for whole texts.

Two tests decide whether a text is kept.  Plain counts catch texts that are
too short or repeat themselves.  A likelihood ratio then compares how common
the text's byte 4-grams are in trusted texts and in the whole corpus: both
are multinomials over hashed 4-grams, and the log ratio is averaged over the
text, so that its length doesn't matter.  There are at least as many hash
buckets as different 4-grams, so that rare ones don't hide among common ones
in a large corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from quayside.llm.batches import id_and_text, keep_texts, map_texts, text_slices
from quayside.session import read_table, work_folder

# Buckets at least; a larger corpus gets more, up to one for each possible 4-gram.
MIN_BUCKET_BITS = 16
# Different 4-grams that a task counts before it passes them on.
HELD_GRAMS = 1 << 21
# Mean log ratio below which a text is refused: its 4-grams are then on
# average 40 % rarer in trusted texts than in the corpus.
MIN_RATIO = -0.5
# Counts are smoothed as if each 4-gram had been seen so often at the corpus's own rate.
PRIOR_COUNT = 5.0
# Trusted texts used for the target side.
MAX_TRUSTED = 100_000

_WINDOW = 5
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, _WINDOW + 1)], np.uint64)


def gram_codes(data: bytes) -> np.ndarray:
    """Scrambled 32-bit code of each byte 4-gram, different for different ones."""
    a = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(a) < 4:
        return np.zeros(0, np.uint32)
    grams = a[:-3] | a[1:-2] << 8 | a[2:-1] << 16 | a[3:] << 24
    return grams * np.uint32(0x9E3779B1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 5-word window that occurs twice or more in the text."""
    n = len(words)
    if n <= _WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = sum(codes[k:n - _WINDOW + 1 + k] * _MIX[k] for k in range(_WINDOW))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hits = np.flatnonzero(np.isin(windows, again))
    edges = np.zeros(n + 1, np.int32)
    edges[hits] += 1
    edges[hits + _WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> dict:
    """Counts of one text; words are runs without ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return {"n_words": len(words), "word_chars": len(text) - (len(data) - sum(map(len, words))),
            "n_symbols": len(data) - len(data.translate(None, b"#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words)}


_COUNTS = StructType([StructField(f, LongType()) for f in ("gram", "corpus", "trusted")])


def _add_up(parts: list[tuple]) -> tuple:
    """Sum counts (codes, corpus, trusted) by code."""
    codes, corpus, trusted = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.add.reduceat(corpus[order], starts), np.add.reduceat(trusted[order], starts)


def gram_log_ratios(docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log ratio of each 4-gram bucket between trusted texts and all texts.

    Every text of ``docs`` (columns doc_id, text) is counted.  The trusted
    side takes at most ``max_trusted`` ids, those with the lowest hash, so
    that the ids can be broadcast.  Each 4-gram's counts are stored in the
    shared folder; their number sets that of the buckets, a power of two.
    A bucket is the top bits of a 4-gram's code.
    """
    few = trusted_ids.toDF("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.join(F.broadcast(few.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches):
        held, size = [], 0

        def send(codes, corpus, trusted):
            for k in range(0, len(codes), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[k:k + (1 << 16)], pa.int64()) for c in (codes.astype(np.int64), corpus, trusted)],
                    names=_COUNTS.names)
        for batch in text_slices(batches):
            grams = [gram_codes((t or "").encode()) for t in batch.column("text").to_pylist()]
            good = [g for g, known in zip(grams, batch.column("trusted").to_pylist()) if known]
            codes, corpus = np.unique(np.concatenate(grams), return_counts=True)
            if not len(codes):
                continue
            trusted = np.zeros(len(codes), np.int64)
            if good:
                found, times = np.unique(np.concatenate(good), return_counts=True)
                trusted[np.searchsorted(codes, found)] = times
            held.append((codes, corpus, trusted))
            size += len(codes)
            if size >= HELD_GRAMS:
                held = [_add_up(held)]
                size = len(held[0][0])
                if size >= HELD_GRAMS // 2:
                    yield from send(*held[0])
                    held, size = [], 0
        if held:
            yield from send(*_add_up(held))

    path = work_folder(docs.sparkSession, "gram-counts")
    marked.select("text", "trusted").mapInArrow(count, _COUNTS).groupBy("gram").agg(
        F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    bits = max(MIN_BUCKET_BITS, (counts.count() - 1).bit_length())
    sums = counts.groupBy(F.shiftright("gram", 32 - bits).alias("bucket")).agg(
        F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas()
    corpus, trusted = np.zeros(1 << bits), np.zeros(1 << bits)
    corpus[sums["bucket"]], trusted[sums["bucket"]] = sums["corpus"], sums["trusted"]
    if not trusted.sum():
        return np.zeros(1 << bits, np.float32)
    scaled = trusted * (corpus.sum() / trusted.sum())
    return np.log((scaled + PRIOR_COUNT) / (corpus + PRIOR_COUNT)).astype(np.float32)


VERDICT_SCHEMA = StructType(
    [StructField(f, LongType()) for f in (
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
       StructField("log_ratio", DoubleType())])


def quality_judge(ratios: np.ndarray, min_ratio: float):
    """Function that gives a text's counts, ratio and verdict."""
    shift = np.uint32(33 - len(ratios).bit_length())

    def judge(text):
        counts = text_counts(text)
        buckets = gram_codes((text or "").encode()) >> shift
        ratio = float(ratios[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0
        failed = counts["n_words"] < 10 or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        return counts | {"base_failed": failed, "kept": not failed and ratio >= min_ratio, "log_ratio": ratio}
    return judge


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_ratio: float = MIN_RATIO) -> DataFrame:
    """Counts, likelihood ratio and verdict for each text, one row per row.

    ``base_failed``: under 10 words, or over 20 % of the words lie in
    repeated 5-word windows.  ``kept`` is false then, or when ``log_ratio``
    is below ``min_ratio``.  ``trusted_ids`` has one column, the ids of
    known good texts; without any, every ratio is 0.

    A null text counts as empty and so fails.  Repeated rows are judged
    alike; null ids come back as they are; other columns are ignored.
    """
    rows = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(gram_log_ratios(rows, trusted_ids))

    def make():
        judge = quality_judge(shared.value, min_ratio)

        def apply(batch):
            found = [judge(t) for t in batch["text"]]
            return {"doc_id": batch["doc_id"]} | {f: [x[f] for x in found] for f in VERDICT_SCHEMA.names[1:]}
        return apply

    return map_texts(rows, make, VERDICT_SCHEMA)


def of_good_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_ratio: float = MIN_RATIO) -> DataFrame:
    """Rows of ``docs`` that ``judge_quality`` keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(gram_log_ratios(id_and_text(docs, id_col, text_col), trusted_ids))

    def make():
        judge = quality_judge(shared.value, min_ratio)
        return lambda text: judge(text)["kept"]
    return keep_texts(docs, make, text_col)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
