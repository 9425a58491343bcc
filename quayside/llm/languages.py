"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of order 4 over folded
letters.  A text's language is the one whose model gives the lowest
cross-entropy per letter.

Letters fold into 63 classes: a-z keep one each, all others are hashed
into the remaining 37; everything that is no letter separates words.  A
4-gram is then a 24-bit hash, which bounds a model's size however large the
corpus is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from quayside.llm.batches import id_and_text, keep_texts, map_texts, text_slices
from quayside.session import read_table

ORDER, BITS = 4, 6
DISCOUNT = 0.75
UNKNOWN = "und"
# A text is rejected if its cross-entropy (nats a letter) exceeds the
# language's own mean by this margin plus so many standard errors.
MARGIN, STANDARD_ERRORS = 0.75, 6.0


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of each code point in the two lower Unicode planes, 0 for no letter."""
    classes = np.zeros(0x20000, np.uint8)
    for point in range(len(classes)):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            classes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return classes


def gram_codes(text: str | None) -> np.ndarray:
    """24-bit code of the 4-gram that ends at each letter or word end;
    empty for a text without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    symbols = np.where(points < 0x20000, _letter_classes()[np.minimum(points, 0x1FFFF)],
                       (27 + points % 37).astype(np.uint8) * np.array(points < 0x323B0))
    if not symbols.any():
        return np.zeros(0, np.uint32)
    before = np.concatenate([[0], symbols[:-1]])
    kept = symbols[(symbols > 0) | (before > 0)].astype(np.uint32)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint32), kept])
    n = len(kept)
    return sum(padded[k:k + n] << np.uint32(BITS * (ORDER - 1 - k)) for k in range(ORDER))


class GramIndex:
    """Place of any 4-gram among sorted codes, or -1, in 3 MB: a bit for each
    possible one, in words of 64, and how many codes come before each word."""

    def __init__(self, known: np.ndarray):
        codes = known.astype(np.uint64)
        self.words = np.zeros(1 << BITS * ORDER - 6, np.uint64)
        np.bitwise_or.at(self.words, codes >> np.uint64(6), np.uint64(1) << (codes & np.uint64(63)))
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int32) - counts

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        at, bit = codes >> 6, np.uint64(1) << (codes & 63).astype(np.uint64)
        word = self.words[at]
        return np.where(word & bit, self.before[at] + np.bitwise_count(word & (bit - np.uint64(1))), -1)


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages in sorted hash arrays.

    ``keys[k]`` holds the sorted codes of the (k+1)-grams seen in any
    language and ``logs[k]`` their log probability in each.  ``backoff[k]``
    has the log weight that a k+1 symbols long context leaves to shorter
    ones, by the same keys.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[np.ndarray]
    mean: np.ndarray
    deviation: np.ndarray

    def index(self) -> GramIndex:
        """Place of each possible 4-gram in the top array, or -1."""
        return GramIndex(self.keys[-1])

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each gram's last symbol, a column per language."""
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out = self.logs[order - 1][at]
        missing = np.flatnonzero(keys[at] != codes)
        if len(missing):
            rest, known = codes[missing], self.keys[order - 2]
            at = np.minimum(np.searchsorted(known, rest >> BITS), len(known) - 1)
            weight = np.where((known[at] == rest >> BITS)[:, None], self.backoff[order - 2][at], 0)
            out[missing] = weight + self.log_probabilities(rest & ((1 << BITS * (order - 1)) - 1), order - 1)
        return out


def _interpolate(codes: np.ndarray, counts: np.ndarray):
    """One language's log probabilities and context weights by order, from
    the sorted codes and counts of its 4-grams."""
    levels = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):  # how many different symbols precede each shorter gram
        levels.append(np.unique(levels[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
    symbols, seen = levels.pop()
    share = DISCOUNT * len(symbols) / seen.sum() / (1 << BITS)  # for each symbol, seen or not
    chance = np.full(1 << BITS, share)
    chance[symbols] += (seen - DISCOUNT) / seen.sum()
    lower = (np.arange(1 << BITS), chance)
    grams, backoff = [(lower[0], np.log(chance))], []
    for order, (keys, seen) in enumerate(reversed(levels), 2):
        contexts, where = np.unique(keys >> BITS, return_inverse=True)
        total, kinds = np.bincount(where, seen), np.bincount(where)
        left = DISCOUNT * kinds / total
        shorter = lower[1][np.searchsorted(lower[0], keys & ((1 << BITS * (order - 1)) - 1))]
        chance = (seen - DISCOUNT) / total[where] + left[where] * shorter
        lower = (keys, chance)
        grams.append((keys, np.log(chance)))
        backoff.append((contexts, np.log(left)))
    return grams, backoff


def build_models(languages: list[str], tables: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's sorted 4-gram codes and their counts."""
    made = [_interpolate(codes.astype(np.int64), counts) for codes, counts in tables]
    models = LanguageModels(languages, [], [], [], np.zeros(len(made)), np.zeros(len(made)))
    for order in range(ORDER):
        keys = np.unique(np.concatenate(
            [g[order][0] for g, _ in made] + [b[order][0] for _, b in made if order < ORDER - 1]))
        models.keys.append(keys)
        models.logs.append(np.full((len(keys), len(made)), np.nan, np.float32))
        for i, (grams, _) in enumerate(made):
            models.logs[order][np.searchsorted(keys, grams[order][0]), i] = grams[order][1]
        if order < ORDER - 1:
            weights = np.zeros((len(keys), len(made)), np.float32)
            for i, (_, backoff) in enumerate(made):
                weights[np.searchsorted(keys, backoff[order][0]), i] = backoff[order][1]
            models.backoff.append(weights)
        gaps, columns = np.nonzero(np.isnan(models.logs[order]))
        if len(gaps):  # not seen in this language: back off within it
            for i in range(len(made)):
                rest = keys[gaps[columns == i]]
                context = np.minimum(np.searchsorted(models.keys[order - 1], rest >> BITS), len(models.keys[order - 1]) - 1)
                weight = np.where(models.keys[order - 1][context] == rest >> BITS, models.backoff[order - 1][context, i], 0)
                models.logs[order][gaps[columns == i], i] = weight + models.log_probabilities(
                    rest & ((1 << BITS * order) - 1), order)[:, i]
    for i, (codes, counts) in enumerate(tables):
        cost = -models.logs[-1][np.searchsorted(models.keys[-1], codes), i]
        models.mean[i] = np.average(cost, weights=counts)
        models.deviation[i] = np.sqrt(np.average((cost - models.mean[i]) ** 2, weights=counts))
    return models


_GRAMS = StructType([StructField("lang", StringType()), StructField("code", IntegerType()),
                     StructField("n", LongType())])


def fit_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Fit a model for each language on all rows that have one.

    Each task counts its own 4-grams and sends one row for each; the driver
    gets one row per language and 4-gram, at most 2**24 for a language.
    Null texts teach nothing.  None if there is no letter to learn from.
    """
    rows = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")

    def count(batches):
        totals: dict = {}

        def add(lang, codes, counts):
            if lang in totals:
                keys, where = np.unique(np.concatenate([totals[lang][0], codes]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                codes = keys
            totals[lang] = codes, counts

        for batch in text_slices(batches):
            found: dict = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found.setdefault(lang, []).append(gram_codes(text))
            for lang, codes in found.items():
                ordered = np.sort(np.concatenate(codes))
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
                add(lang, ordered[first], np.diff(np.append(first, len(ordered))))
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int32()), pa.array(counts, pa.int64())],
                names=_GRAMS.names)

    sums = rows.mapInArrow(count, _GRAMS).groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return None
    groups = {lang: part.sort_values("code") for lang, part in sums.groupby("lang")}
    languages = sorted(groups)
    return build_models(languages, [(groups[x]["code"].to_numpy(), groups[x]["n"].to_numpy()) for x in languages])


PREDICTION_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("lang_pred", StringType()), StructField("score", DoubleType()),
    StructField("cross_entropy", DoubleType()), StructField("rejected", BooleanType())])


def language_judge(known: LanguageModels | None):
    """Function that gives a text's language, score, cross-entropy and whether it is rejected."""
    places = known.index() if known else None

    def judge(text):
        codes = gram_codes(text)
        if known is None or not len(codes):
            return UNKNOWN, 0.0, None, True
        at = places[codes]
        rare = codes[at < 0]
        total = known.logs[-1][at[at >= 0]].sum(axis=0, dtype=np.float64)
        if len(rare):
            total = total + known.log_probabilities(rare.astype(np.int64)).sum(axis=0, dtype=np.float64)
        cost = -total / len(codes)
        best = int(np.argmin(cost))
        limit = known.mean[best] + MARGIN + STANDARD_ERRORS * known.deviation[best] / np.sqrt(len(codes))
        return (known.languages[best], float(1 / np.exp(cost[best] - cost).sum()), float(cost[best]),
                bool(cost[best] > limit))
    return judge


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Most likely language of each whole text, one row per input row.

    ``score`` is the language's share when each weighs in with its inverse
    perplexity.  ``rejected`` marks texts that fit no language: without a
    letter, or with a cross-entropy far above what the language's own texts
    have.  A null text or one without letters gives ``und`` and score 0, as
    does every text without models.  Equal languages: the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        judge = language_judge(shared.value)

        def apply(batch):
            found = [judge(t) for t in batch["text"]]
            return {"doc_id": batch["doc_id"]} | {
                f: [x[i] for x in found] for i, f in enumerate(PREDICTION_SCHEMA.names[1:])}
        return apply

    return map_texts(id_and_text(docs, id_col, text_col), make, PREDICTION_SCHEMA)


def in_known_language(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text isn't rejected (see ``identify_languages``)."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        judge = language_judge(shared.value)
        return lambda text: not judge(text)[-1]
    return keep_texts(docs, make, text_col)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a fifth of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    models = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
