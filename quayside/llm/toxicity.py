"""Score texts for toxicity by their nearest labelled examples.

Texts become TF-IDF vectors.  Their terms are the words and word beginnings
that are clearly more common in toxic or in clean examples; all other words
count as one more term, so that a long text with one telling word stays apart
from a short one.  An inverted index over the examples keeps, for each term,
the largest weight in each block of examples.  This bounds the cosine of a
whole block, so that only blocks that may hold one of the nearest examples are
scored, exactly.  The nearest examples vote, closer ones with more weight, and
a monotone curve fitted on the examples' own votes turns votes into chances.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType)

from quayside.llm.batches import id_and_text, map_texts, text_slices
from quayside.session import read_table, work_folder

# Labelled texts that the examples are taken from at most, the bound of the whole model.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
# Evidence that a term tells toxic from clean texts: the log-likelihood ratio
# that chance exceeds once in two million terms.
MIN_EVIDENCE = 25.0
# Such a term is also this many times as common in one kind of text as in the other.
MIN_CONTRAST = 2.0
# Letters of a word beginning.
BEGINNING = 5
BLOCK = 64
# Added to a distance before it divides an example's vote.
NEAREST = 0.05
TOXIC_FROM = 0.3

# Letters of lower-case text: a-z and all characters of other scripts, but no punctuation.
_WORD = re.compile("[a-z\u00c0-\u1fff\u3040-\U0010ffff]+")
# Terms that a task counts before it passes them on.
_HELD_TERMS = 200_000


class Terms:
    """Numbered terms: whole words, and word beginnings marked by a hyphen."""

    def __init__(self, terms: list[str]):
        self.words = {t: i for i, t in enumerate(terms) if t[-1] != "-"}
        self.beginnings = {t[:-1]: i for i, t in enumerate(terms) if t[-1] == "-"}
        self.other = len(terms)

    def find(self, text: str | None) -> tuple[tuple[int, int], ...]:
        """Known terms of a text by number, each with 1 + the binary logarithm
        of its count, rounded down.  Words without a known term count together
        as the term ``other``."""
        words = _WORD.findall((text or "").lower())
        counts, often, rest = Counter(words), Counter(), len(words)
        begun = {w for w in counts if w[:BEGINNING] in self.beginnings and len(w) > BEGINNING}
        whole = counts.keys() & self.words.keys()
        for word in whole | begun:
            rest -= counts[word]
        for word in whole:
            often[self.words[word]] += counts[word]
        for word in begun:
            often[self.beginnings[word[:BEGINNING]]] += counts[word]
        if rest:
            often[self.other] = rest
        return tuple(sorted((term, n.bit_length()) for term, n in often.items()))


def choose_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """Up to ``limit`` different texts of ``docs`` (doc_id, text) that have a
    label in ``labels`` (doc_id, toxic), in the order of their hashes, written to
    the shared folder.  Copies of a text are one example with the smallest id,
    toxic if at least half are; rows with a null are left out.  Only hashes
    are shuffled for the choice, not texts."""
    path = work_folder(docs.sparkSession, "examples")
    hashes = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("hash"))
    chosen = hashes.join(labels.where("toxic IS NOT NULL"), "doc_id").groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")).orderBy("hash").limit(limit)
    docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(
        ["hash"]).select("doc_id", "toxic", "text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def telling_terms(examples: DataFrame, toxic: int, clean: int, evidence: float = MIN_EVIDENCE) -> list[str]:
    """Terms whose share of toxic examples differs clearly from that of clean ones."""
    def count(batches):
        held = {True: Counter(), False: Counter()}

        def flush():
            for label, own in held.items():
                yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.array([label] * len(own), pa.bool_()),
                                                  pa.array(own.values(), pa.int64())], names=["term", "toxic", "n"])
                own.clear()
        for batch in text_slices(batches):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(_WORD.findall(text.lower()))
                held[label].update(words | {w[:BEGINNING] + "-" for w in words if len(w) > BEGINNING})
                if len(held[label]) > _HELD_TERMS:
                    yield from flush()
        yield from flush()

    def entropy(x):
        return f"({x}) * ln(greatest({x}, 1))"

    every = toxic + clean
    ratio = " + ".join(map(entropy, ("a", "b", f"{toxic} - a", f"{clean} - b", f"{every}"))) + " - " + " - ".join(
        map(entropy, ("a + b", f"{every} - a - b", f"{toxic}", f"{clean}")))
    found = examples.select("text", "toxic").mapInArrow(count, "term string, toxic boolean, n long").groupBy("term").agg(
        F.sum(F.expr("IF(toxic, n, 0)")).alias("a"), F.sum(F.expr("IF(toxic, 0, n)")).alias("b"))
    shares = f"a * {clean}L", f"b * {toxic}L"
    told = found.where(f"2 * ({ratio}) >= {evidence}").where(f"greatest({', '.join(shares)}) >= {MIN_CONTRAST} * least({', '.join(shares)})")
    return sorted(r.term for r in told.select("term").collect())


def inverse_frequencies(docs: DataFrame, terms: Terms) -> np.ndarray:
    """Inverse document frequency of each term over all ``docs``."""
    def count(batches):
        seen, n = np.zeros(terms.other + 1, np.int64), 0
        for batch in text_slices(batches):
            for text in batch.column("text").to_pylist():
                n += 1
                for term, _ in terms.find(text):
                    seen[term] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], n))], names=["term", "n"])

    counts = {r.term: r.total for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("total")).collect()}  # a row per term
    seen = np.array([counts.get(i, 0) for i in range(terms.other + 1)])
    return np.log((1 + counts.get(-1, 0)) / (1 + seen)) + 1


class ExampleIndex:
    """Index over the examples' unit vectors: for each term, its largest weight
    in each block of examples, and for each block, the vectors themselves."""

    def __init__(self, terms: Terms, idf: np.ndarray, ids: list[int], toxic: list[bool], counts: list):
        self.terms, self.idf = terms, idf
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        vectors = [self.weights(c) for c in counts]
        # Examples with the same strong terms stand together, which keeps the
        # bounds tight; equal vectors stand in the order of their ids.
        place = sorted(range(len(ids)), key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1], kind="stable")].tolist(),
                                                       vectors[i][1].tolist(), ids[i]))
        self.ids, self.toxic = np.array(ids, np.int64)[place], np.array(toxic, bool)[place]
        self.term, self.weight = (np.concatenate([vectors[i][x] for i in place]) for x in (0, 1))
        sizes = [len(vectors[i][0]) for i in place]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.highest = np.zeros((len(idf), -(-len(ids) // BLOCK)))
        self.lowest_id = np.minimum.reduceat(self.ids, np.arange(0, len(ids), BLOCK))
        np.maximum.at(self.highest, (self.term, np.repeat(np.arange(len(ids)), sizes) // BLOCK), self.weight)

    def weights(self, counts) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a unit TF-IDF vector."""
        terms, often = np.array(counts, np.int64).T
        weight = often * self.idf[terms]
        return terms, weight / np.linalg.norm(weight)

    def nearest(self, counts, k: int = NEIGHBOURS, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine and these cosines, exact to
        six digits.  Ties go to smaller ids; the example with the id ``without``
        is passed over."""
        terms, weight = self.weights(counts)
        query = np.zeros(len(self.idf))
        query[terms] = weight
        bounds = (weight @ self.highest[terms] + 1e-9).round(6)
        order = np.lexsort((self.lowest_id, -bounds)).tolist()
        found, scores, last = np.zeros(0, np.int64), np.zeros(0), None
        for block in order:
            if last and (-bounds[block], self.lowest_id[block]) > last:
                break  # neither this block nor a later one has a better example
            first, end = block * BLOCK, min((block + 1) * BLOCK, len(self.ids))
            own = slice(self.starts[first], self.starts[end])
            cosines = np.add.reduceat(query[self.term[own]] * self.weight[own], self.starts[first:end] - self.starts[first])
            found, scores = np.append(found, np.arange(first, end)), np.append(scores, cosines.round(6))
            if without is not None:
                others = self.ids[found] != without
                found, scores = found[others], scores[others]
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                last = (-scores[-1], self.ids[found[-1]])
        return found, scores

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the toxic ones among the nearest examples, weighted by closeness."""
        weight = 1 / (NEAREST + 1 - np.minimum(cosines, 1))
        return float(weight @ self.toxic[found] / weight.sum()) if len(found) else 0.0


def rising_curve(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of being toxic for a vote: isotonic regression, smoothed by one
    more example of the overall share in each step."""
    steps = []
    for vote in np.unique(votes):
        own = votes == vote
        steps.append([toxic[own].sum(), own.sum(), vote * own.sum()])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [x + y for x, y in zip(steps[-1], last)]
    hits, n, total = np.array(steps, float).T
    return total / n, np.maximum.accumulate((hits + toxic.mean()) / (n + 1))


def fit_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES) -> ExampleIndex | None:
    """Index of the labelled texts among ``docs`` (see ``choose_examples``), with
    term frequencies of all of them.  None if no labelled text has a word."""
    examples = choose_examples(docs, labels, limit)
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    terms = Terms(telling_terms(examples, sizes.get(True, 0), sizes.get(False, 0)))
    idf = inverse_frequencies(docs, terms)

    counted = StructType([StructField("doc_id", LongType()), StructField("toxic", BooleanType()),
                          StructField("counts", ArrayType(ArrayType(IntegerType())))])

    def make():
        return lambda batch: {"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                              "counts": [terms.find(t) for t in batch["text"]]}

    rows = [r for r in map_texts(examples, make, counted).collect() if r.counts]  # at most ``limit``
    if not rows:
        return None
    index = ExampleIndex(terms, idf, [r.doc_id for r in rows], [r.toxic for r in rows], [r.counts for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge():
        return lambda batch: {"toxic": batch["toxic"], "vote": [
            shared.value.vote(*shared.value.nearest(c, without=i)) if (c := terms.find(t)) else None
            for i, t in zip(batch["doc_id"], batch["text"])]}

    votes = map_texts(examples, judge, StructType([StructField("toxic", BooleanType()), StructField("vote", DoubleType())]))
    known = [r for r in votes.collect() if r.vote is not None]
    index.curve = rising_curve(np.array([r.vote for r in known]), np.array([r.toxic for r in known], float))
    return index


SCORED = StructType([
    StructField("doc_id", LongType()), StructField("score", DoubleType()), StructField("predicted", IntegerType()),
    StructField("evidence", ArrayType(LongType())), StructField("similarities", ArrayType(DoubleType()))])


def score_toxicity(docs: DataFrame, index: ExampleIndex | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that each whole text is toxic, one row per input row: doc_id,
    score, predicted (1 from ``TOXIC_FROM`` on), and as evidence the ids of the
    nearest examples with their cosines.

    A null text or one without letters scores 0 and has no evidence, as does
    every text without an index.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make():
        known = shared.value

        @lru_cache(100_000)
        def judge(counts):
            found, cosines = known.nearest(counts)
            return float(np.interp(known.vote(found, cosines), *known.curve)), known.ids[found].tolist(), cosines.tolist()

        def apply(batch):
            counts = [known.terms.find(t) if known else () for t in batch["text"]]
            scores, evidence, cosines = zip(*[judge(c) if c else (0.0, [], []) for c in counts])
            return {"doc_id": batch["doc_id"], "score": scores, "predicted": [int(s >= TOXIC_FROM) for s in scores],
                    "evidence": evidence, "similarities": cosines}
        return apply

    return map_texts(id_and_text(docs, id_col, text_col), make, SCORED)


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from training: a quarter of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    index = fit_examples(docs, labels)
    return score_toxicity(docs, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence", "similarities")
