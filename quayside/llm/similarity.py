"""Exact similarity join of texts on their word shingles.

Two texts link when the Jaccard similarity of their sets of five-word
shingles reaches the threshold.  No link is lost and no group of copies is
expanded into all its pairs.  The steps:

1. Texts with equal sets are one node from here on.
2. All shingles are counted.  The tokens of a set are ordered from rare to
   frequent, so that linked sets share one of their first few tokens.
3. Rare tokens are indexed one by one.  Frequent ones are indexed as
   combinations of two neighbours, over a longer prefix: sets that link
   without sharing a rare token differ so little that two frequent tokens
   stand next to each other in both.
4. Nodes that share an index entry are candidates.  Each is verified first
   against the entry's most typical node.  Only entries whose nodes are then
   still in different components are compared further: small sketches rule
   out most pairs, and no link.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from quayside.llm.batches import id_and_text, map_texts, text_slices
from quayside.llm.components import connected_components
from quayside.session import read_table, store, stored, work_folder

SHINGLE = 5
# Sets link when 4 * intersection >= 3 * union; the bounds below follow from it.
SIMILARITY = 0.75
# A token in at least so many sets counts as frequent.
FREQUENT = 16
# Frequent tokens sent to all tasks; beyond that, the threshold doubles until they fit.
MAX_FREQUENT = 1 << 20

_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # masks for the first k bytes
_PLACE = np.array([xxhash.xxh3_64_intdigest(f"place {k}") | 1 for k in range(SHINGLE)], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: bytes) -> np.ndarray:
    """Hash of each word, from all its bytes, eight at a time."""
    a = np.frombuffer(data, np.uint8)
    space = np.ones(len(a) + 2, bool)
    np.logical_or(a == 32, a - np.uint8(9) < 5, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    out = _mix((eight[starts] & _FIRST[np.minimum(length, 8)]) + length.astype(np.uint64) * _PLACE[0])
    done, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        at = np.minimum(starts[longer] + done, ends[longer] - 8)
        out[longer] = _mix(out[longer] * _PLACE[1] + eight[at])
        done += 8
        longer = longer[length[longer] > done]
    return out


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, A-Z in lower case.
    A text with fewer words is one shingle; one without words has none."""
    words = _word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    joined = sum(words[k:len(words) - size + 1 + k] * _PLACE[k] for k in range(size))
    ordered = np.sort(_mix(joined + np.uint64(size)))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def set_key(tokens: np.ndarray) -> int:
    """Signed 64-bit key that stands for a whole set."""
    return int(np.array(xxhash.xxh3_64_intdigest(tokens.tobytes()), np.uint64).view(np.int64))


def _new_sets(batches):
    """Key and tokens of each non-empty set that this task hasn't seen yet."""
    seen = set()
    for batch in text_slices(batches):
        for text in batch.column("text").to_pylist():
            tokens = shingle_set(text)
            if len(tokens) and (key := set_key(tokens)) not in seen:
                seen.add(key)
                yield key, tokens


def _in_batches(rows, schema: StructType, size: int = 20_000):
    """Record batches from an iterator of equally long column tuples."""
    held, count = [], 0

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=schema.names)
    for columns in rows:
        held.append(columns)
        count += len(columns[0])
        if count >= size:
            yield flush()
            held, count = [], 0
    if held:
        yield flush()


def frequent_tokens(rows: DataFrame, total: int, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Classes of tokens in ``frequent`` sets or more, sorted, and the binary
    logarithm of each count.

    A class is the top half of a token's hash.  Every token of every set is
    counted.  Tasks send sorted classes as differences, two bytes each, in
    parts of a few million that are counted apart.
    """
    bits = min(16, max(4, (total >> 21).bit_length()))

    def send(batches):
        held, count = [], 0

        def flush():
            classes = np.sort(np.concatenate(held))
            parts = classes >> np.uint32(32 - bits)
            cuts = np.flatnonzero(np.diff(parts)) + 1
            for own in np.split(classes, cuts):
                steps = np.diff(own, prepend=own[:1])
                narrow = steps.max() < 1 << 16
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(own[0]) >> (32 - bits)], pa.int32()), pa.array([int(own[0])], pa.int64()),
                     pa.array([bool(narrow)]), pa.array([steps.astype(np.uint16 if narrow else np.uint32).tobytes()])],
                    names=["part", "first", "narrow", "steps"])
        for _, tokens in _new_sets(batches):
            held.append((tokens >> np.uint64(32)).astype(np.uint32))
            count += len(tokens)
            if count >= 1 << 22:
                yield from flush()
                held, count = [], 0
        if held:
            yield from flush()

    def count(part: pd.DataFrame) -> pd.DataFrame:
        runs = [r.first + np.cumsum(np.frombuffer(r.steps, np.uint16 if r.narrow else np.uint32), dtype=np.int64)
                for r in part.itertuples()]
        classes = np.sort(np.concatenate(runs))
        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        counts = np.diff(np.append(starts, len(classes)))
        often = counts >= frequent
        return pd.DataFrame({"class": classes[starts[often]], "level": np.log2(counts[often]).astype(np.int32)})

    found = stored(rows.select("text").mapInArrow(send, "part int, first long, narrow boolean, steps binary")
                   .groupBy("part").applyInPandas(count, "class long, level int"), "frequent-shingles")
    lowest, kept = 0, 0
    for level, n in sorted(found.groupBy("level").count().collect(), reverse=True):
        if kept + n > MAX_FREQUENT:
            break
        lowest, kept = level, kept + n
    few = found.where(F.col("level") >= lowest).toPandas().sort_values("class") if kept else pd.DataFrame(
        {"class": [], "level": []})
    return few["class"].to_numpy(np.uint32), few["level"].to_numpy(np.uint8)


def index_entries(tokens: np.ndarray, classes: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single rare tokens and combinations of frequent ones to index for a set.

    Of n tokens, a linked set may miss ``spare`` = n - ceil(3n/4), and the
    two sets may differ in n/3 at most.
    """
    n = len(tokens)
    spare = n - -(-3 * n // 4)
    own = (tokens >> np.uint64(32)).astype(np.uint32)
    at = np.minimum(np.searchsorted(classes, own), len(classes) - 1) if len(classes) else np.zeros(n, np.int64)
    often = classes[at] == own if len(classes) else np.zeros(n, bool)
    rare = tokens[~often]
    if len(rare) > spare:
        return rare[:spare + 1], tokens[:0]
    usual = tokens[often][np.argsort(levels[at[often]], kind="stable")]
    # Among this many neighbours, two are shared by both sets with nothing between them.
    last = (n // 3 - len(rare) + 2) + (spare - len(rare))
    usual = usual[:max(last, 2)]
    return rare, _mix(usual[:-1] * _PLACE[0] + usual[1:] * _PLACE[1])


_ENTRIES = StructType([StructField("entry", LongType()), StructField("key", LongType()), StructField("n", IntegerType()),
                       StructField("reach", IntegerType()), StructField("rare", BooleanType())])
# End of a set whose rare tokens are all indexed.
_ALL = (1 << 31) - 1


def index_reach(n: int, single: np.ndarray) -> int:
    """How far the index covers a set's rare tokens: the top 31 bits of the
    last one indexed, or -1 - their number if no others follow."""
    return min(int(single[-1]) >> 33, _ALL - 1) if len(single) > n // 4 else -1 - len(single)


def shared_entries(rows: DataFrame, classes: np.ndarray, levels: np.ndarray) -> DataFrame:
    """Index entries that at least two different sets have: entry, key, n,
    reach (see ``index_reach``) and tokens.

    Near copies share many rare tokens that no other set has.  Tokens found in
    the same sets lead to the same pairs, so one entry stands for all of them;
    ``tokens`` is their number, and 0 for a combination."""
    known = rows.sparkSession.sparkContext.broadcast((classes, levels))

    def index(batches):
        def entries():
            for key, tokens in _new_sets(batches):
                single, pairs = index_entries(tokens, *known.value)
                both = np.concatenate([single, pairs]).view(np.int64)
                yield (both, np.full(len(both), key), np.full(len(both), len(tokens), np.int32),
                       np.full(len(both), index_reach(len(tokens), single), np.int32), np.arange(len(both)) < len(single))
        yield from _in_batches(entries(), _ENTRIES)

    path = work_folder(rows.sparkSession, "shingle-index")
    found = rows.select("text").mapInArrow(index, _ENTRIES)
    sets = F.collect_set(F.struct("key", "n", "reach"))  # a rare token is in few sets
    rare = (found.where("rare").select("entry", "key", "n", "reach").repartition("entry").groupBy("entry")
            .agg(F.array_sort(sets).alias("own")).where(F.size("own") > 1)
            .groupBy("own").agg(F.min("entry").alias("entry"), F.count(F.lit(1)).alias("tokens"))
            .select("entry", F.inline("own"), "tokens"))
    store(rare, path)
    usual = stored(found.where("NOT rare").distinct(), "combinations")
    several = usual.groupBy("entry").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b")
    return store(usual.join(several.select("entry"), "entry", "left_semi").select(
        "entry", "key", "n", "reach", F.lit(0).cast("long").alias("tokens")), path, "append")


def _slot(column: str):
    """Place of a number in a bitmap of 2**24 bits, from 1."""
    return F.expr(f"(xxhash64({column}) & 16777215) + 1")


def whole_sets(rows: DataFrame, members: DataFrame, keys: DataFrame) -> DataFrame:
    """All tokens of the sets in ``keys`` (key, tokens), built again from one
    text each.  A bitmap of the texts' ids, 2 MB large, leaves others out;
    a few that share a bit may come along, and repeated rows repeat a set."""
    chosen = members.join(keys, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    parts = chosen.select(_slot("doc_id").alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect()
    bitmap = np.zeros((513, 4096), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    wanted = rows.sparkSession.sparkContext.broadcast(bitmap[1:].ravel())

    def build(batches):
        known = np.unpackbits(wanted.value, bitorder="little").view(bool)
        found, sets = [], []

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.ListArray.from_arrays(
                    np.cumsum([0] + [len(s) for s in sets]).astype(np.int32), np.concatenate(sets).view(np.int64))],
                names=["key", "tokens"])
        few = (batch.filter(pa.array(known[batch.column("slot").to_numpy() - 1])) for batch in batches)
        for key, tokens in _new_sets(few):
            found.append(key)
            sets.append(tokens)
            if len(found) == 512:
                yield flush()
                found, sets = [], []
        if found:
            yield flush()

    return rows.select("text", _slot("doc_id").alias("slot")).mapInArrow(build, "key long, tokens array<long>")


def compare(pairs: DataFrame, rows: DataFrame, members: DataFrame) -> DataFrame:
    """Size of the intersection for each pair of different sets (key, hub,
    both, linked).  Sets that are the hub of many pairs are sent once.  Both
    joins read the sets by the same columns, so that Spark shuffles them once."""
    pairs = stored(pairs.toDF("key", "hub"), "pairs")
    if pairs.isEmpty():
        return pairs.select("key", "hub", F.lit(0).alias("both"), F.lit(False).alias("linked"))
    hubs = pairs.select(F.col("hub").alias("node")).distinct()
    sets = stored(whole_sets(rows, members, pairs.select("key").union(hubs).distinct()).toDF("node", "own"), "sets")
    return (pairs.join(sets, F.col("key") == F.col("node")).select("key", "hub", F.col("own").alias("x"))
            .join(sets.join(hubs, "node", "left_semi"), F.col("hub") == F.col("node")).withColumnRenamed("own", "y")
            .withColumn("both", F.size(F.array_intersect("x", "y")))
            .select("key", "hub", "both", F.expr("4 * both >= 3 * (size(x) + size(y) - both)").alias("linked")).distinct())


def parity_sketch(tokens: np.ndarray) -> bytes:
    """Bitmap in which each token flips one bit, with two to four bits a token."""
    bits = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1,
                       bitorder="little").tobytes()


def may_link(x: bytes, y: bytes, total: int) -> bool:
    """Whether two sets of ``total`` tokens together can link.  Each bit in
    which their sketches differ stands for a token that only one has."""
    short, long = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    differ = short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return 7 * int(np.bitwise_count(differ).sum()) <= total


def likely_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of sets (key, hub) whose sketches don't rule a link out."""
    pairs = stored(pairs.toDF("key", "hub"), "candidates")
    keys = pairs.select("key").union(pairs.select("hub")).distinct()
    sketches = stored(members.join(keys, "key", "left_semi").groupBy("key").agg(
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "sketches")

    def check(batches):
        for batch in batches:
            rows = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), batch.column("total").to_pylist())
            yield batch.select(["key", "hub"]).filter(pa.array([may_link(*r) for r in rows], pa.bool_()))
    return (pairs.join(sketches.toDF("key", "n", "x"), "key").join(sketches.toDF("hub", "m", "y"), "hub")
            .select("key", "hub", "x", "y", F.expr("n + m").alias("total")).mapInArrow(check, "key long, hub long"))


def _ends_first(end: str, other: str) -> str:
    """Condition: the index surely covers the other set up to this one's end."""
    return f"({other} = {_ALL} OR {end} < {other})"


def link_sets(rows: DataFrame, members: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Component of each set that links to a different one (node, component).

    ``members`` has the key, size and sketch of each text's set by doc_id.
    """
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    entries = shared_entries(rows, *frequent_tokens(rows, total, frequent))
    # A token that only this set has in the index is alone.  Another set may still
    # hold it, but only behind its own last indexed token: of two sets, the one whose
    # index ends first shares none of its alone tokens, which limits the other's size.
    known = entries.groupBy("key").agg(F.first("n").alias("n"), F.first("reach").alias("reach"),
                                       F.sum("tokens").alias("shared")).withColumns({
        "n_rare": F.expr("IF(reach < 0, -1 - reach, n DIV 4 + 1)"), "end": F.expr(f"IF(reach < 0, {_ALL}, reach)")})
    limits = known.select("key", "n_rare", "end", F.expr("n_rare - shared").alias("alone"),
                          F.expr("7 * (n - n_rare + shared) DIV 3 - n").alias("most"))
    nodes = stored(entries.select("entry", "key", "n").join(limits, "key"), "nodes")

    # First, each entry's sets are compared with its most typical one.
    typical = stored(nodes.groupBy("entry").agg(F.min(F.struct("n_rare", "alone", "key", "n", "most", "end")).alias("t")).select(
        "entry", F.col("t.key").alias("hub"), F.col("t.n").alias("hub_n"), F.col("t.most").alias("hub_most"),
        F.col("t.end").alias("hub_end")), "typical")
    near = nodes.join(typical, "entry").where(
        f"key <> hub AND 4 * n >= 3 * hub_n AND 4 * hub_n >= 3 * n AND (hub_n <= most OR NOT {_ends_first('end', 'hub_end')})"
        f" AND (n <= hub_most OR NOT {_ends_first('hub_end', 'end')})")
    first = stored(compare(near.select("key", "hub").distinct(), rows, members), "compared")
    links = first.where("linked").select("key", "hub")

    # Then only entries whose sets aren't connected yet are looked at.
    groups = connected_components(links).toDF("key", "component")
    placed = nodes.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    split = placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    # What two sets share lies in the typical set or outside it: within and outside
    # bound these parts, and beyond does so without the set's alone tokens.
    apart = placed.join(split.select("entry"), "entry", "left_semi").join(typical, "entry")
    apart = apart.join(first.select("key", "hub", "both"), ["key", "hub"], "left").withColumns({
            "within": F.expr("CASE WHEN key = hub THEN n ELSE coalesce(both, least(n, hub_n)) END"),
            "outside": F.expr("CASE WHEN key = hub THEN 0 ELSE n - coalesce(both, 0) END")})
    apart = stored(apart.select("hub", "key", "n", "most", "end", "component", "within", "outside", F.expr(
        f"IF(key <> hub AND (both IS NULL OR {_ends_first('end', 'hub_end')}), outside - alone, outside)").alias("beyond")).distinct(),
        "apart")

    # Sets that share an entry also share its typical set, which few entries differ in.
    # Partners are looked up there by narrow bands of size, from 3/4 of a set's own size to that size.
    def band(size):
        return F.floor(F.log(size) / math.log(1.08)).cast("int")

    small = apart.select("hub", band(F.col("n")).alias("band"), *[F.col(c).alias(f"{c}_b") for c in (
        "key", "n", "most", "end", "component", "within", "outside", "beyond")])
    large = apart.withColumn("band", F.explode(F.sequence(band(F.ceil(F.col("n") * SIMILARITY)), band(F.col("n")))))
    own, other = _ends_first("end", "end_b"), _ends_first("end_b", "end")
    rest = large.join(small, ["hub", "band"]).where(
        "component <> component_b AND n_b <= n AND 4 * n_b >= 3 * n AND (n_b < n OR key_b < key)"
        f" AND (n_b <= most OR NOT {own}) AND (n <= most_b OR NOT {other})"
        f" AND 7 * (least(within, within_b) + least(IF({own}, beyond, outside), IF({other}, beyond_b, outside_b))) >= 3 * (n + n_b)")
    likely = likely_pairs(rest.select("key", "key_b").distinct(), members)
    more = compare(likely, rows, members).where("linked").select("key", "hub")
    return connected_components(links.union(more))


_MEMBERS = StructType([StructField("doc_id", LongType()), StructField("n_shingles", LongType()), StructField("key", LongType()),
                       StructField("sketch", BinaryType())])


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       frequent: int = FREQUENT) -> DataFrame:
    """Group texts that links connect: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id reachable over links, the text's own
    included.  A null text and one without words have no shingles and link
    with nothing; so do rows without an id, whose component is null.
    Repeated rows come back as often as they occur.  ``frequent`` affects
    speed only.
    """
    rows = id_and_text(docs, id_col, text_col)

    def make():
        def apply(batch):
            sets = [shingle_set(t) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                    "key": [set_key(s) if len(s) else None for s in sets],
                    "sketch": [parity_sketch(s) if len(s) else None for s in sets]}
        return apply

    members = stored(map_texts(rows, make, _MEMBERS), "members")
    named = "doc_id IS NOT NULL"
    groups = link_sets(rows.where(named), members.where(named), frequent).toDF("key", "component")
    placed = members.drop("sketch").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    # Stored first, so that a very large component can be split over tasks.
    smallest = stored(placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest")), "smallest")
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return link_similar_texts(read_table(spark, tables_dir, "documents"))
