"""Packing: whole documents come back from the sequences, and few are used."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import fill_sequences, pack_pieces, place_by_squares, token_pieces

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_sequences_are_gapless_and_never_overfull(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = place_by_squares(lengths, 16)
    for s in set(sequence.tolist()):
        own = sequence == s
        ends = 0
        for at, size in sorted(zip(offset[own].tolist(), lengths[own].tolist())):
            assert at == ends
            ends += size
        assert ends <= 16
    assert len(set(sequence.tolist())) <= 1.5 * lengths.sum() / 16 + 1


def test_few_sequences_for_mixed_lengths():
    lengths = np.minimum(2048, np.random.default_rng(1).lognormal(6, 1, 20_000)).astype(np.int64) + 1
    lengths = np.minimum(lengths, 2048)
    sequence, _ = place_by_squares(lengths)
    assert sequence.max() + 1 <= 1.001 * np.ceil(lengths.sum() / 2048) + 1


def test_documents_come_back_from_the_sequences(spark):
    # These texts are made up for the test.
    texts = {1: None, 2: "", 3: "hello world", 4: "many words " * 700, 5: "<|endoftext|> é \U0001F600", 6: "a" * 5000,
             7: "x " * 255 + "x", 8: "end <|endoftext|><|endoftext|>  start <|endof"}
    docs = spark.createDataFrame([(*x, 9) for x in texts.items()], "doc_id long, text string, offset int")
    pieces = token_pieces(docs, TOKENIZERS, capacity=256)
    placed = pack_pieces(pieces, capacity=256, group_rows=10)
    rows = placed.orderBy("doc_id", "piece").collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in fill_sequences(placed).collect()}
    assert max(map(len, sequences.values())) <= 256
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        own = [r for r in rows if r.doc_id == doc_id]
        got = np.concatenate([sequences[r.sequence_id][r.offset:r.offset + r.length] for r in own])
        assert got.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 256 for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text")] * 50, "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, TOKENIZERS), group_rows=7).select("sequence_id", "offset").distinct().count() == 50
    assert pack_pieces(token_pieces(docs.limit(0), TOKENIZERS)).count() == 0
