"""Piece encoding against the library on whole texts, and the way back."""

import os
import random

import sentencepiece

from quayside.llm.sentence_pieces import MODEL, decode_ids, encode_texts

MODELS = os.environ.get("TOKENIZER_DIR", "")


def test_chunks_give_the_librarys_ids(spark):
    # Texts made up for the test: with and without spaces, with rare characters and repeats.
    rng = random.Random(6)
    words = ["the", "ing", "er", "tion", "é", "漢字", "x1", ".", "\n", "aaaa", "\U0001F600", "in", "th", "e"]
    texts = [None, "", " ", "hello  world ", " lead", "a" * 700, "ab" * 400, " " * 600,
             "".join(rng.choice(words) for _ in range(400)),
             " ".join(rng.choice(words) + rng.choice(words) for _ in range(600)),
             "international" * 60 + " " + "x" * 300, "word " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    encoded = encode_texts(docs, MODELS, chunk=200)
    rows = decode_ids(encoded, MODELS).orderBy("doc_id", "part").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(MODELS, MODEL))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert [r.part for r in own] == list(range(len(own)))
        assert sum((r.ids for r in own), []) == library.encode(text or "")
        assert "".join(r.text for r in own) == (text or "")
    assert max(r.part for r in rows) > 100
    assert encode_texts(docs.limit(0), MODELS).count() == 0
