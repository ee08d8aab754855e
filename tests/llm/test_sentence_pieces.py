"""SentencePiece ids against those of the sentencepiece library.  All texts are made up."""

from __future__ import annotations

import os
import random
from time import process_time

import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daypanel.llm import sentence_pieces
from daypanel.llm.queries import document_pieces

SIGNS = list("   ab cdeéñ▁\n\t日本ゼ<>s/x0😀\0　") + ["the", "and", " in", "er", "ing ", "<s>", "</s>", "<0x41>"]


def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_the_library(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 80))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 30_000 + " " * 5_000 + "xyz" * 9_000, "same", "same"]
    rows = [(i, text, "x", True) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id long, text string, ids string, agrees boolean")
    model = model_file()
    found = frame.select("id", sentence_pieces.encode(spark, model, F.col("text")).alias("found"))
    found = found.select("id", "found.*", sentence_pieces.decode(spark, model, F.col("found.ids")).alias("text"))
    library = SentencePieceProcessor(model_proto=model_file())
    for row in found.collect():
        wanted = library.encode(texts[row.id] or "", add_eos=True)
        assert (row.ids, row.agrees, row.text) == (wanted, True, library.decode(wanted)), texts[row.id]


def test_short_and_long_words_merge_alike():
    encoder = sentence_pieces.MergeEncoder(model_file())
    draw = random.Random(5)
    words = {"".join(draw.choices("▁abcdefghinorstж漢", k=draw.randint(1, 30))) for _ in range(4000)}
    for word, ids in encoder._merged_words(list(words)).items():
        assert list(ids) == [i for symbol in encoder._merged(list(word), {}) for i in encoder._ids(symbol, {})]
        words.remove(word)
    assert not words


def test_decoding_a_batch_costs_little_more_than_the_library():
    library = SentencePieceProcessor(model_proto=model_file())
    ids = library.encode(["the other words of a long text " * 500] * 40)
    batch = pa.array([*ids, None, []], pa.list_(pa.int32()))
    assert sentence_pieces._decoded(library, batch).to_pylist() == [*library.decode(ids), None, ""]

    def seconds(run):
        times = []
        for _ in range(7):
            start = process_time()
            run()
            times.append(process_time() - start)
        return min(times)

    assert seconds(lambda: sentence_pieces._decoded(library, batch)) < 2 * seconds(lambda: library.decode(ids))


def test_digests_of_documents(spark, scratch_dir):
    from hashlib import sha256

    texts = [None, "", "Two words", "  Grüße\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    library = SentencePieceProcessor(model_proto=model_file())
    digest = lambda text: sha256(text.encode()).hexdigest()
    for row in document_pieces(spark, scratch_dir).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        wanted = (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)), True)
        assert tuple(row)[1:] == wanted
