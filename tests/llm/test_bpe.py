"""The BPE coder against the tokenizers library and as a round trip."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from torquebay.llm import bpe

ODD = ["", "a", " ", "  a  b\n\n c\t", "x \n y", "ends with\n", " starts", "a \n", "don't I'LL we've", "\x1c\x1d hi\x85  x",
       "²½Ⅷ一二 ١٢", "é̀ ​﻿", "<|endoftext|> a<|endoftext|>b ", "a" * 3000, "\x00\x01", "😀👍🏽 ok", "z　 x",
       "a  b", "a  b", "tab\t two"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_path()


def test_equals_tokenizers_library(path):
    with open(path, encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    made = ["".join(rng.choices("ab  \n\t,.'s1é", k=rng.randrange(40))) for _ in range(2000)]
    for text in ODD + made:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == want, repr(text)
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_columns(spark, path):
    rows = list(enumerate([*ODD, None]))
    vocabulary = bpe.share_vocabulary(spark, path)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("another column"))
    got = docs.withColumn("t", bpe.encoder(vocabulary)("text")).withColumn("back", bpe.decoder(vocabulary)("t"))
    assert {r["doc_id"]: r["back"] for r in got.collect()} == {i: t or "" for i, t in rows}
    assert docs.limit(0).select(bpe.encoder(vocabulary)("text")).count() == 0
    both = docs.select("doc_id", bpe.round_trip(vocabulary)("text").alias("both"), "text")
    encoded = {r["doc_id"]: r["t"] for r in got.collect()}
    assert {r["doc_id"]: tuple(r["both"]) for r in both.collect()} == {i: (encoded[i], t or "") for i, t in rows}


def test_encodes_once_for_several_uses(spark, path):
    vocabulary = bpe.share_vocabulary(spark, path)
    ids = spark.createDataFrame([("a b",)], "text string").select(bpe.encoder(vocabulary)("text").alias("ids"))
    plan = ids.select("ids", bpe.decoder(vocabulary)("ids")).where(F.size("ids") > 0)._jdf.queryExecution()
    assert plan.executedPlan().toString().count("encode(text") == 1


def test_documents_in_small_batches(spark, path):
    """Another column has the name of the text's bytes; one text is much longer than a batch."""
    from torquebay.llm import workers
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None, "long text " * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.share_vocabulary(spark, path)
    want = {r["doc_id"]: list(r["t"]) for r in docs.select("doc_id", bpe.encoder(vocabulary)("text").alias("t")).collect()}
    got = bpe.encode_documents(docs, vocabulary).collect()
    assert {r["doc_id"]: list(r["token_ids"]) for r in got} == want
    assert all(r["lossless"] and r["ids"] == "kept" for r in got)
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array(["ab", None, "cdefgh", "i"])], names=["text"])
    assert [b.num_rows for b in workers.small_batches([batch], "text", 3)] == [2, 1, 1]
