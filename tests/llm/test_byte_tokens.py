"""Byte-level tokens against the tiktoken library."""

import base64
import os

import tiktoken

from roadflow.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Texts made up for the test: odd spaces, scripts, runs and very long words.
TEXTS = [
    "Hello  world\n\n  it's a  test, isn't it?", "", None, "x" * 3000 + " aaaaaaa " + "ab" * 700, "　 a\u0085b ​ c",
    "日本語のテキスト、これは長い文字列です。", "👩‍👩‍👧 ñandú <|endoftext|> I'LL don't", " " * 2000 + "z", "123456 78٣", "\x00\x1c x",
]


def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_library_and_decode_to_the_text(spark, sf_dir):
    made = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    real = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(made.union(real), RANKS), RANKS).collect()
    assert len(tokens) == len(TEXTS) + real.count()
    encode = library().encode_ordinary
    for row in tokens:
        assert row.ids == encode(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_other_columns_stay_and_an_empty_table_gives_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", 7, "w", 9)], "doc_id long, text string, long int, words string, ids int")
    row = byte_bpe.encode(rows, RANKS).first()
    assert (row.long, row.words) == (7, "w") and row.ids == library().encode_ordinary("a b")
    assert byte_bpe.decode(byte_bpe.encode(rows.limit(0), RANKS), RANKS).count() == 0


def test_building_a_plan_runs_no_job_and_brings_no_words_to_the_driver(spark):
    """Made-up ids: null ones, none, and two that no token has."""
    texts = spark.range(3).selectExpr("id AS doc_id", "concat('word', id) AS text")
    ids = spark.createDataFrame([(1, None), (2, []), (3, [None, 10**6, -1, *library().encode_ordinary("a b")])], "doc_id long, ids array<int>")
    spark.sparkContext.setJobGroup("byte tokens", "plans of byte-level tokens")
    try:
        encoded, decoded = byte_bpe.decode(byte_bpe.encode(texts, RANKS), RANKS), byte_bpe.decode(ids, RANKS)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("byte tokens")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.doc_id: bytes(r.decoded) for r in encoded.collect()} == {i: b"word%d" % i for i in range(3)}
    assert {r.doc_id: bytes(r.decoded) for r in decoded.collect()} == {1: b"", 2: b"", 3: b"a b"}
