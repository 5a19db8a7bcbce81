import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from strandwise.llm import bpe, bpe_words, jobs
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, configured, collect_sorted_rows

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_encodes_like_tiktoken(spark, rows, vocabulary):
    encoded = bpe.encode(make_documents_df(spark, rows), vocabulary).withColumn(
        "bytes", bpe.decode("token_ids", vocabulary)
    )
    encode = make_reference_encoder(vocabulary)
    assert_same_rows(
        encoded,
        [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_round_trip_report_matches_tiktoken(spark, data_dir, vocabulary):
    encode = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.load(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = encode(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, data_dir), expected)


def test_encodes_edge_case_texts_and_long_words(spark, vocabulary):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab 's'll\n\t  é😀中9٣!._\x85　", k=200)) for _ in range(40)
    ]
    long_words = [
        "a" * 256,
        "a" * 257,
        " " * 5001 + "x",
        "".join(rng.choices("theé", k=100_000)),
        "<|endoftext|>",
    ]
    assert_encodes_like_tiktoken(
        spark, [*EDGE_CASE_ROWS, *enumerate(random_texts + long_words)], vocabulary
    )


def test_encodes_with_arbitrary_merge_ranks_and_small_batches(spark, monkeypatch):
    rng = random.Random(1)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40))
    )
    vocabulary = bpe.Vocabulary(
        SINGLE_BYTES | {token: 300 + index for index, token in enumerate(tokens)}
    )
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 100)
    monkeypatch.setattr(bpe_words, "LONG_WORD_BYTES", 12)
    monkeypatch.setattr(bpe, "BYTES_PER_SPLIT", 900)
    rows = [(doc_id, "".join(rng.choices("aaaabbbb ", k=300))) for doc_id in range(60)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_encodes_like_tiktoken(spark, rows, vocabulary)


@pytest.mark.parametrize(
    "pattern", [bpe_words.SPLIT_PATTERN, r"\S+|\s"], ids=["default", "other"]
)
def test_word_splitter_matches_regex_findall(pattern):
    rng = random.Random(2)
    splitter = bpe_words.WordSplitter(pattern, SINGLE_BYTES)
    random_texts = [
        "".join(rng.choices("''strevmld   \n\xa0\x1cé😀9.", k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    for texts in (random_texts, [], [""], [" "]):
        expected = [
            [word.encode() for word in regex.findall(pattern, text)] for text in texts
        ]
        assert splitter.split(pa.array(texts, pa.binary())).to_pylist() == expected


def test_character_classes_match_tiktoken_for_all_code_points():
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    splitter = bpe_words.WordSplitter(bpe_words.SPLIT_PATTERN, SINGLE_BYTES)
    for char_class, example in {r"\p{L}": "a", r"\p{N}": "1", r"\s": "\t"}.items():
        words = splitter.split(
            pa.array([example + char for char in chars], pa.binary())
        )
        actual = [
            char
            for char, count in zip(chars, words.value_lengths().to_pylist())
            if count == 1
        ]
        expected = bytes(
            make_reference_encoder(bpe.Vocabulary(SINGLE_BYTES, char_class))(
                "".join(chars)
            )
        ).decode()
        assert not set(actual) ^ set(expected)


def test_unknown_ids_empty_tables_and_incomplete_vocabularies(spark):
    vocabulary = bpe.Vocabulary(SINGLE_BYTES)
    id_columns = [
        lit([104, 999, None, -1]).cast("array<int>"),
        lit(None).cast("array<int>"),
    ]
    decoded = spark.range(1).select(
        *[bpe.decode(column, vocabulary) for column in id_columns]
    )
    assert tuple(decoded.first()) == ("h���".encode(), None)
    assert bpe.encode(make_documents_df(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
