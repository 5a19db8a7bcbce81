"""Test token alignment against both tokenizer libraries run on unsplit texts. All text is synthetic."""

import hashlib
import os
import random
import string
from collections import Counter
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwise.llm import alignment, jobs, tokenizer_pair
from strandwise.llm.fragments import Fragment
from strandwise.llm.tokenizer_pair import PairEncoder, TokenizerPair
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x00",
    "à",
    "…",
    "😀",
    "中文",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "the",
    "A",
    "12",
    ".",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "<unk>",
    "\ufffd",
    "\u180e",
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=1 + seed % 40))
    for seed in range(300)
]
LOSSY_TEXTS = ["a ▁ b", prose(5, 200) + " ▁ " + prose(6, 200)]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read(
        *[
            os.path.join(os.environ["TOKENIZER_DIR"], name)
            for name in jobs.ALIGNED_FILES
        ]
    )


def reference_groups(pair, text):
    """Return the tokenizer A ids, tokenizer B ids and end byte offset of each alignment group."""
    pair.byte_level.encode_special_tokens = True
    encodings = pair.byte_level.encode(
        f" {text}", add_special_tokens=False
    ).ids, pair.pieces.encode(text or "")
    token_bytes = [
        vocab.take(pa.array(ids, pa.int32())).to_pylist()
        for vocab, ids in zip(pair[2:], encodings)
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return []
    offset_maps = [
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in token_bytes
    ]
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    return [
        (
            *[
                ids[index[start] : index[end]]
                for ids, index in zip(encodings, offset_maps)
            ],
            end,
        )
        for start, end in pairwise(boundaries)
    ]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
    )


def reference_report(pair, rows):
    aligned = [(doc_id, reference_groups(pair, text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b, _ in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b, _ in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = (
            hashlib.sha256(format_groups(groups).encode()).hexdigest() if groups else ""
        )
        yield doc_id, *token_counts, len(groups), len(links), *scores, digest


def test_token_bytes_match_library_decoding(pair):
    for text in ["plain words", "é 😀\x00\n\xad"]:
        groups = reference_groups(pair, text)
        assert groups[-1][2] == len(text.encode()) + 1
        assert (
            pair.byte_level.decode([token for a, _, _ in groups for token in a])
            == f" {text}"
        )
        assert pair.pieces.decode([token for _, b, _ in groups for token in b]) == text


def test_per_word_encoding_matches_full_text_with_small_cache(pair, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "MEMORY_BYTES", 500)
    encoder = PairEncoder(pair)
    for text in EDGE_CASE_TEXTS + LOSSY_TEXTS:
        a, b, _ = encoder.encode(pa.array([f" {text}".encode()]))
        groups = reference_groups(pair, text)
        assert [a.ids.tolist(), b.ids.tolist()] == [
            [token for group in groups for token in group[side]] for side in (0, 1)
        ]


def test_split_boundaries_preserve_tokenization(pair):
    rng = random.Random(0)
    symbols = [
        *string.printable,
        *TEXT_FRAGMENTS,
        "'ll",
        "'re",
        "e\u0301",
        "qz",
        "の",
        "って",
        "ـ",
        "²",
    ]
    multibyte_chars = [
        chr(rng.choice([rng.randrange(0x80, 0x3100), rng.randrange(0x4E00, 0xD7FF)]))
        for _ in range(60)
    ]
    texts = [
        "".join(rng.choices(symbols + multibyte_chars, k=rng.randint(1, 30)))
        for _ in range(5000)
    ]
    a, b, _ = PairEncoder(pair).encode(
        pa.array([f" {text}".encode() for text in texts])
    )
    groups = [group for text in texts for group in reference_groups(pair, text)]
    assert [a.ids.tolist(), b.ids.tolist()] == [
        [token for group in groups for token in group[side]] for side in (0, 1)
    ]


def test_long_text_without_spaces_is_split_into_chunks(spark, pair):
    rng = random.Random(1)
    alphabets = [
        "的一是不了人我在有他这中大来上国。",
        string.ascii_letters + string.digits + "+/",
    ]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=40_000)))
        for doc_id, alphabet in enumerate(alphabets)
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "struct(doc_id) AS row", "binary(text) AS text"
    )
    chunks = alignment._split_into_chunks(
        docs, spark.sparkContext.broadcast(tuple(pair)), 1000
    )
    assert chunks.selectExpr("max(length(text))").first()[0] < 1200
    actual = alignment.align(
        make_documents_df(spark, rows), pair, ["listing"], chunk_bytes=1000
    )
    assert collect_sorted_rows(actual) == [
        (doc_id, format_groups(reference_groups(pair, text))) for doc_id, text in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["", "a", "b", "ab"]), max_size=30),
    st.lists(st.integers(0, 30), max_size=5),
)
def test_fragment_composition_is_associative(token_ends, split_points):
    def make_fragment(start, end):
        a, b = (
            np.array([pos for pos in range(start, end) if side in token_ends[pos]], int)
            for side in "ab"
        )
        shared_ends = np.intersect1d(a, b)
        return Fragment.unpack(
            Fragment.of(
                a,
                b,
                np.searchsorted(a, shared_ends) + 1,
                np.searchsorted(b, shared_ends) + 1,
            ).pack()
        )

    split_points = sorted(
        min(point, len(token_ends)) for point in [0, *split_points, 30]
    )
    fragments = [
        Fragment(),
        *[make_fragment(*span) for span in pairwise(split_points)],
        Fragment(),
    ]
    right_fold = reduce(lambda acc, fragment: fragment.then(acc), fragments[::-1])
    assert (
        reduce(Fragment.then, fragments).pack()
        == right_fold.pack()
        == make_fragment(0, len(token_ends)).pack()
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in"), [(alignment.CHUNK_BYTES, alignment.FAN_IN), (7, 8)]
)
def test_groups_are_independent_of_chunk_size_and_fan_in(
    spark, pair, chunk_bytes, fan_in
):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *enumerate(
            [*EDGE_CASE_TEXTS, *LOSSY_TEXTS, "ab" * 3000, f"x {'中文' * 500} y z"], 100
        ),
    ]
    docs = make_documents_df(spark, rows).withColumnRenamed("count", "listing")
    output_columns = ["listing", "a_ids", "b_ids", "a_ends", "b_ends", "byte_ends"]
    expected = []
    for doc_id, text in rows:
        groups = reference_groups(pair, text)
        ids = [[token for group in groups for token in group[side]] for side in (0, 1)]
        ends = [
            list(accumulate(len(group[side]) for group in groups)) for side in (0, 1)
        ]
        expected.append(
            (
                doc_id,
                "row",
                format_groups(groups),
                *ids,
                *ends,
                [end for *_, end in groups],
            )
        )
    actual = alignment.align(
        docs, pair, output_columns, ["doc_id", "row", "listing"], chunk_bytes, fan_in
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + EDGE_CASE_ROWS[-1:], []], ids=["odd", "empty"]
)
def test_report_matches_reference_on_edge_cases(spark, pair, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        jobs.token_alignment(spark, str(tmp_path))
    ) == collect_sorted_rows(reference_report(pair, rows))


def test_report_matches_reference_on_full_table(spark, pair, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = reference_report(pair, zip(table["doc_id"], table["text"]))
    assert collect_sorted_rows(
        jobs.token_alignment(spark, data_dir)
    ) == collect_sorted_rows(expected)
