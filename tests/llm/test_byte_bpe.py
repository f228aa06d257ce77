"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from faultmart.llm import byte_bpe, jobs
from faultmart.llm.corpus import tokenizer_file
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.documents import documents, edge_case_rows, read_stored_rows


def build_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def coders(request) -> tuple[byte_bpe.Vocabulary, tiktoken.Encoding]:
    return byte_bpe.Vocabulary.read(
        tokenizer_file(request.param)
    ), build_reference_encoding(request.param)


def assert_same_ids(coders, texts: list[str]) -> None:
    vocabulary, reference = coders
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_to_bytes(reference, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n's漢😀")))
)
def test_token_ids_match_tiktoken(coders, texts):
    assert_same_ids(coders, texts)


@pytest.mark.parametrize("count", [3, 3000], ids=["one by one", "many at once"])
def test_equal_rank_pairs_merge_left_to_right(coders, count):
    rng = Random(1)
    alphabets = ["a", "ab", "eé", "-=", "01", "ing", "漢"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 140)))
        for _ in range(count)
    ]
    assert_same_ids(coders, texts)


def test_edge_case_rows_round_trip(spark, coders):
    vocabulary, reference = coders
    docs = documents(spark, edge_case_rows())
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    assert_rows(
        decoded_df.select("doc_id", "ids", "n_tokens", "decoded", "path"),
        [
            (
                doc_id,
                ids := encode_to_bytes(reference, text),
                len(ids) // 4,
                (text or "").encode(),
                "extra",
            )
            for doc_id, text in edge_case_rows()
        ],
    )
    assert byte_bpe.encode(docs.limit(0), vocabulary).isEmpty()
    assert_rows(
        byte_bpe.decode(make_df(spark, "ids binary", [(None,)]), vocabulary),
        [(None, b"")],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.Vocabulary([b"a", b"b", b"ab"])


def test_sample_corpus_digests_match_reference(spark, medium_dir):
    reference = build_reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = encode_to_bytes(reference, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_rows(jobs.token_digests(spark, medium_dir), expected)
