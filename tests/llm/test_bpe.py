"""Test that encoding per distinct word and decoding per piece match the tokenizer's output on full texts."""

from __future__ import annotations

import struct
from hashlib import sha256
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    table,
)
from tests.tables import rows_of
from wattledger.llm import bpe
from wattledger.llm.queries import WORD_TOKENIZER, token_round_trip
from wattledger.llm.tables import get_tokenizer_path

EDGE_CASE_TEXTS = (
    " He's  SHE'LL 'tis\r\nx'",
    "<|startoftext|>a<|endoftext|> <|ENDOFTEXT|> <|endof text|>",
    "e\u0301 \u0301e ΟΔΟΣ İstanbul ǅ ﬁ",
    "no\u00a0break\u2003wide\x85next\x1cfile\x0bvertical\x00null",
    "😀😀 漢字かな 12,345.6",
)


@pytest.mark.parametrize("max_frequent_words", [0, 300, 10**6])
def test_encode_and_decode_match_tokenizer_for_any_broadcast_size(
    spark, max_frequent_words
):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    rng = Random(1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(20))]),
        *make_edge_case_documents("Rare words, twice: words"),
    ]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows),
        tokenizer_path,
        max_frequent_words,
        and_decode=True,
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                ids,
                struct.pack(f"<{len(ids)}I", *ids),
                tokenizer.decode(ids, False),
            )
        )
    assert rows_of(encoded_df) == sort_rows(expected)
    assert rows_of(bpe.decode(encoded_df, tokenizer_path)) == sort_rows(
        (doc_id, *rest) for doc_id, _, *rest in expected
    )


def test_round_trip_query_matches_tokenizer_digests(spark, sample_dir):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    expected = []
    for doc_id, text in load_sample_documents(sample_dir):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert rows_of(token_round_trip(spark, sample_dir)) == sort_rows(expected)


def test_decoding_skips_unknown_ids(spark):
    rows = [(1, None, "old"), (2, [], "old"), (3, [0, None, -1, 10**6, 1], "old")]
    encoded_df = table(spark, rows, "piece int, ids array<int>, decoded string")
    decoded_df = bpe.decode(encoded_df, get_tokenizer_path(WORD_TOKENIZER))
    assert rows_of(decoded_df) == [(1, ""), (2, ""), (3, '! "')]


def test_empty_input_returns_empty_result(spark):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), tokenizer_path), tokenizer_path
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(
            create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )
