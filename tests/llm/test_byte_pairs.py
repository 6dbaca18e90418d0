"""Tests that byte-pair encoding matches tiktoken and round-trips through decoding."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from tallyroad.llm import byte_pairs
from tallyroad.llm.byte_pairs import Codec, Ranks
from tallyroad.llm.queries import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, edge_case_text_strategy
from tests.support import to_multiset, get_physical_plan


def make_tiktoken_encoder(ranks):
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.listing.splitlines())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=ranks.pattern,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    ).encode_ordinary


def make_ranks(tokens, **options):
    ranked_tokens = enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    return Ranks(
        b"\n".join(
            base64.b64encode(token) + b" %d" % rank for rank, token in ranked_tokens
        ),
        **options,
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    ranks = Ranks.from_file(tokenizer_file(request.param))
    return Codec(ranks), make_tiktoken_encoder(ranks)


@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=30))
@settings(database=None, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, tiktoken_encode = codecs
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_encode, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_long_pieces_and_recent_unicode_letters_match_tiktoken(codecs):
    codec, tiktoken_encode = codecs
    letters = "".join(random.Random(0).choices("etaoin", k=20_000))
    texts = [
        "a" * 20_001,
        letters,
        "漢" * 3000,
        " ".join(f"{chr(code)}'s" for code in range(0x10000, 0x34000, 37)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_encode, texts)
    )


@pytest.mark.parametrize("count", [3, 3000], ids=["one by one", "in step"])
def test_merges_leftmost_on_ties_with_arbitrary_rank_order(count):
    rng = random.Random(count)
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
        )
    )
    ranks = make_ranks(tokens, pattern="[ab]+")
    texts = [
        "".join(rng.choices("aaaaaabbbbb ", k=rng.randint(0, 70))) for _ in range(count)
    ]
    assert Codec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        Codec(Ranks(b"YQ== 0"))


def test_encodes_and_decodes_dataframes_without_shuffle(spark):
    ranks = Ranks.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), ranks)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert to_multiset(encoded) == to_multiset(
        enumerate(map(make_tiktoken_encoder(ranks), texts))
    )
    assert to_multiset(byte_pairs.decode(encoded, ranks)) == to_multiset(
        enumerate(text.encode() for text in texts)
    )
    assert "Exchange" not in get_physical_plan(
        byte_pairs.round_trip(spark.sql("SELECT 1 AS doc_id, 'a' AS text"), ranks)
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [97, 256], [97, 257], [-1], [None], [2**40], [0xFF]]
    encoded = spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<long>")
    decoded = byte_pairs.decode(encoded, make_ranks([b"bc"]))
    assert to_multiset(decoded) == to_multiset(
        enumerate([b"", b"", b"abc", None, None, None, None, b"\xff"])
    )
