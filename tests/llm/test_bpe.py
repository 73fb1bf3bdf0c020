import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm import bpe
from lastleg.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.llm.corpora import make_edge_case_documents, table, with_conflicting_columns


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(request.param)


def make_tiktoken_encoding(
    vocabulary: bpe.Vocabulary, pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks(), special_tokens={}
    )


def test_tokens_match_tiktoken_and_round_trip(spark, vocabulary):
    edge_cases = [
        "it's I'LL  we'd\n\n  x ",
        "<|endoftext|>",
        "\x1c\x1f \x85\u2003\u200b\ufeff a",
        "१२३ Ⅷ ½ e\u0301 🇩🇪",
    ]
    rng = random.Random(0)
    edge_cases += [
        "".join(rng.choices("    \n\t\xa0'sé1!a", k=rng.randint(0, 9)))
        for _ in range(3000)
    ]
    rows = make_edge_case_documents() + [(100, text, None) for text in edge_cases]
    docs = with_conflicting_columns(table(spark, rows))
    result = bpe.round_trip(docs, vocabulary).collect()
    encoding = make_tiktoken_encoding(vocabulary)
    assert sorted(row.decoded for row in result) == sorted(
        text or "" for _, text, _ in rows
    )
    for row in result:
        assert row.token_ids == encoding.encode_ordinary(row.decoded)
        assert (row.tags["k"] or "", row["a.b"], row["_0"]) == (
            row.decoded,
            "mine",
            "mine",
        )


def test_encode_supports_custom_split_pattern(spark):
    vocabulary = bpe.Vocabulary.read("byte_bpe_50k.tiktoken", pattern=r"\S+ ?|\s")
    (row,) = bpe.encode(
        table(spark, [(1, "spaces go  last here", None)]), vocabulary
    ).collect()
    assert row.token_ids == make_tiktoken_encoding(
        vocabulary, vocabulary.pattern
    ).encode_ordinary("spaces go  last here")


@pytest.mark.parametrize("max_arcs", [40, 100_000])
def test_transducer_matches_tiktoken_for_any_cache_size(vocabulary, max_arcs):
    transducer = MergeTransducer(vocabulary.ranks(), max_arcs)
    reference = make_tiktoken_encoding(vocabulary, "(?s).+")
    rng = random.Random(0)
    for alphabet in ("a", "ab", "-=", " .", "etaoinshr ", "0123", "éß語😀", "\n "):
        for _ in range(40):
            piece = "".join(rng.choices(alphabet, k=rng.randint(1, 150)))
            assert transducer.encode(piece.encode()) == reference.encode_ordinary(piece)


def test_lookahead_is_bounded_for_long_inputs(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks())
    for pattern in (b"a", b"-", b"ab", b"the"):
        transducer.encode(pattern * 50_000)
    assert transducer.longest_lookahead < 1000


def test_decode_replaces_invalid_tokens_and_utf8(spark):
    vocabulary = bpe.Vocabulary.read("byte_bpe_50k.tiktoken")
    ranks = vocabulary.ranks()
    token_lists = [
        None,
        [],
        [ranks[b"a"], None, -1, 10**9],
        [ranks[b"\xc3"]],
        [ranks[b"\xc3"], ranks[b"\xa9"]],
    ]
    df = spark.createDataFrame([(ids,) for ids in token_lists], "token_ids array<int>")
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == ["", "", "a\ufffd\ufffd\ufffd", "\ufffd", "é"]
    assert list(
        bpe.decode_stream([[token] for token in token_lists[-1]], vocabulary)
    ) == ["", "é", ""]
    assert bpe.encode(table(spark, []), vocabulary).collect() == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                bytes.fromhex("61 80 8f 90 9f a0 bf c0 c2 e0 e1 ed f0 f1 f4 ff")
            )
        )
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert decoded == b"".join(map(bytes, chunks)).decode(errors="replace")
