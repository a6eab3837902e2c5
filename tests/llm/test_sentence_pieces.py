import struct
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_input_rows,
    get_tokenizer_path,
)
from trajkit.llm import queries, sentence_pieces
from trajkit.llm.sentence_pieces import (
    SentencePieceCodec,
    SentencePieceFunctions,
    merge_symbols,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(get_tokenizer_path(queries.PIECE_MODEL).read_bytes())


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merge_symbols_prefers_lowest_cost_then_leftmost_pair():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 0, "aaa": 1}) == ["aa", "aaa"]
    assert merge_symbols("", {}) == []


@given(
    st.lists(
        st.text() | st.text("the ringä.;\r\n\N{LOWER ONE EIGHTH BLOCK}"), max_size=5
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(texts, marks=False, verify=False) == [
        as_bytes(library.encode(text)) for text in texts
    ]


@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([1, 2, 35, 198, 167, 28705]),
            max_size=8,
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    assert codec.decode(
        pa.array(map(as_bytes, id_lists), pa.binary()), verify=False
    ) == list(map(library.decode, id_lists))


def test_verification_detects_incorrect_merge(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda text, costs: list(text)
    )
    with pytest.raises(ValueError, match="encodes a text otherwise"):
        SentencePieceCodec(get_tokenizer_path(queries.PIECE_MODEL).read_bytes()).encode(
            ["hello"], marks=True, verify=True
        )


def test_query_matches_sentencepiece(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        decoded = library.decode(ids).encode()
        return (
            doc["doc_id"],
            len(ids),
            sha256(as_bytes(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    expected = sorted(map(build_expected_row, read_input_rows(sample_dir, "documents")))
    assert (
        sorted(queries.sentencepiece_round_trip(spark, sample_dir).collect())
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 100_000), " " * 999]],
)
def test_edge_case_round_trip_matches_sentencepiece(spark, library, texts):
    tokenizer = SentencePieceFunctions(spark, queries.PIECE_MODEL)
    encoded_df = documents(spark, ((None, text) for text in texts)).select(
        tokenizer.encode("text").alias("ids")
    )
    expected = (
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    )
    actual = encoded_df.select("ids", tokenizer.decode("ids")).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (as_bytes(ids), library.decode(ids)) for ids in expected
    )
