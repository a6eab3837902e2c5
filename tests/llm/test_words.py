import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from trajkit.llm.words import Words, split_by_bytes

TEXTS = st.lists(st.none() | st.text("aBÄ \t\n\x0b\x1c\x85😀", max_size=12), max_size=8)


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_batch_tokenization_matches_per_text_tokenization(texts, lower):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=lower)
    actual = [
        words.strings[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [word.encode() for word in tokenize_words(text, lower)] for text in texts
    ]


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_split_by_bytes_covers_batch_with_bounded_chunks(texts, max_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in split_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= max_bytes
        for chunk in chunks
    )
