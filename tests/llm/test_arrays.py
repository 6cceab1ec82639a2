import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.arrays import SortedHashMap, mix64, hash_short_ranges
from cartilha.llm.tasks import slice_batches, rebatch_by_key
from cartilha.llm.texts import Characters, Texts
from tests.llm.corpus import lowered, words

quick_settings = settings(max_examples=60, deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aAé \n\t\x00漢", max_size=30), min_size=1, max_size=6
)


@quick_settings
@given(texts)
def test_words_match_regex_and_hash_without_collisions(column):
    batch = Texts.of(pa.array(["skipped", *column], pa.string())[1:]).lowered()
    starts, ends, offsets = batch.words()
    tokens = [
        batch.data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)
    ]
    tokens_by_text = [tokens[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
    assert tokens_by_text == [words(lowered(text)) for text in column]
    hashes = hash_short_ranges(batch.data, starts, ends).tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


@quick_settings
@given(texts)
def test_characters_round_trip_to_lowercase_text(column):
    actual = Characters.of(pa.array(column, pa.string())).strings().to_pylist()
    assert actual == [(text or "").lower() for text in column]


@quick_settings
@given(st.sets(st.integers(0, 300)))
def test_sorted_hash_map_returns_value_or_default(keys):
    sorted_keys = np.array(sorted(keys), np.int64)
    actual = SortedHashMap(mix64(sorted_keys), sorted_keys, -1)[mix64(np.arange(301))]
    assert actual.tolist() == [key if key in keys else -1 for key in range(301)]


def test_slice_batches_limits_size_without_splitting_long_text():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "d", "e"]})
    assert [part["text"].to_pylist() for part in slice_batches([batch], 10)] == [
        ["ab", None, "c" * 50],
        ["d", "e"],
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [3, 4])
    ]
    actual = [part["key"].to_pylist() for part in rebatch_by_key(batches, "key", 1)]
    assert actual == [[1], [2, 2, 2, 2], [3, 3], [4]]
