import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.words import shingles, window_hashes, word_hashes


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), st.integers(1, 12))
def test_windows_are_equal_exactly_where_their_words_are(words, width):
    found = window_hashes(word_hashes(words), width)
    runs = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert len(found) == len(runs)
    assert len(set(zip(found.tolist(), runs))) == len(set(found.tolist())) == len(set(runs))


def test_short_texts_are_one_shingle():
    assert len(shingles(word_hashes([b"a", b"b"]), 5)) == 1
    assert len(shingles(word_hashes([]), 5)) == 0
    assert not np.array_equal(shingles(word_hashes([b"a"]), 5), shingles(word_hashes([b"a", b"a"]), 5))
