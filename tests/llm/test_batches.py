import tracemalloc

import pyarrow as pa

from tillroll.llm.batches import utf8


def test_texts_of_a_batch_are_not_held_twice():
    column = pa.array(["é" * 1000] * 5000)
    tracemalloc.start()
    total = sum(len(text) for text in utf8(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 2000 * 5000
    assert peak < total / 4


def test_texts_keep_their_order_and_nulls():
    texts = [None if i % 7 == 0 else f"ß{i}" for i in range(1203)]
    assert list(utf8(pa.array(texts).slice(3))) == [text and text.encode() for text in texts[3:]]
