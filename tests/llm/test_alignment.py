"""Aligned tokens against a token-by-token merge. All texts are made up."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import alignment
from tillroll.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path

TEXTS = [
    "The quick brown fox, unbelievably quick.", "The quick brown fox, unbelievably quick.", "Größe 漢字 🙂 ñandú",
    "", None, " two  spaces\n\n\tand a tab ", "</s>[INST] <|endoftext|> <0x41> <unk>", "a ▁ that is no space", "\x00",
    "ab" * 4000, "=" * 3000 + "x", "naïve café " * 400, "z",
]


def rows() -> list[tuple]:
    return [(i, text, "n_a") for i, text in enumerate(TEXTS)] + [(None, TEXTS[0], None), (0, TEXTS[2], None)]


def plain(texts: list[str | None]) -> list[tuple]:
    _, first, other, second = alignment.load_tokenizers(tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    one = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    one.encode_special_tokens = True
    documents, counts = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        raw = f" {text}".encode()
        if b"".join(first.pieces[x] for x in a) != raw or b"".join(second.pieces[x] for x in b) != raw:
            a, b = [], []
        groups, i, j, x, y = [], 0, 0, 0, 0
        now: tuple[list, list] = ([], [])
        while i < len(a) or j < len(b):
            if x <= y:
                now[0].append(a[i])
                x, i = x + len(first.pieces[a[i]]), i + 1
            else:
                now[1].append(b[j])
                y, j = y + len(second.pieces[b[j]]), j + 1
            if x == y:
                groups.append(now)
                now = ([], [])
        documents.append((len(a), len(b), groups))
        counts.update({(p, q) for left, right in groups for p in left for q in right})
    best: dict[int, int] = {}
    for (p, _), n in counts.items():
        best[p] = max(best.get(p, 0), n)
    out = []
    for n_a, n_b, groups in documents:
        links = [(p, q) for left, right in groups for p in left for q in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append((
            n_a, n_b, len(groups), len(links), sha256(text.encode()).hexdigest() if groups else "",
            sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
        ))
    return out


@pytest.mark.parametrize(("piece_ends", "block_pairs"), [(1 << 16, 1 << 21), (7, 20)])
def test_groups_and_counts_equal_a_plain_merge(spark, monkeypatch, piece_ends, block_pairs):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block_pairs)
    monkeypatch.setattr(alignment.common_ends, "__defaults__", (piece_ends,))
    docs = spark.createDataFrame(rows(), "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)).collect()
    want = [(row[0], *found) for row, found in zip(rows(), plain([row[1] for row in rows()]), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_pieces_are_equal_and_find_every_common_end(size):
    draw = random.Random(size)
    for _ in range(50):
        one, other = (np.array(sorted(draw.sample(range(60), draw.randint(0, 40)))) for _ in range(2))
        a, b = alignment.merge_starts(one, other, size)
        work = np.diff(a + b)
        assert (work[:-1] == size).all() and a[-1] == len(one) and b[-1] == len(other)
        i, j = alignment.common_ends(one, other, size)
        assert one[i].tolist() == other[j].tolist() == sorted(set(one.tolist()) & set(other.tolist()))


def test_bytes_of_the_byte_level_alphabet():
    assert sorted(alignment.byte_alphabet().values()) == list(range(256))
    assert "TOKENIZER_DIR" in os.environ
