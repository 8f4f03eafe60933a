"""Document operators against brute-force versions, on small made-up texts."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tillroll.llm import compression, decontamination, near_duplicates, packing, repeats

SCHEMA = "doc_id long, text string, keys string, n_words string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words; equal seeds give equal texts."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def texts() -> list[tuple]:
    base, shared = prose(1, 160), prose(2, 70)
    rows = [" ".join(base)]
    for i in range(30):  # copies with ever more changed words
        words = list(base)
        for at in random.Random(i).sample(range(160), i // 3):
            words[at] = f"new{i}x{at}"
        rows.append(" ".join(words))
    for i in range(12):  # texts that share a passage
        rows.append(" ".join(prose(100 + i, 30 * i) + shared + prose(200 + i, 20)))
    rows += ["", None, " \n\t", "one", "one", "two words", "Two WORDS", "x " * 3000, "x " * 3000, "ü ñ é 漢字"]
    rows += [" ".join(prose(300 + i, 8)) for i in range(6)] * 2
    rows = [(i, text, "k", "w") for i, text in enumerate(rows)]
    return rows + [rows[3], (None, rows[0][1], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(5).cache()


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    sets = {i: set(near_duplicates.shingle_set((t or "").encode()).tolist()) for i, t, *_ in texts() if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, other = sorted((group[a], group[b]))
            group = {i: one if g == other else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts())
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in rows if r.doc_id is not None)
    assert len(set(group.values())) < len(group)


def test_sketches_never_rule_out_similar_texts():
    base = prose(5, 400)
    for changed in range(0, 12):
        other = base[: len(base) - 10 * changed] + prose(6, changed)
        a, b = (near_duplicates.shingle_set(" ".join(x).encode()) for x in (base, other))
        if len(np.intersect1d(a, b)) * 10 >= len(np.union1d(a, b)) * 8:
            bits = [np.packbits(near_duplicates.parity_bits(x)).tobytes() for x in (a, b)]
            assert not near_duplicates.too_far_apart((len(a), len(b)), tuple(bits))


def test_short_texts_with_one_word_more_share_a_key():
    counts = np.ones(near_duplicates.CELLS, np.int64)

    def keys(words: list[str]) -> set[int]:
        return set(near_duplicates.block_keys(near_duplicates.shingle_set(" ".join(words).encode()), counts).tolist())

    for seed in range(4000):
        words = prose(seed, 9)
        assert keys(words) & keys(words[1:]) and keys(words) & keys(words[:-1])


def test_many_texts_that_are_nearly_similar_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    base, rows = prose(7, 300), []
    for i in range(90):  # each is a little too far from the first text; every third has a close partner
        words = list(base)
        like = i - (i % 3 == 1)
        for at in random.Random(like).sample(range(300), 9 + i % 5):
            words[at] = f"new{like}x{at}"
        rows.append((i, " ".join(words)))
    sets = {i: set(near_duplicates.shingle_set(t.encode()).tolist()) for i, t in rows}
    group = dict(zip(sets, sets, strict=True))
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, other = sorted((group[a], group[b]))
            group = {i: one if g == other else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == group
    assert 20 < len(set(group.values())) < 90


def test_repeats_equal_a_search_of_all_windows(docs):
    first, expected = {}, []
    rows = [(i, (text or "").encode().split()) for i, text, *_ in texts()]
    for i, words in rows:
        for k in range(len(words) - 49):
            if i is not None:
                first[tuple(words[k : k + 50])] = min(i, first.get(tuple(words[k : k + 50]), i))
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 49):
            if i is not None and first[tuple(words[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((i, len(words), len(gone), kept))
    found = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] > 0 for r in found) > 10
    cut = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    assert cut[0].text == texts()[0][1] and cut[0]["keys"] == "k"
    assert all((cut[i].text or "").split() == kept.split() for i, n, m, kept in expected if i in cut)
    assert {i for i, n, m, _ in expected if i not in cut} == {i for i, n, m, _ in expected if n and n == m}


def test_leaks_are_found_item_by_item_and_cut_out(spark, docs):
    shared = prose(2, 70)
    items = [(1, " ".join(shared[5:40]).upper()), (2, "two words"), (3, None), (3, ""), (10, " ".join(shared[20:30]))]
    benchmark = spark.createDataFrame([(*x, "extra") for x in items + items[:1]], "item_id long, text string, n_hit string")
    for size in (1 << 20, 100):  # in one hash set and in several
        rows = {r.doc_id: r for r in decontamination.find_leaks(docs, benchmark, size).collect()}
        assert [rows[31 + i].n_hit for i in range(12)] == [35] * 12
        assert rows[31].leak_items == ["1", "10"] and rows[0].n_hit == 0
        assert [i for i, r in rows.items() if r.leak_items == ["2"]] == [i for i, t, *_ in texts() if t and t.lower() == "two words"]
    left = {r.doc_id: r.text for r in decontamination.remove_leaks(docs, benchmark).collect()}
    assert shared[4] in left[40].split() and shared[40] in left[40].split() and shared[5] not in left[40].split()
    assert left[0] == texts()[0][1] and 1 in left and None in left


def test_pieces_hold_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path).toPandas()
    ids = Tokenizer.from_file(path)
    for i, text, *_ in texts():
        if i is None or i == 3:
            continue
        tokens = np.array(ids.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.length.sum() == len(tokens) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(tokens[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= packing.WINDOW


def test_plans_use_all_pieces_and_waste_little():
    draw = np.random.default_rng(3)
    counts = np.bincount(draw.integers(1, packing.WINDOW + 1, 200_000), minlength=packing.WINDOW + 1)
    plan = packing.plan(counts)
    used = np.zeros_like(counts)
    for lengths, n in plan:
        assert sum(lengths) <= packing.WINDOW
        np.add.at(used, list(lengths), n)
    assert (used == counts).all()
    assert counts @ np.arange(len(counts)) > 0.99 * packing.WINDOW * sum(n for _, n in plan)


def test_quality_rules_count_and_decide(docs):
    rows = {r.doc_id: r for r in compression.quality_rules(docs).collect()}
    assert rows[0].kept and rows[0].n_words == 160 and rows[0].n_repeat_words == 0 and rows[0]["keys"] == "k"
    spam = next(i for i, t, *_ in texts() if t and t.startswith("x x"))
    assert rows[spam].base_failed and rows[spam].n_repeat_words == 3000 and rows[spam].ratio > 100
    assert not any(rows[i].kept for i, t, *_ in texts() if i is not None and not (t or "").strip())
    packer = zstandard.ZstdCompressor(level=3)
    draw = random.Random(1)
    noise = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=5000))
    assert not compression.compression_verdict(noise.encode(), packer)[2]
    assert not compression.compression_verdict((" ".join(prose(9, 3000)) + " buy now" * 2500).encode(), packer)[2]
    assert compression.compression_verdict(" ".join(prose(9, 3000)).encode(), packer)[2]


def test_quality_rules_learn_what_is_usual_for_a_length(spark):
    draw = random.Random(4)
    words = prose(11, 3000)
    texts = {i: " ".join(draw.choices(words, k=draw.randint(300, 2500))) for i in range(600)}
    # Made-up word lists: few different words, in an order that never repeats.
    lists = {i: " | ".join(draw.choices(words[:250], k=draw.randint(300, 2000))) for i in range(600, 630)}
    copies = dict.fromkeys(range(1000, 3000), " | ".join(draw.choices(words[:250], k=900)))
    docs = spark.createDataFrame([*(texts | lists | copies).items()], "doc_id long, text string")
    kept = {r.doc_id for r in compression.quality_rules(docs).where("kept").collect()}
    assert not kept & (lists.keys() | copies.keys())
    assert len(kept) > 0.97 * len(texts)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        near_duplicates.near_duplicate_groups(none), repeats.remove_repeats(none), repeats.cut_repeats(none),
        decontamination.find_leaks(none, items), packing.pack(none, path), compression.quality_rules(none),
    ):
        assert found.count() == 0
