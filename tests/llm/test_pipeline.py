"""All stages of the corpus pipeline over a small table of made-up texts."""

import random
from collections import defaultdict

import corpus_pipeline
from tillroll.sources.lake import fresh_folder

SCHEMA = "doc_id long, n_words string, text string, kept int, row string, n_chars long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    common = "the of and to in is that it was for on are as with his they at be this from".split()
    rare = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(4, 9))) for _ in range(n)]
    return " ".join(draw.choice(common) if draw.random() < 0.4 else word for word in rare)


def test_stages_keep_columns_and_take_effect(spark):
    item, passage = prose(900, 30), prose(901, 70)
    texts = {i: prose(i, 300) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + " more"}  # copies
    texts |= {22: f"{prose(22, 200)} {passage}", 23: f"{prose(23, 200)} {passage} {prose(24, 100)}"}
    texts |= {25: f"{prose(25, 200)} {item} {prose(26, 200)}", 30: None, 31: "", 32: "same words " * 300}
    docs = spark.createDataFrame([(i, f"w{i}", t, i, "r", len(t or "")) for i, t in texts.items()], SCHEMA)
    folder = fresh_folder(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), name)
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.n_words == f"w{i}" and r.kept == i and r.row == "r" for i, r in left[name].items())
    assert set(left["quality"]) == set(range(24)) | {25}
    assert set(left["near_duplicates"]) == set(left["quality"]) - {20, 21}
    assert passage in left["repeated_passages"][22].text and passage not in left["repeated_passages"][23].text
    assert item not in left["decontamination"][25].text and prose(26, 200) in left["decontamination"][25].text

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(left["decontamination"])
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]


def test_empty_table_gives_no_sequences(spark):
    folder = fresh_folder(spark, "pipeline-test")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
