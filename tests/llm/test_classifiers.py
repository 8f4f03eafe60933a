"""Classifiers on made-up text: what they learn must hold on rows set aside."""

import random

from pyspark.sql import functions as F

from tillroll.llm.language import UNKNOWN, identify_languages, train_language_model
from tillroll.llm.toxicity import score_toxicity, train_toxicity_model

SOUNDS = {"aa": ["lo", "mi", "ra", "te"], "bb": ["sch", "ung", "kr", "ott"], "cc": ["ñe", "ió", "que", "dor"]}


def sentence(draw: random.Random, sounds: list[str], n: int) -> str:
    return " ".join("".join(draw.choices(sounds, k=draw.randint(1, 3))) for _ in range(n))


def test_languages_of_new_texts_are_known(spark):
    draw = random.Random(1)
    rows = [(name, sentence(draw, sounds, 12), 0.5) for name, sounds in SOUNDS.items() for _ in range(60)]
    rows += [(None, "lo mi", None), ("aa", None, None)]
    docs = spark.createDataFrame(rows, "lang string, text string, score double")
    model = train_language_model(docs)
    new = [(name, sentence(draw, sounds, 6), 0.0) for name, sounds in SOUNDS.items() for _ in range(20)]
    found = identify_languages(spark.createDataFrame(new + [("-", None, 0.0), ("-", "12 ! ½ ²", 0.0), ("-", "", 0.0)], docs.schema), model)
    rows = found.collect()
    assert all(r.lang_pred == r.lang and 0.34 < r.score <= 1 for r in rows if r.lang != "-")
    assert {(r.lang_pred, r.score) for r in rows if r.lang == "-"} == {(UNKNOWN, 0.0)}
    empty = docs.where("false")
    assert identify_languages(empty, model).count() == 0
    assert train_language_model(empty).predict("lo mi") == (UNKNOWN, 0.0)


def test_copies_leave_room_for_other_languages(spark):
    draw = random.Random(3)
    names = list(SOUNDS)
    rows = [(name, sentence(draw, SOUNDS[name], 12)) for name in names for _ in range(100)]
    # The text of the first language that is drawn before all others.
    first = spark.createDataFrame(rows, "lang string, text string").where(F.col("lang") == names[0])
    copied = first.orderBy(F.pmod(F.xxhash64("text"), F.lit(1 << 30))).first()
    docs = spark.createDataFrame([tuple(copied)] * 900 + rows, "lang string, text string").coalesce(1)
    model = train_language_model(docs, 150)
    new = [(name, sentence(draw, SOUNDS[name], 6)) for name in names for _ in range(20)]
    assert [model.predict(text)[0] for _, text in new] == [name for name, _ in new]


def test_toxic_texts_score_high_from_few_labels(spark):
    draw = random.Random(2)
    # Made-up insults stand for toxic words.
    def text(toxic: bool) -> str:
        words = sentence(draw, SOUNDS["aa"] + SOUNDS["bb"], 40).split()
        return " ".join(words + draw.choices(["zwurbel", "zwurbler", "knaxig", "plumpf"], k=3) * toxic)

    rows = [(i, text(i % 5 == 0), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)] + [(7, None)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels)
    new = [(i, text(i % 2 == 0), "x") for i in range(100)] + [(1001, None, None), (1003, "", None)]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, docs.schema), model).collect()}
    wrong = [i for i, score in scores.items() if (score >= 0.3) != (i % 2 == 0)]
    assert len(wrong) <= 3 and scores[1001] == scores[1003] < 0.3
    none = train_toxicity_model(docs, labels.where("toxic = 0"))
    assert none.score("zwurbel") < 0.3 and score_toxicity(docs.where("false"), model).count() == 0
