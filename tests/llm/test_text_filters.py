"""Classifiers, secrets and benchmark passages, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import decontamination, quality, secrets, toxicity
from reelrank.llm.calibration import held_out

DOC = "doc_id long, text string, source string"


def sentence(rng, extra=()):
    made = ["".join(rng.choices(["ta", "re", "mi", "son", "ler", "und"], k=rng.randint(1, 3))) for _ in range(40)]
    for word in extra:
        made.insert(rng.randrange(len(made)), word)
    return " ".join(made)


@pytest.fixture(scope="module")
def labelled(spark):
    # Made up for the test: "vile" and "filth" mark toxic texts, signs mark bad ones.
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(400):
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        text = sentence(rng, ["vile", "filth"] if toxic else [])
        docs.append((i, text if good else " ".join(f"{w}$$%%" for w in text.split()), "s"))
        labels.append((i, good, toxic))
    docs += [(1000, None, "s"), (1001, "", "s"), (1002, "", "s"), (None, "ta re", None)]
    labels += [(1000, None, None), (None, 1, 1)]
    return spark.createDataFrame(docs, DOC), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, score, label", [(toxicity, toxicity.score_toxicity, "toxic"), (quality, quality.score_quality, "quality")])
def test_classifier_on_held_out_texts(labelled, module, score, label):
    docs, labels = labelled
    scored = score(docs, module.train(docs, labels), name="p").cache()
    assert scored.columns == [*docs.columns, "p"] and scored.count() == docs.count()
    assert scored.where("p IS NULL OR p < 0 OR p > 1").count() == 0
    tested = scored.join(labels, "doc_id").where(held_out("doc_id") & F.col(label).isNotNull())
    right = tested.where((F.col("p") >= 0.5) == (F.col(label) == 1)).count()
    assert right >= 0.95 * tested.count() > 0


def test_toxic_phrase_of_ordinary_words(spark):
    # Made up for the test: "grey" and "goose" are in all texts, but side by side in toxic ones only.
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        toxic = int(i % 3 == 0)
        docs.append((i, sentence(rng, ["grey goose"] if toxic else ["grey", "goose"]), "s"))
        labels.append((i, toxic))
    docs, labels = spark.createDataFrame(docs, DOC), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels), name="p").join(labels, "doc_id").where(held_out("doc_id"))
    right = scored.where((F.col("p") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.9 * scored.count() > 0


def test_classifier_without_labels(labelled):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0)))
    assert {r["toxicity"] for r in scored.collect()} == {0.5}


def test_secrets(spark):
    # Made up for the test: none of these strings opens anything.
    rng = random.Random(1)
    key = "AKIA" + "".join(rng.choices("ABCDEFGHJKLMNP23456789", k=16))
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]
    rows = [(i, f"Ü token = \"{h}\" internationalisation_of_words", "s") for i, h in enumerate(hexes)]
    rows += [(500, f"PassWord:abcdef {key} token=abc", "s"), (501, None, "s"), (502, "", "s"),
             (503, "see " + "".join(rng.choices("0123456789abcdefg", k=40)) + " antidisestablishmentarianism", "s")]
    docs = spark.createDataFrame(rows, DOC)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.find_secrets(docs, secrets.train(docs)).collect()}
    assert found[0] == [("assign", 2, 51), ("hex", 11, 51)]
    assert found[500] == [("assign", 0, 15), ("access", 16, 36)]
    assert found[501] == found[502] == []
    assert found[503] == [("random", 4, 44)]


def test_benchmark_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([
        (1, f"start {item.upper()}, end", "s"), (2, item.replace("five", "five extra"), "s"), (3, None, "s"), (4, "", "s"),
        (5, "one two three four five", "s"), (6, "six seven eight nine ten eleven", "s"), (7, "a short item. A SHORT item", "s"),
        (7, "a short item. A SHORT item", "s")], DOC)
    benchmark = spark.createDataFrame([(10, item), (9, "A short item"), (8, None), (7, "..."), (None, item)], "item_id long, text string")
    rows = decontamination.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["near_items"]) for r in rows] == [
        (1, 13, 11, ["10"], ["10"]), (2, 12, 0, [], ["10"]), (3, 0, 0, [], []), (4, 0, 0, [], []), (5, 5, 0, [], []), (6, 6, 0, [], []),
        (7, 6, 6, ["9"], ["9"]), (7, 6, 6, ["9"], ["9"])]
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_nearby_terms_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        text = [rng.randrange(5) for _ in range(rng.randint(3, 40))]
        passage = [rng.randrange(5) for _ in range(3)]
        postings = [decontamination.np.array([i for i, w in enumerate(text) if w == term], int) for term in passage]
        if all(map(len, postings)):
            fits = [s for s in range(-5, len(text) + 5) if all(any(abs(p - s - k) <= 1 for p in found) for k, found in enumerate(postings))]
            assert decontamination.phrase_starts(postings, 1).tolist() == fits
