"""The stages together, on made-up documents whose ids are NULL or repeat."""

import random
import tempfile

import corpus_pipeline


def test_copies_and_leaks_go_and_clean_rows_stay(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))
    long, leaked, clean = prose(400), prose(30), [prose(60) for _ in range(6)]
    near = long.rsplit(" ", 1)[0] + " changed"
    rows = [(5, long), (3, long), (None, long), (8, near), (8, clean[0]), (None, clean[1]), (None, f"{prose(20)} {leaked}"),
            (4, f"{prose(20)} {leaked} {prose(20)}"), (4, clean[2]), (1, clean[3]), (None, clean[1]), (None, None), (2, "")]
    base = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        stage(spark, docs, base).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    left = {(r["doc_id"], r["text"]) for r in docs.collect()}
    copies = {(3, long), (8, near)} & left
    assert len(copies) == 1 and docs.count() == len(left)
    assert left - copies == {(8, clean[0]), (None, clean[1]), (4, clean[2]), (1, clean[3]), (2, "")}
    assert corpus_pipeline.run(spark, base).count() == len(left)
