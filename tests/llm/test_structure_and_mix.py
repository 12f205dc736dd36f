"""Periodic runs, source mixes and repaired conversations, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import conversation_repair, periodic_runs, source_mix

DOC = "doc_id long, text string, source string, row string, id string"


def runs_of(docs):
    return [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(docs).collect()]


def test_runs_of_odd_texts(spark):
    rows = [(1, "so a b a b a b a b then", "s"), (2, "x " * 6, "s"), (3, "x x x x x", "s"), (4, None, "s"), (5, "", None), (6, " \t\n", "s"),
            (None, "l m n " * 4 + "l", "s"), (None, "no  loops\nhere", "s"), (2, "x " * 6, "s")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOC)
    assert sorted(runs_of(docs), key=repr) == sorted([
        (1, 10, [(1, 8, 2)], "so a b then"), (2, 6, [(0, 6, 1)], "x"), (2, 6, [(0, 6, 1)], "x"), (3, 5, [], "x x x x x"), (4, 0, [], ""),
        (5, 0, [], ""), (6, 0, [], ""), (None, 13, [(0, 13, 3)], "l m n"), (None, 3, [], "no loops here")], key=repr)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(1, 8)):
            words += [str(rng.randrange(rng.choice([1, 2, 30]))) for _ in range(rng.randint(1, 30))] * rng.choice([1, 1, 4, 5, 9])
        texts.append(words)
    # A very long text whose period spans many tiles.
    texts.append(["start", *[str(i) for i in range(9_001)] * 5, "end"])
    got = {r[0]: r[2] for r in runs_of(spark.createDataFrame([(i, " ".join(t), "s", "", "") for i, t in enumerate(texts)], DOC))}
    assert got.pop(300) == [(1, 45_005, 9_001)]
    for i, words in enumerate(texts[:300]):
        expected = {}
        for q in range(1, len(words) // 4 + 1):
            same = [a == b for a, b in zip(words, words[q:])] + [False]
            start = 0
            for at, equal in enumerate(same):
                if not equal:
                    if at - start + q >= max(6, 4 * q):
                        expected.setdefault((start, at - start + q), q)
                    start = at + 1
        assert got[i] == sorted((s, n, q) for (s, n), q in expected.items())


def mixed(docs, weights=None):
    packed = source_mix.pack(docs)
    shares = source_mix.share_out(packed, F.lit(1) if weights is None else weights)
    return packed, {r["source"]: r for r in shares.collect()}, source_mix.draw(packed, shares)


def test_mix_meets_targets_with_a_hot_source(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 400), "hot" if i % 3 else f"s{i % 4}", "", "") for i in range(900)]
    rows += [(None, "two words", None, "", ""), (7, None, "s0", "", ""), (7, "again", "s0", "", ""), (7, "again", "s0", "", "")]
    docs = spark.createDataFrame(rows, DOC)
    packed, shares, drawn = mixed(docs, F.when(F.col("source") == "s1", 9).otherwise(1))
    words = drawn.groupBy("source").agg(F.sum("words").alias("words")).collect()
    assert shares["s1"]["target"] == 2 * shares["s1"]["source_size"] and shares[None]["target"] == 4.0
    assert abs(sum(s["target"] for s in shares.values()) - 1.5 * sum(s["source_size"] for s in shares.values())) < 1e-6
    for row in words:
        assert abs(row["words"] - shares[row["source"]]["target"]) <= source_mix.BLOCK_WORDS
    # No word is taken three times, and a document's pieces lie in it.
    taken = drawn.join(packed.select("row", "size"), "row")
    assert taken.groupBy("row", "size").agg(F.sum("words").alias("words")).where("words > 2 * size").count() == 0
    assert taken.where("from_word < 0 OR words < 1 OR from_word + words > size").count() == 0
    assert taken.groupBy("row", "from_word").count().where("count > 2").count() == 0
    # Shards are filled, and the same rows in another order give the same mix.
    assert taken.groupBy("shard", "slot").agg(F.sum("words").alias("n")).where(F.col("n") > source_mix.BLOCK_WORDS).count() == 0
    again = mixed(docs.repartition(5), F.when(F.col("source") == "s1", 9).otherwise(1))
    ids = [[tuple(r) for r in d.join(p.select("row", "id"), "row").select("shard", "slot", "id", "from_word", "words").orderBy("shard", "slot", "id", "from_word", "words").collect()]
           for p, d in ((packed, drawn), (again[0], again[2]))]
    assert ids[0] == ids[1]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations_take_each_number_once(spark, size):
    moved = [r[0] for r in spark.range(size).select(source_mix.permuted(F.col("id"), F.lit(size), 3, 4)).collect()]
    assert sorted(moved) == list(range(size)) and (size < 10 or moved != sorted(moved))


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a", "", ""), (2, " ", None, "", "")], DOC)
    for rows in (docs, docs.limit(0)):
        packed, shares, drawn = mixed(rows)
        assert drawn.count() == 0 and all(s["target"] == 0 for s in shares.values()) and packed.count() == rows.count()


TURN = "conv_id long, turn long, role string, text string, id string"


def test_conversations(spark):
    # Chat turns made up for the test.
    chats = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (3, "assistant", " \n")],
        3: [(0, "user", "One."), (1, "user", "Two."), (2, "user", "cut of")],
        4: [(None, None, None)],
        None: [(5, "tool", "What?"), (None, "assistant", "So.")],
    }
    rows = [(conv, *turn, "clash") for conv, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, TURN).repartition(3)
    audits = conversation_repair.audit(turns).cache()
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 0, 1, 6, "RRDD"), 3: (0, 0, 0, 1, 2, 3, "KRD"), 4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 2, "RR")}
    repaired = {}
    for r in conversation_repair.repair(turns, audits).orderBy("position").collect():
        repaired.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert repaired == {
        1: [("K", "user", "Hi."), ("K", "assistant", "Hello!")],
        2: [("R", "user", "Be kind."), ("R", "assistant", "Hi.")],
        3: [("K", "user", "One."), ("R", "assistant", "Two.")],
        None: [("R", "user", "So."), ("R", "assistant", "What?")]}
    assert conversation_repair.audit(turns.limit(0)).count() == 0
    inserted = audits.where("conv_id = 1").withColumn("audit", F.lit("KIDI"))
    assert [(r["role"], r["text"]) for r in conversation_repair.repair(turns.where("conv_id = 1"), inserted).orderBy("position").collect()] == [
        ("user", "Hi."), ("assistant", ""), ("user", "")]


def test_edits_equal_exhaustive_search():
    rng = random.Random(4)

    def best(codes, state):
        """All ways, cheapest and then alphabetically first; at most two turns are inserted in a row."""
        def ways(i, state, inserted):
            if i == len(codes) and state in (conversation_repair.START, conversation_repair.AFTER_ASSISTANT):
                yield 0, ""
            arcs = conversation_repair.arcs(codes[i], state) if i < len(codes) else [("I", 5, 0, conversation_repair.NEXT[state])]
            for letter, cost, passed, after in arcs:
                if letter != "I" or inserted < 2:
                    for more, rest in ways(i + passed, after, inserted + 1 if letter == "I" else 0):
                        yield cost + more, letter + rest
        return min(ways(0, state, 0))

    for _ in range(150):
        codes = bytes(rng.choice([0, 0, 1, 2, 3]) * 4 + rng.randrange(4) for _ in range(rng.randint(0, 5)))
        assert conversation_repair.edits(codes) == best(codes, conversation_repair.START)
    cost, letters = conversation_repair.edits(bytes([2, 3] * 5_000))
    assert cost == 0 and letters == "K" * 10_000
