import random

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.decontamination import align, find_test_items


def smith_waterman(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1),
                              table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_scores_equal_the_full_table():
    pick = random.Random(5)
    pairs = [([pick.randrange(4) for _ in range(pick.randrange(1, 30))],
              [pick.randrange(4) for _ in range(pick.randrange(1, 12))]) for _ in range(200)]
    scores, _ = align([np.array(a) for a, _ in pairs], [np.array(b) for _, b in pairs])
    assert scores.tolist() == [smith_waterman(a, b) for a, b in pairs]


def test_exact_edited_and_clean_documents(spark):
    pick = random.Random(6)

    def prose(n):
        return [f"{pick.choice('bcdfg')}{pick.randrange(300)}" for _ in range(n)]

    items = [prose(30) for _ in range(10)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    docs = [(0, prose(50) + items[0] + prose(20)), (1, prose(400) + edited), (2, prose(300)),
            (3, items[2]), (3, items[2]), (4, prose(10) + [w.upper() + "!" for w in items[3][5:]]),
            (5, prose(20) + items[4] + prose(500) + items[5])]
    rows = [(i, " ".join(words)) for i, words in docs] + [(6, None), (7, ""), (8, "two words")]
    found = find_test_items(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x")),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "two Words")],
                              "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [
        (0, 0), (1, 1), (3, 2), (4, 3), (5, 4), (5, 5), (8, 91)]


def test_edited_copies_are_found_however_many_there_are(spark):
    item = [f"w{i}" for i in range(30)]
    edited = [w if i % 5 else "changed" for i, w in enumerate(item)]
    docs = [(0, item)] + [(i, [f"own{i}"] * (i % 3) + edited) for i in range(1, 40)]
    found = find_test_items(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
                            spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))
    assert {r.end_word - r.doc_id % 3 for r in found if r.doc_id} == {30}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert find_test_items(docs.limit(0), items).count() == 0
    assert find_test_items(docs, items.limit(0)).count() == 0
