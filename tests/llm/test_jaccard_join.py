import random

import numpy as np
import pytest
from reviewlens.llm import jaccard_join


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    members = {}
    for i, (doc_id, _) in enumerate(rows):
        members.setdefault(find(i), []).append(doc_id)
    return sorted((rows[i][0], len(sets[i]), min(members[find(i)])) for i in range(len(rows)))


def edited_texts(seed, n_originals, n_copies, words=60):
    """Random texts and copies of them with some words replaced."""
    pick = random.Random(seed)
    texts = []
    for _ in range(n_originals):
        original = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(3, words))]
        texts.append(" ".join(original))
        for _ in range(n_copies):
            copy = list(original)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(5000)}"
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    return texts


def run(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", jaccard_join.F.lit("x"))
    return sorted(tuple(r) for r in jaccard_join.jaccard_groups(docs, width, percent).collect())


def test_groups_equal_brute_force(spark):
    texts = edited_texts(1, 30, 6) + ["", " \t ", None, "one", "ONE", "one two", "a b c d", "A b\nc d"]
    rows = list(enumerate(texts))
    assert run(spark, rows, 4, 85) == brute_force(rows, 4, 85)
    assert run(spark, rows, 5, 80) == brute_force(rows, 5, 80)


def test_large_region_is_cut_by_distance_to_its_pivot(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 20)
    rows = list(enumerate(edited_texts(2, 2, 150, words=100)))
    assert run(spark, rows, 4, 85) == brute_force(rows, 4, 85)


def test_empty_table(spark):
    assert run(spark, [], 5, 80) == []


def test_unsupported_similarity_is_refused(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join.jaccard_groups(spark.createDataFrame([], "doc_id long, text string"), percent=50)


@pytest.mark.parametrize("percent", [67, 80, 85, 95])
def test_similar_sets_share_one_of_few_keys(percent):
    pick = np.random.default_rng(3)
    for size in [*range(1, 60), 127, 128, 500, 1100, 20_000]:
        grams = pick.integers(0, 1 << 63, 3 * size, dtype=np.uint64)
        keys = jaccard_join.class_keys(grams[:size], percent)
        assert len(keys) <= 2 * size + 4
        for other in range(size, 100 * size // percent + 1):  # the first ones are equal
            common = -(-percent * (size + other) // (100 + percent))
            if common > size or (other - size) % max(1, size // 20):
                continue
            similar = np.append(grams[:common], grams[size:size + other - common])
            assert np.isin(keys, jaccard_join.class_keys(similar, percent)).any(), (size, other)
