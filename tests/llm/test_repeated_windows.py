import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import repeated_windows
from reviewlens.llm.repeated_windows import remove_repeated_windows


def brute_force(rows, length):
    texts = [re.findall(r"[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    count = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if count[tuple(t[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(w for w, g in zip(t, gone, strict=True) if not g)
        out.append((doc_id, len(t), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("large_group", [200, 1])
@pytest.mark.parametrize("tree_bytes", [4 << 20, 2000])
def test_removed_words_equal_brute_force(spark, monkeypatch, large_group, tree_bytes):
    monkeypatch.setattr(repeated_windows, "LARGE_GROUP", large_group)
    monkeypatch.setattr(repeated_windows, "TREE_BYTES", tree_bytes)
    pick = random.Random(3)

    def noise(n):
        return [pick.choice(["a", "b", "Ab", "é", "x" * 9]) for _ in range(n)]

    passages = [noise(n) for n in (19, 20, 21, 30, 60, 90)]
    texts = []
    for _ in range(150):
        text = noise(pick.randrange(30))
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            start = pick.randrange(len(passage) // 2)
            text += passage[start:start + pick.randrange(10, 80)] + noise(pick.randrange(20))
        texts.append(pick.choice([" ", "\n", "  \t"]).join(text) + pick.choice(["", " "]))
    texts += ["", None, " ", "ab " * 100, "x " * 20, "x " * 21, "short", texts[0], texts[5], texts[5], "é " * 90]
    texts += [" ".join(map(str, range(60_000))), " ".join(map(str, range(30_000, 30_050)))]
    rows = [*enumerate(texts), (7, texts[9]), (None, texts[11]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1)).repartition(3)
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256)
                  for r in remove_repeated_windows(docs, 20).collect()), key=str)
    assert got == brute_force(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
