import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def removed(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    return sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans),
                    hashlib.sha256(r.kept).hexdigest() if r.kept is not None else r.whole_sha256)
                   for r in remove_repeated_passages(docs, length).collect()), key=str)


def test_removed_bytes_equal_brute_force(spark):
    pick = random.Random(3)

    def noise(n):
        return "".join(pick.choice("abcdé ") for _ in range(n))

    passages = [noise(n) for n in (39, 40, 41, 60, 90, 200)]
    texts = []
    for _ in range(120):
        text = noise(pick.randrange(80))
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            a = pick.randrange(len(passage) // 2)
            text += passage[a:a + pick.randrange(20, 200)] + noise(pick.randrange(60))
        texts.append(text)
    texts += ["", None, "ab" * 100, "x" * 40, "x" * 41, "short", texts[0], texts[5], texts[5], "é" * 90]
    rows = [*enumerate(texts), (7, texts[9]), (None, texts[11]), (3, texts[3])]
    assert removed(spark, rows, 40) == brute_force(rows, 40)


def test_empty_table(spark):
    assert removed(spark, [], 40) == []
