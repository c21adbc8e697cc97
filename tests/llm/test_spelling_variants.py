import random
from collections import Counter

import pytest

from reviewlens.llm import spelling_variants
from reviewlens.llm.spelling_variants import group_spellings, text_words


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(words, min_count=3):
    count = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= min_count}
    letters = sorted({c for w in count for c in w})
    near = {w: sorted((-count[x], x) for x in edits(w, letters) if x in count) for w in count}
    form = {w: near[w][0][1] for w in count if near[w] and -near[w][0][0] >= 2 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items())


@pytest.mark.parametrize("most_grams", [1 << 16, 40])
def test_groups_equal_brute_force(spark, monkeypatch, most_grams):
    monkeypatch.setattr(spelling_variants, "MOST_GRAMS", most_grams)
    pick = random.Random(5)
    words = []
    for letters, sizes in (("ab", (4, 9)), ("abcdé", (5, 7)), ("a", (4, 12))):
        for _ in range(250):
            word = "".join(pick.choice(letters) for _ in range(pick.randint(*sizes)))
            words += [word] * pick.choice([1, 2, 3, 4, 8, 16, 40])
    words += ["station"] * 50 + ["sttion", "statin", "stattion"] * 6 + ["sttin", "statoin"] * 3 + ["x" * 70_000] * 3
    words += ["x" * 69_999] * 9 + [None, "", "abc"]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = sorted(tuple(r) for r in group_spellings(rows).collect())
    assert [r for r in got if len(r[0]) < 1000] == brute_force([w for w in words if not w or len(w) < 1000])
    assert [r[2:] for r in got if len(r[0]) == 70_000] == [("x" * 69_999, 3, 1, 9)]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTÉ don't x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in text_words(docs).collect()] == [
        (1, "straße"), (1, "ÉtÉ"), (1, "don"), (1, "t"), (1, "x"), (1, "y")]


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
