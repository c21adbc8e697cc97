"""Results stay whole and exact when one key holds a third of all rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from reviewlens.operators import centrality as ce
from reviewlens.operators import reviews as rv
from reviewlens.operators import sentences as sn
from reviewlens.operators import tags
from reviewlens.sources.tables import REVIEW_TABLE_COLUMNS

RNG = random.Random(11)


def hot_reviews(spark, n=3000):
    """Made-up reviews: product 'HOT' has a third of the rows."""
    rows = []
    for i in range(n):
        product = "HOT" if i % 3 == 0 else f"P{RNG.randint(0, 400)}"
        body = ". ".join(RNG.choice(["Great", "Loud", "Too long", "Fine", ""])
                         for _ in range(RNG.randint(1, 4)))
        values = {"review_id": f"R{i:05d}", "product_id": product,
                  "star_rating": RNG.choice(["1", "2", "3", "4", "5"]), "review_body": body}
        rows.append(tuple(values.get(c) for c in REVIEW_TABLE_COLUMNS))
    schema = ", ".join(f"{c} string" for c in REVIEW_TABLE_COLUMNS)
    return spark.createDataFrame(rows, schema), rows


def test_counts_and_filters_with_a_hot_product(spark):
    df, rows = hot_reviews(spark)
    counts = Counter(r[REVIEW_TABLE_COLUMNS.index("product_id")] for r in rows)
    got = rv.filter_min_reviews(df).collect()
    want = [r for r in rows if counts[r[3]] >= 2]
    assert len(got) == len(want)
    assert all(r.n_reviews == counts[r.product_id] for r in got)
    assert rv.top_product_reviews(df).count() == counts["HOT"] == 1000


def test_sentence_owner_with_a_hot_product(spark):
    df, rows = hot_reviews(spark)
    occ = sn.class_sentences(df)
    got = {(r.product_id, r.sentiment, r.sentence): (r.owner_id, r.n_occurrences, r.n_reviews)
           for r in sn.sentence_owner(occ).collect()}
    want = defaultdict(lambda: ["", 0, set()])
    for r in rows:
        rating = int(r[7])
        cls = "positive" if rating >= 4 else "negative" if rating <= 2 else None
        if cls is None:
            continue
        for piece in r[13].strip().split("."):
            entry = want[(r[3], cls, piece)]
            entry[0] = max(entry[0], r[0])
            entry[1] += 1
            entry[2].add(r[0])
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_postings_of_a_tag_on_a_third_of_the_lines(spark):
    lines = []
    for i in range(3000):
        owner = f"{RNG.randint(10000000, 99999999)}@N0{RNG.randint(0, 9)}"
        tag_list = ["hot"] if i % 3 == 0 else []
        tag_list += [f"t{RNG.randint(0, 50)}" for _ in range(RNG.randint(0, 3))]
        lines.append((i, f"{4000000000 + i}\t{owner}\t{' '.join(tag_list)}\t2010-01-01 00:00:00\tp\t1"))
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = {r.tag: r.postings for r in
           tags.format_postings(tags.tag_owner_counts(tags.tag_occurrences(df))).collect()}
    per_tag = defaultdict(Counter)
    for _, line in lines:
        f = line.split("\t")
        for t in f[2].split():
            per_tag[t][f[1]] += 1
    want = {t: ", ".join(f"{o}={c[o]}" for o in sorted(c)) + "," for t, c in per_tag.items()}
    assert got == want
    assert got["hot"].count("=") == len(per_tag["hot"])


def test_centrality_of_a_hot_class_equals_brute_force(spark):
    vectors = [(f"r{i}", [math.sin(i), math.cos(i / 3), 1.0 + (i % 7)]) for i in range(1500)]
    rows = [("HOT" if i % 3 == 0 else f"P{i % 5}", "positive", rid, v)
            for i, (rid, v) in enumerate(vectors)]
    items = spark.createDataFrame(
        rows, "product_id string, sentiment string, review_id string, embedding array<double>")
    got = {(r.product_id, r.review_id): r.avg_distance
           for r in ce.average_distance(items).collect()}
    groups = defaultdict(list)
    for p, _, rid, v in rows:
        n = math.sqrt(sum(x * x for x in v))
        groups[p].append((rid, [x / n for x in v]))
    for p, members in groups.items():
        for rid, u in members:
            all_pairs = sum(1 - sum(a * b for a, b in zip(u, w)) for _, w in members) / len(members)
            assert got[(p, rid)] == pytest.approx(all_pairs, abs=1e-12)
