import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from reviewlens.operators import embedding as em
from reviewlens.operators import sentences as sn
from reviewlens.plans import representative as rp
from reviewlens.sources.tables import load_reviews


def letter_count_encoder_factory():
    """A deterministic stand-in for a pretrained encoder: letter frequencies. Built
    inside a function so that it is shipped to the Python workers by value."""
    def make_predict_fn():
        def predict(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), 26), dtype=np.float32)
            for i, t in enumerate(texts):
                for ch in str(t).lower():
                    if "a" <= ch <= "z":
                        out[i, ord(ch) - 97] += 1
            return out
        return predict
    return make_predict_fn


letter_count_encoder = letter_count_encoder_factory()


def test_caller_encoder_runs_in_batches(spark):
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "zz")], "id int, t string")
    rows = {r.id: r.embedding for r in em.embed_texts(df, "t", encoder=letter_count_encoder,
                                                      batch_size=2).collect()}
    assert rows[2] is None
    assert rows[1][:3] == [1.0, 1.0, 1.0] and rows[3][25] == 2.0


def test_text_similarity_with_the_default_encoder(spark):
    pairs = spark.createDataFrame(
        [(1, "Great band", "great  BAND"), (2, "a b", "c d"), (3, None, "x"), (4, "", "x"),
         (5, "one two", "two three")], "pair_id long, text_a string, text_b string")
    got = {r.pair_id: r.similarity for r in em.text_similarity(pairs).collect()}
    assert got[1] == pytest.approx(1.0)
    assert got[3] is None and got[4] is None
    assert 0.0 <= got[5] < 1.0


def test_text_similarity_with_a_caller_encoder(spark):
    pairs = spark.createDataFrame([(1, "ab", "ba"), (2, "aa", "b")],
                                  "pair_id long, text_a string, text_b string")
    got = {r.pair_id: r.similarity
           for r in em.text_similarity(pairs, encoder=letter_count_encoder).collect()}
    assert got[1] == pytest.approx(1.0) and got[2] == pytest.approx(0.0)


@pytest.mark.parametrize("unit", ["sentence", "word"])
def test_sentence_vectors_cover_all_products(spark, unit):
    reviews = load_reviews(spark, tables_dir("sf0.01"))
    vectors = rp.sentence_vectors(reviews, unit).collect()
    classed = sn.class_sentences(reviews).select("sentiment", "sentence").distinct()
    assert len(vectors) == classed.count()
    for r in vectors[:200]:
        assert len(r.vector) == 100
        assert all(math.isfinite(x) for x in r.vector)


@pytest.mark.parametrize("unit", ["sentence", "word"])
def test_representative_sentences_are_ranked_input_sentences(spark, unit):
    reviews = load_reviews(spark, tables_dir("sf0.01"))
    result = rp.representative_sentences_frame(reviews, unit).collect()
    bodies = {r.review_id: r.review_body for r in reviews.collect()}
    for cls in ("positive", "negative"):
        rows = sorted((r for r in result if r.sentiment == cls), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(len(rows)))
        assert 2 <= len(rows) <= 11
        assert rows[0].sentence == rows[1].sentence
        distances = [round(r.avg_distance, 12) for r in rows[1:]]
        assert distances == sorted(distances)
        for r in rows:
            assert r.sentence in bodies[r.review_id].strip().split(".")


def test_report_lines(spark, tmp_path):
    reviews = load_reviews(spark, tables_dir("sf0.01"))
    from reviewlens.operators.reviews import top_product_reviews
    from reviewlens.plans.common import run_output_dir
    vectors = spark.read.parquet(f"{tables_dir('sf0.01')}/review_vectors.parquet")
    result = rp.representative_frame(reviews, vectors)
    lines = [r.line for r in rp.report_lines(result, top_product_reviews(reviews))
             .orderBy("line_no").collect()]
    assert lines[0] == "Positive Reviews" and "Negative Reviews" in lines
    assert len(lines) == 2 + result.count()
    ids = [r.review_id for r in result.where("sentiment = 'positive'").orderBy("rank").collect()]
    assert [line.split(" : ")[0] for line in lines[1:1 + len(ids)]] == ids
    first, second = run_output_dir(spark, "x", "/a"), run_output_dir(spark, "x", "/a/")
    assert first != second and first.rsplit("/", 1)[0] == second.rsplit("/", 1)[0]


def test_sentence_ranking_matches_brute_force(spark):
    """Deterministic vectors instead of trained ones: the ranking stage must equal a
    brute-force mean over every sentence occurrence."""
    from reviewlens.operators import sentences as sn

    # Made-up review bodies with repeated sentences.
    bodies = [("r1", "5", "Good. Loud. Good."), ("r2", "4", "Good. Calm"), ("r3", "5", "Odd. Loud"),
              ("r4", "1", "Bad. Bad. Dull."), ("r5", "2", "Dull. Bad")]
    df = spark.createDataFrame([(rid, "p", s, b) for rid, s, b in bodies],
                               "review_id string, product_id string, star_rating string, "
                               "review_body string")
    occ = sn.class_sentences(df)
    owners = sn.sentence_owner(occ, by=("sentiment",))

    def vector_of(sentence: str) -> list[float]:
        code = [ord(c) for c in sentence] or [0]
        return [1.0 + sum(code) % 7, float(len(sentence)), 1.0 + code[0] % 5]

    rows = [(r.sentiment, r.sentence, r.owner_id, r.n_occurrences, vector_of(r.sentence))
            for r in owners.collect()]
    vectors = spark.createDataFrame(rows, "sentiment string, sentence string, owner_id string, "
                                          "n_occurrences long, vector array<double>")
    got = {(r.sentiment, r.rank): (r.sentence, r.review_id, r.avg_distance)
           for r in rp.rank_sentences(vectors, k=3).collect()}

    def dist(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        return 1 - dot / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))

    occurrences = {}
    for r in occ.collect():
        occurrences.setdefault(r.sentiment, []).append(r.sentence)
    for cls, sents in occurrences.items():
        distinct = sorted(set(sents))
        avg = {s: sum(dist(vector_of(s), vector_of(t)) for t in sents) / len(sents)
               for s in distinct}
        order = sorted(distinct, key=lambda s: (round(avg[s], 12), s))
        owner = {s: max(r for r, c, b in [(x[0], x[1], x[2]) for x in bodies]
                        if s in b.strip().split(".")) for s in distinct}
        want = {0: order[0]} | {i + 1: s for i, s in enumerate(order[:3])}
        for rank, s in want.items():
            sentence, review_id, value = got[(cls, rank)]
            assert sentence == s and review_id == owner[s]
            assert value == pytest.approx(avg[s], abs=1e-12)
        assert (cls, 4) not in got


def test_tokens_that_share_contexts_are_close(spark):
    # Made-up sentences: cats and dogs do the same things, cars others.
    rows = [("positive", f"the {a} {v} in the {p}".split()) for a in ("cat", "dog")
            for v in ("sleeps", "eats", "plays") for p in ("house", "garden")]
    rows += [("positive", f"my car {v} on a {p}".split()) for v in ("drives", "stops") for p in ("road", "bridge")]
    df = spark.createDataFrame(rows, "sentiment string, tokens array<string>")
    vector = {r.token: np.array(r.vector) for r in em.context_vectors(df).collect()}

    def cosine(a, b):
        return vector[a] @ vector[b] / np.linalg.norm(vector[a]) / np.linalg.norm(vector[b])

    assert len(vector) == len({t for _, ts in rows for t in ts})
    assert cosine("cat", "dog") > 0.6 > 0.4 > cosine("cat", "car")


def test_vectors_of_chosen_tokens_shuffle_no_vectors(spark):
    rows = [("positive", [f"t{(i * j) % 40}" for j in range(12)]) for i in range(300)]
    sequences = spark.createDataFrame(rows, "sentiment string, tokens array<string>")
    everything = {r.token: r.vector for r in em.context_vectors(sequences).collect()}
    some = spark.createDataFrame([("positive", "t1"), ("positive", "t7"), ("negative", "t7"), ("positive", "new")],
                                 "sentiment string, token string")
    chosen = em.attach_context_vectors(some, sequences)
    assert {r.token: r.vector for r in chosen.collect()} == {t: everything[t] for t in ("t1", "t7")}
    plan = chosen._jdf.queryExecution().optimizedPlan().toString().splitlines()
    vectors = next(i for i, line in enumerate(plan) if "MapInPandas" in line)
    assert sum("Join" in line for line in plan[:vectors]) == 1  # with the tokens asked for
    assert not any("vector" in line for line in plan[vectors + 1:])
    # One token with more counts than a batch of rows holds.
    many = spark.range(30_000).select(F.lit("positive").alias("sentiment"),
                                      F.array(F.lit("hub"), F.col("id").cast("string")).alias("tokens"))
    hub = spark.createDataFrame([("positive", "hub")], "sentiment string, token string")
    assert em.attach_context_vectors(hub, many).count() == 1


def test_default_embedding_counts_every_word_of_the_whole_text(spark):
    # Made-up texts: long, mixed case, odd white space, empty and null.
    long_text = " ".join(f"Word{i % 50}" for i in range(20000))
    texts = [long_text, "B a  A　b", "a A b B", "", None, "One.Two three"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    rows = {r.id: r.embedding for r in em.embed_texts(df, "t").collect()}
    for i, t in enumerate(texts):
        if t is None:
            assert rows[i] is None
        else:
            assert len(rows[i]) == em.HASHED_DIMENSIONS
            assert sum(rows[i]) == len(t.lower().split())
    assert rows[1] == rows[2]


@pytest.mark.parametrize("common", [2, 1 << 16])
def test_mean_of_word_vectors_needs_no_vector_for_each_word_of_a_sentence(spark, monkeypatch, common):
    monkeypatch.setattr(em, "COMMON_WORDS", common)
    texts = ["a b a", "b c d e", "a f", "", None, "a b a", "e d"]
    sentences = spark.createDataFrame([(i, "positive", t) for i, t in enumerate(texts)], "id long, sentiment string, sentence string")
    sequences = spark.createDataFrame([("positive", (t or "").split()) for t in texts[:2] + ["f a", "e d"]],
                                      "sentiment string, tokens array<string>")
    vectors = {r.token: np.array(r.vector) for r in em.context_vectors(sequences).collect()}
    means = em.averaged_word_vectors(sentences, sequences)
    assert means.columns == ["id", "sentiment", "sentence", "vector"]
    for r in means.collect():
        words = (texts[r.id] or "").split()
        assert np.allclose(r.vector, np.mean([vectors[w] for w in words], axis=0) if words else np.zeros(100))
    if common > 2:
        assert "Exchange" not in means._jdf.queryExecution().executedPlan().toString()
