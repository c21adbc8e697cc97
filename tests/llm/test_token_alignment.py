import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.token_alignment import align_tokens, load_tokenizers, merge_path_cuts, overlapping_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["Hello world, tokenisation of unusual wordforms.", "Hello world again", "", None, " ", "  ", "end ",
         " two  spaces \n and\tlines\r\n x", "<|endoftext|> and <s>", "Ünïcode 中文 😀 é", "a▁b", "\x00\x1c x",
         "Hello world again", "word " * 3000, "x" * 5000, "don't  stop　 now \xa0 ok"]


def brute_force(rows):
    """Both libraries on whole texts, and every pair of tokens compared."""
    a_side = Tokenizer.from_file(JSON)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    symbols = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    symbols |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in symbols)}
    found, documents = [], defaultdict(set)
    for number, (_, text) in enumerate(rows):
        a, b = [], []
        if text:
            encoded = a_side.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(symbols[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            for i in b_side.encode(text):
                piece = b_side.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
            if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                a, b = [], []
        a_ends, b_ends = (np.append(0, np.cumsum([len(t) for _, t in x], dtype=int)).tolist() for x in (a, b))
        links, j = [], 0
        for i in range(len(a)):
            while j and b_ends[j] > a_ends[i]:
                j -= 1
            while j < len(b) and b_ends[j] < a_ends[i + 1]:
                if b_ends[j + 1] > a_ends[i]:
                    links.append((a[i][0], b[j][0]))
                j += 1
        shared = sorted(set(a_ends) & set(b_ends))
        groups = ["|".join(",".join(str(t[0]) for k, t in enumerate(x) if low <= ends[k] < high)
                           for x, ends in ((a, a_ends), (b, b_ends)))
                  for low, high in zip(shared[:-1], shared[1:], strict=True)] if len(a) < 3000 else None
        for link in links:
            documents[link].add(number)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (a, _), held in documents.items():
        best[a] = max(best[a], len(held))
    return [(row[0], n_a, n_b, len(links), sum(len(documents[x]) == best[x[0]] for x in links),
             sum(len(documents[x]) for x in links), None if groups is None else len(groups),
             None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for row, (n_a, n_b, groups, links) in zip(rows, found, strict=True)]


@pytest.mark.parametrize("frequent_links", [1 << 20, 12, 0])
def test_alignment_equals_brute_force(spark, frequent_links):
    rows = [*enumerate(TEXTS), (3, TEXTS[0]), (None, TEXTS[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    texts, links = align_tokens(docs.repartition(3), load_tokenizers(JSON, MODEL), frequent_links=frequent_links)
    got = [(r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.n_groups, r.groups_sha256)
           for r in texts.collect()]
    expected = brute_force(rows)
    long_texts = {r[0] for r in expected if r[-1] is None}
    blank = [(*r[:6], None, None) if r[0] in long_texts else r for r in got]
    assert sorted(blank, key=str) == sorted(expected, key=str)
    assert links.count() == links.select("a", "b").distinct().count()


def test_pieces_of_the_merge_path_equal_one_merge():
    pick = np.random.default_rng(4)
    for size in (1, 5, 200):
        a = np.unique(np.append(pick.integers(1, 600, size), 600))
        b = np.unique(np.append(pick.integers(1, 600, 2 * size), 600))
        merged = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.append(a, b)))
        cuts = np.arange(len(merged))
        assert merge_path_cuts(a, b, cuts).tolist() == [int((merged[:d] < len(a)).sum()) for d in cuts]
        starts = np.append(0, a[:-1]), np.append(0, b[:-1])
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b))
                 if max(starts[0][i], starts[1][j]) < min(a[i], b[j])]
        for steps in (1, 7, 64):
            assert list(zip(*(x.tolist() for x in overlapping_tokens(a, b, steps)), strict=True)) == pairs


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    texts, links = align_tokens(docs, load_tokenizers(JSON, MODEL))
    assert texts.count() == links.count() == 0
