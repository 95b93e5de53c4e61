"""Word search and benchmark passages against plain loops over made-up texts."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from gridvault.llm import lexical_search
from gridvault.llm.decontamination import find_passages
from gridvault.llm.lexical_search import search_documents
from tests.llm.samples import SCHEMA, prose, table, texts

ITEMS = "item_id bigint, text string, span int, doc_id int, score int, fp int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def items(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in rows], ITEMS)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected_passages(docs, asked, span):
    passages = {}
    for item, text in asked:
        w = words(text)
        for i in range(max(1, len(w) - span + 1) if w else 0):
            passages.setdefault(tuple(w[i:i + span]), set()).add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in passages:
                    found |= passages[tuple(w[i:i + n])]
                    hit |= set(range(i, i + n))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit), sorted(found)))
    return out


@pytest.mark.parametrize("span", [3, 10])
def test_passages_equal_a_search_of_every_window(spark, span):
    docs = texts()
    quoted = prose(3).split()
    asked = [(1, " ".join(quoted[20:45])), (2, " ".join(quoted[30:41]).upper()), (2, " ".join(quoted[60:75])), (3, "Grüße, ñ é"),
             (4, None), (5, "!!"), (6, "word"), (None, " ".join(prose(7, n=6000).split()[3000:3012])), (7, " ".join(quoted[20:45])),
             (7, " ".join(quoted[20:45])), (8, "x y x y x y x y x y x")]
    docs[70] = ", ".join(quoted[30:39])
    docs[71] = "edge " * 400_000 + " ".join(quoted[20:60]) + " edge" * 400_000
    found = find_passages(table(spark, docs), items(spark, asked), span)
    assert sorted(map(tuple, found.collect())) == sorted(expected_passages(docs.items(), asked, span))


def test_passages_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None, 1, 2, "p", "l", 3, 4)] * 2, SCHEMA)
    assert [(r.doc_id, r.n_hit) for r in find_passages(docs, items(spark, [(1, "B C")])).collect()] == [(None, 2)] * 2
    assert [r.contaminated for r in find_passages(docs, items(spark, [])).collect()] == [False, False]
    assert find_passages(docs.limit(0), items(spark, [(1, "B C")])).count() == 0


def expected_ranks(docs, asked, most):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    frequency, joined, out = Counter(t for _, c in counted for t in c), {}, []
    for item, text in asked:
        joined.setdefault(item, set()).update(terms(text))
    for item, some in joined.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in some & c.keys())
            scores += [(-score, doc is None, doc)] if score else []
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (*s[:2], s[2] or 0))[:most])]
    return out


@pytest.mark.parametrize("block", [100_000, 5])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ASKED_TERMS", block)
    docs = texts() | {100 + i: prose(4) for i in range(30)} | {90: "edge " * 500_000 + "river"}
    asked = [(1, prose(4)), (2, "River, STONE; Grüße"), (3, None), (4, "absent"), (None, "word x"), (5, "the"), (5, "licht")]
    for rows in (table(spark, docs), table(spark, docs).repartition(7)):
        found = search_documents(rows, items(spark, asked), 20)
        key = lambda r: (r[0] is None, r[0] or 0, r[1])
        assert sorted(map(tuple, found.collect()), key=key) == sorted(expected_ranks(docs.items(), asked, 20), key=key)


def test_search_of_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b", None, None, 1, 2, "p", "l", 3, 4)] * 2 + [(1, "b", None, None, 1, 2, "p", "l", 3, 4)]
    docs = spark.createDataFrame(rows + [(2, "c " * 9, None, None, 1, 2, "p", "l", 3, 4)], SCHEMA)
    assert [(r["rank"], r.doc_id) for r in search_documents(docs, items(spark, [(1, "A")])).orderBy("rank").collect()] == [(1, None), (2, None)]
    assert search_documents(docs, items(spark, [])).count() == 0
    assert search_documents(docs.limit(0), items(spark, [(1, "a")])).count() == 0


def test_treap_finds_the_best_columns_of_random_grids(monkeypatch):
    monkeypatch.setattr(lexical_search, "OPENED", 4)
    draw = np.random.default_rng(1)
    for _ in range(50):
        grid = draw.integers(0, 5, (draw.integers(1, 9), draw.integers(1, 70))) * (draw.random((1, 1)) < 0.9)
        grid[0, 0] = 1
        row, column = np.nonzero(grid)
        rows = draw.permutation(len(grid))[:3]
        rows, weights = rows[np.isin(rows, row)], draw.integers(1, 4, 3)
        sums = grid[rows].T @ weights[:len(rows)]
        want = sorted((-s, c) for c, s in enumerate(sums) if s)[:10]
        got = lexical_search.Treap(row, column, grid[row, column]).best(rows, weights[:len(rows)], 10)
        assert [(-s, c) for c, s in zip(*got, strict=True)] == want
