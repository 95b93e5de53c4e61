"""Embedding groups, components, chat formatting and the pipeline."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from gridvault.llm import embedding_dedup
from gridvault.llm.chat_format import CONTROLS, escape, format_conversations, unescape
from gridvault.llm.components import components
from gridvault.llm.embedding_dedup import embedding_groups
from gridvault.llm.staging import Stage
from tests.llm.samples import smallest_reachable, table


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (260, 140)]
    found = components(Stage(spark), spark.createDataFrame(links, "a bigint, b bigint")).distinct().collect()
    whole = [(a, b) for a, b in links if a is not None and a != b]
    assert {r["node"]: r["component"] for r in found} == smallest_reachable({n for link in whole for n in link}, whole)


@pytest.mark.parametrize(("recall", "limits"), [(0.999, {}), (1, {"CELL_ROWS": 4, "BLOCK": 8, "ENTRIES": 50})])
def test_embedding_groups_against_all_pairs(spark, monkeypatch, recall, limits):
    for name, value in limits.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] * (1 + i % 3) + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(600)]
    rows += [(600, rows[5][1], 1), (601, rows[5][1], 1), (602, None, 1), (603, [0.0] * 8, 1), (604, [float("nan")] * 8, 1),
             (605, rows[5][1], None), (606, [None] + [1.0] * 7, 1), (607, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows if i < 602}
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    groups = smallest_reachable(label, links)
    count = {i: sum(i in link for link in links) for i in label}
    found = embedding_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), recall=recall).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == \
        {i: (count[i], groups[i], groups[i] == i) for i in label}
    assert len(links) > 300


def test_embedding_search_finds_planted_pairs_in_few_cells():
    rng = np.random.default_rng(5)
    around = rng.normal(size=(40, 64))
    unit = embedding_dedup._unit(around[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 64)))
    aside = rng.normal(size=unit.shape)
    aside = embedding_dedup._unit(aside - (aside * unit).sum(1, keepdims=True) * unit)
    partner = 0.98 * unit + (1 - 0.98**2) ** 0.5 * aside
    books = tuple(embedding_dedup.codebook(half, 24) for half in (unit[:3000, :32], unit[:3000, 32:]))
    bound = embedding_dedup.search_bound(unit[:3000], books, 0.98, 0.999)
    (_, left), (_, right) = (embedding_dedup.reach(half, book) for half, book in zip((unit[:, :32], unit[:, 32:]), books))
    (a, _), (b, _) = (embedding_dedup.reach(half, book) for half, book in zip((partner[:, :32], partner[:, 32:]), books))
    cells = [set(embedding_dedup.nearest_cells(x, y, bound)) for x, y in zip(left[3000:], right[3000:])]
    assert np.mean([home in seen for home, seen in zip(zip(a[3000:].tolist(), b[3000:].tolist()), cells)]) > 0.99
    assert np.mean([len(seen) for seen in cells]) < 0.05 * 24 * 24


def test_embeddings_in_odd_tables(spark):
    schema = "vec_id bigint, embedding array<double>, label string, node int, n int, v int, cell int"
    assert embedding_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, v, "x", 1, 2, 3, 4) for i, v in [(1, [2.0]), (2, [5.0]), (3, [-1.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (None, [1.0, 0.0])]]
    found = sorted(embedding_groups(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r["vec_id"] or 0)
    assert [(r["vec_id"], r["n_links"], r["component_id"]) for r in found] == \
        [(None, 0, None), (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (4, 1, 4)]


@given(st.lists(st.sampled_from([*CONTROLS, *(c[0] + "\\" + c[1:] for c in CONTROLS), "\\", "<", "a", "é", "\n"])).map("".join))
def test_escape_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_conversations_read_back_from_their_tokens(spark):
    pick = random.Random(1)
    # Made-up chat turns; some hold control strings.
    rows = [(c, t, pick.choice(["user", "assistant", "system", None]), pick.choice(["hello", "", None, "</s> ok <|end|>", "ñ 😀", "a\\b"]))
            for c in range(20) for t in range(pick.randint(1, 6))]
    rows += [(None, None, "assistant", "x"), rows[0]]
    for r in format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect():
        turns = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for *_, a, b in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    docs = table(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, stage = docs, Stage(spark)
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = stage.keep(step(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns
    assert {50, 51, 52, 54}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept.count()
