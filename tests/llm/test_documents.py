"""Operators on documents against plain versions of the same rules."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from gridvault.llm import simhash_dedup, suffix_dedup
from gridvault.llm.byte_bpe import SPLIT, encode_documents, load, rank_path
from gridvault.llm.language_id import identify_languages
from gridvault.llm.line_dedup import dedup_lines
from gridvault.llm.mixing import capped_shares, cheapest_flow, mix_sources
from gridvault.llm.quality_cascade import BASE, RULES, Rule, Text, base_failed, best_order, filter_by_rules, rejected
from gridvault.llm.shard_packing import best_fit, pack_evenly, shard_documents
from gridvault.llm.simhash_dedup import simhash_groups
from gridvault.llm.suffix_dedup import remove_repeated_strings
from tests.llm.samples import prose, smallest_reachable, table, texts

OPERATORS = {
    "language": lambda d: identify_languages(d, F.lit(True)), "quality": filter_by_rules, "strings": remove_repeated_strings,
    "shards": shard_documents, "simhash": simhash_groups, "mix": mix_sources, "bpe": encode_documents, "lines": dedup_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](table(spark).limit(0)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result_if_ids_are_null_or_repeated(spark, name):
    docs = table(spark, {1: prose(1), 2: prose(2), 3: None})
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("bigint")).select(*docs.columns))
    assert OPERATORS[name](docs).count() == 9


def test_languages_of_unseen_texts(spark):
    docs = table(spark)
    found = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") < 20).collect()}
    assert all(found[i]["lang_pred"] == ("aa" if i % 3 else "bb") for i in range(2, 30))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (50, 51, 52, 54))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_every_letter_and_label_is_learned(spark):
    # Made-up languages: "zz" has the most letters and fills the frequent ones, two share a rare script, 120 have one word each.
    def words(seed, letters, n=60):
        pick = random.Random(seed)
        return " ".join(pick.choice(letters) + pick.choice(letters) for _ in range(n))

    many = [chr(0x4E00 + i) for i in range(400)]
    north, south = ([chr(0x10D0 + i) for i in r] for r in (range(0, 12), range(12, 24)))
    made = [("zz", words(i, many, 400)) for i in range(8)] + [("north", words(i, north)) for i in range(8)] + [("south", words(i, south, 20)) for i in range(8)]
    made += [(f"l{k}", words(k, [chr(0x0400 + k % 60), chr(0x0561 + k // 4 % 30), chr(0x05D0 + k % 27)], 30)) for k in range(120)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(made)], "doc_id bigint, text string, lang string")
    unseen = spark.createDataFrame([(1000, words(99, north), None), (1001, words(99, south), None), (1002, words(99, many), None)], docs.schema)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs.union(unseen), F.col("lang").isNotNull()).collect()}
    assert [found[i] for i in (1000, 1001, 1002)] == ["north", "south", "zz"]
    assert len(set(found.values())) == 123


def test_quality_counts_and_verdict_in_any_order(spark):
    brief = {r["doc_id"]: r["kept"] for r in filter_by_rules(table(spark), counts=False).collect()}
    for row in filter_by_rules(table(spark)).collect():
        text = texts()[row["doc_id"]] or ""
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        lines = [line for line in text.split("\n") if line.split()]
        assert (row["n_symbols"], row["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        t = Text(text)
        verdicts = {not base_failed(t) and not any(r.rejects(t) for r in rules) for rules in itertools.permutations(RULES)}
        assert verdicts == {row["kept"]} == {brief[row["doc_id"]]}


def test_costly_rules_see_few_texts():
    # Rule 0 is slow and rejects most; 1 is fast; 2 is as fast but rejects only what rule 1 rejects too.
    seen = [(0b001, [5.0, 0.1, 0.1], 50), (0b111, [3.0, 0.1, 0.1], 30), (0b010, [1.0, 0.1, 0.1], 10), (0b000, [1.0, 0.1, 0.1], 10)]
    assert best_order(seen, 3) == [1, 0, 2]
    assert best_order([], 3) == [0, 1, 2]
    asked = Counter()

    def counted(rule):
        return Rule(rule.name, lambda t: asked.update([rule.name]) or rule.rejects(t))

    rules = [counted(r) for r in (BASE[0], RULES[0], BASE[1], RULES[-1])]
    made = [prose(1), "word", "a # b " * 40, "x y\n" * 300]
    assert [rejected(Text(t), rules) for t in made] == [False, True, True, True]
    assert asked == {"few_words": 4, "many_symbols": 3, "repeated_words": 2, "repetitive_or_random": 1}
    short = Text("word")
    assert rejected(short, BASE) and "n_repeat_words" not in vars(short)


@pytest.mark.parametrize("limits", [{}, {"SHARD_BYTES": 9_000, "BUCKET_BYTES": 5_000, "HASHES_BYTES": 20_000}])
def test_repeated_strings_against_every_window(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    first, expected = {}, {}
    for i, text in sorted(texts().items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                gone[s:s + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_strings(table(spark)).collect()} == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_a_shard_sends_the_inside_of_a_common_passage_once():
    def sent(copies):
        passage = prose(1, n=600).encode()
        texts_ = [prose(100 + i, n=20).encode() + passage for i in range(copies)]
        shard = pa.table({"shard": pa.array([0] * copies, pa.int32()), "doc_id": range(copies), "version": pa.array([0] * copies, pa.int32()),
                          "body": [zstandard.ZstdCompressor().compress(t) for t in texts_]})
        filed = suffix_dedup._file(1)(shard, suffix_dedup._shared(suffix_dedup._hashes(1)(shard))).to_pylist()
        return sum(len(zstandard.ZstdDecompressor().decompress(r["text"])) for r in filed)

    assert (sent(300) - sent(100)) / 200 < 4 * (suffix_dedup.SPAN + suffix_dedup.LENGTH)  # at most the ends, where it meets other text


def test_long_texts_are_cut_into_stretches_piece_by_piece(monkeypatch):
    body = [zstandard.ZstdCompressor().compress(prose(i, n=300).encode()) for i in range(4)]
    shard = pa.table({"doc_id": range(4), "version": pa.array([0] * 4, pa.int32()), "body": body})
    monkeypatch.setattr(suffix_dedup, "CUT_BYTES", 700)
    cut = suffix_dedup.Shard(shard)
    starts = np.concatenate([np.arange(a, a + n - 49) for a, n in zip(cut.first, cut.size)])
    whole = np.concatenate([np.arange(a, b - 49) for a, b in zip(cut.starts, cut.starts[1:])])
    assert np.array_equal(np.sort(starts), whole)


def test_shards_keep_equal_texts_together(spark):
    rows = shard_documents(table(spark), shards=5).collect()
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in texts().items()}
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
    assert len({r["shard"] for r in rows if r["doc_id"] in (40, 41)}) == 1


def test_best_fit_takes_the_tightest_shard():
    assert best_fit([(6, 1), (5, 1), (4, 1), (3, 1), (2, 1)], 10) == [(6, 0, 1), (5, 1, 1), (4, 0, 1), (3, 1, 1), (2, 1, 1)]
    assert best_fit([(6, 1), (5, 1), (4, 1)], 10, most=1) is None
    packed = pack_evenly([(7, 1), (5, 2), (4, 1), (3, 2), (2, 1), (1, 1)], 3)
    assert [sum(size * n for size, shard, n in packed if shard == k) for k in range(3)] == [10, 10, 10]


@pytest.mark.parametrize("seed", range(5))
def test_runs_are_packed_like_single_items(seed):
    pick = random.Random(seed)
    sizes = sorted((pick.randrange(1, 30) for _ in range(200)), reverse=True)
    room, want = [], Counter()
    for size in sizes:
        fits = [(left, shard) for shard, left in enumerate(room) if left >= size]
        if not fits:
            room.append(40)
            fits = [(40, len(room) - 1)]
        shard = min(fits)[1]
        room[shard] -= size
        want[size, shard] += 1
    found = Counter()
    for size, shard, items in best_fit(sorted(Counter(sizes).items(), reverse=True), 40):
        found[size, shard] += items
    assert found == want


def test_small_groups_are_packed_whole_and_evenly(spark):
    docs = {i: prose(i % 900, n=5 + i % 90) for i in range(1800)}  # every text twice
    rows = shard_documents(table(spark, docs), shards=7).collect()
    assert len(rows) == len(docs) and len({(docs[r["doc_id"]], r["shard"]) for r in rows}) == len(set(docs.values()))
    sums = Counter()
    for r in rows:
        sums[r["shard"]] += r["size"]
    assert len(sums) == 7 and max(sums.values()) <= 1.001 * sum(sums.values()) / 7


@pytest.mark.parametrize("limits", [{}, {"LEAST_BLOCK": 3, "MOST_BLOCKS": 1000}, {"BUNDLE": 20}])
@pytest.mark.parametrize("bits", [0, 4, 7])
def test_simhash_links_against_all_pairs(spark, monkeypatch, bits, limits):
    for name, value in limits.items():
        monkeypatch.setattr(simhash_dedup, name, value)
    pick = random.Random(bits)
    prints = {0, 2**64 - 1, 1, 2**63}
    for _ in range(12):
        start = pick.getrandbits(64)
        prints |= {start} | {start ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 9))) for _ in range(6)}
    prints = dict(enumerate(sorted(prints)))
    signed = [(i, p - (p >> 63 << 64)) for i, p in prints.items()]
    links = simhash_dedup.near_links(spark.createDataFrame(signed, "node bigint, fp bigint"), bits).collect()
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
    assert smallest_reachable(prints, [tuple(x) for x in links]) == smallest_reachable(prints, near)


def test_simhash_compares_few_pairs(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "PAIRS", 5_000)
    fp = np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    compared = 0
    for i in range(5):
        cell = fp >> np.uint64(13 * i) & np.uint64(2 ** min(13, 64 - 13 * i) - 1)
        compared += sum(len(x) for x, _ in simhash_dedup.candidates(cell, simhash_dedup.bit_counts(fp, 4), 4))
    assert 0 < compared < 0.001 * len(fp) ** 2 / 2


def test_mix_meets_targets(spark):
    rows = mix_sources(table(spark, {i: prose(i, n=60 + i % 50) for i in range(400)})).collect()
    for source in (None, "s1", "s2", "s3"):
        own = [r for r in rows if r["row"]["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)


def test_flow_repeats_as_little_as_possible():
    # The shared documents go to the source that has too few of its own.
    given = cheapest_flow({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 10, "b": 12}, copies=2)
    assert given == {("a",): 10, ("a", "b"): 10, ("b",): 2}
    assert capped_shares([10, 100], [3, 1], 100, 2) == [20, 80]


def test_bpe_equals_tiktoken_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = load(rank_path(None))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    for row in encode_documents(table(spark), os.environ["TOKENIZER_DIR"], with_ids=True).collect():
        text = texts()[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text)
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert [text[i:j] for text in ["é 😀"] for _, i, j in bpe.encode_with_offsets(text)][0] == "é"


def test_lines_against_every_window(spark):
    rows = texts() | {60: "\n\n" + prose(8) + "\n\n \n" + prose(9), 61: prose(9) + "\n\n", 62: "}\n" * 49 + prose(110), 63: "}\n" * 49 + prose(111)}
    seen, expected = set(), {}
    for i, text in sorted(rows.items()):
        lines = (text or "").split("\n")
        full, cut = [k for k, x in enumerate(lines) if x.strip()], set()
        starts = [0, *full[1:], len(lines)]
        for a in range(len(full)):
            for b in range(a + 1, min(a + 60, len(full)) + 1):  # a longer run is the union of these
                run = tuple(lines[k] for k in full[a:b])
                if sum(len(x.strip()) + 1 for x in run) >= 100:
                    if run in seen:
                        cut |= set(range(starts[a], starts[b]))
                    seen.add(run)
        expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in cut)
    docs = table(spark, rows)
    out = dedup_lines(docs)
    assert out.columns[:len(docs.columns) ] == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == expected
    assert expected[41] == expected[61] == "" and len(expected[44]) < len(texts()[44]) and expected[63] == rows[63]


def test_repeated_lines_count_by_their_characters(spark):
    passage = prose(1, n=52, per_line=26)
    assert all(len(x) < 200 for x in passage.split("\n"))
    brackets = "    )\n  }\n}\n"
    docs = table(spark, {1: passage, 2: prose(2) + "\n" + passage, 3: brackets + prose(3), 4: brackets + prose(4)})
    found = {r["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert found == {1: passage, 2: prose(2), 3: brackets + prose(3), 4: brackets + prose(4)}
