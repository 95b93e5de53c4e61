"""Quality rules as a short-circuit cascade.

Some rules cost more than others and some reject more than others. A sample shows both. The first rule is the one with
the most rejections per second, the next has the most among the texts that the first lets pass, and so on. A text meets
only the rules up to the first that rejects it, and what they count is counted only then. The verdict is the same in any order.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.batches import map_texts
from gridvault.llm.staging import find_library

SYMBOLS = "#*$%&|<>"


WORD_WITH_LETTER = re.compile(r"[^\W\d_]\S*")


class Text:
    """A whole text (null is empty) and its counts, each made when first asked for. Words are split at ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def utf8(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.utf8.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\r\x0b\x0c"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)

    @cached_property
    def n_words_with_letters(self) -> int:
        return len(WORD_WITH_LETTER.findall(self.text))

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        return Counter(self.words)

    @cached_property
    def n_compressed(self) -> int:
        """Bytes left by a fast compression."""
        return len(zlib.compress(self.utf8, 1))

    def counts(self) -> tuple[int, int, int, int, int]:
        return len(self.words), self.word_chars, self.n_symbols, self.n_dup_lines, self.n_repeat_words


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words that lie in a ``window``-word sequence found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    key = word[:n]
    for k in range(1, window):
        if k > 1:  # ranks stay below the number of words, so that the next product fits 64 bits
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(ids) + word[k: k + n]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    found = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    np.add.at(found, starts, 1)
    np.add.at(found, starts + window, -1)
    return int((found.cumsum() > 0).sum())


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text fails the rule."""

    name: str
    rejects: Callable[[Text], bool]


#: The rules behind ``base_failed``.
BASE = (
    Rule("few_words", lambda t: len(t.words) < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * len(t.words)),
)
RULES = (
    Rule("many_symbols", lambda t: 10 * t.n_symbols > len(t.words)),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
    Rule("odd_word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("few_words_with_letters", lambda t: 10 * t.n_words_with_letters < 6 * len(t.words)),
    Rule("few_distinct_words", lambda t: 50 * len(t.word_counts) < min(len(t.words), 1000)),
    Rule("one_word_prevails", lambda t: 4 * max(t.word_counts.values(), default=0) > len(t.words)),
    Rule("repetitive_or_random", lambda t: not len(t.utf8) <= 10 * t.n_compressed <= 9 * len(t.utf8) + 1000),
)


def base_failed(t: Text) -> bool:
    """Under 50 words, or over half of them in repeated three-word sequences."""
    return rejected(t, BASE)


def rejected(t: Text, rules: Sequence[Rule]) -> bool:
    """Whether a rule rejects the text; those after the first that does aren't asked."""
    return any(rule.rejects(t) for rule in rules)


def best_order(seen: list[tuple[int, list[float], int]], rules: int) -> list[int]:
    """Order rules by rejections per second, each judged on what the earlier ones let pass.

    ``seen`` holds, for each set of rules that reject the same texts (as bits), the seconds of every rule and the number of texts.
    """
    order: list[int] = []
    while len(order) < rules:
        def gain(k: int) -> float:
            return sum(n for bits, _, n in seen if bits >> k & 1) / max(sum(seconds[k] for _, seconds, _ in seen), 1e-9)

        order.append(max((k for k in range(rules) if k not in order), key=lambda k: (gain(k), -k)))
        seen = [x for x in seen if not x[0] >> order[-1] & 1]
    return order


def rule_order(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, counts: bool = True) -> list[int]:
    """The best order of at most 60 ``rules``, from about ``sample_rows`` documents.

    With ``counts`` the counts of the result are made beforehand, so that rules on them cost next to nothing.
    """
    find_library(docs.sparkSession)
    n = docs.count()
    draw = F.pmod(F.xxhash64(F.lit("rule sample"), "doc_id", "text"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(n, 1)) * (1 << 30))

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in map(Text, batch["text"]):
                if counts:
                    t.counts()
                bits, seconds = 0, []
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    bits |= rule.rejects(t) << k
                    seconds.append(time.perf_counter() - began)
                rows.append((bits, seconds))
            yield pd.DataFrame(rows, columns=["bits", "seconds"])

    seconds = F.array(*[F.sum(F.col("seconds")[k]) for k in range(len(rules))])
    found = docs.filter(draw).select("text").mapInPandas(trial, "bits bigint, seconds array<double>") \
                .groupBy("bits").agg(seconds.alias("seconds"), F.count(F.lit(1)).alias("n")).collect()
    return best_order([tuple(r) for r in found], len(rules))


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000, counts: bool = True) -> DataFrame:
    """Return the counts and the verdict for every row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``. Without ``counts`` only ``doc_id`` and ``kept`` are returned, and a text is counted no further than
    its verdict needs. A null text has no words and fails the base rules. Repeated rows each get a result, and extra columns are ignored.
    """
    rules = (*BASE, *rules)
    ordered = [rules[k] for k in rule_order(docs, rules, sample_rows, counts)]

    def judge() -> Callable[[list[str | None]], list]:
        def of(texts: list[str | None]) -> list:
            if not counts:
                return [[not rejected(Text(x), ordered) for x in texts]]
            return list(zip(*((*t.counts(), base_failed(t), not rejected(t, ordered)) for t in map(Text, texts)), strict=True))

        return of

    return map_texts(docs, judge, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                  "n_repeat_words bigint, base_failed boolean, kept boolean" if counts else "kept boolean")
