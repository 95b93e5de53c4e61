"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text. A new text is cut
greedily into the longest phrases that the automaton knows. The language that needs the fewest phrases,
each weighted by the bits of a pointer into its labelled text, explains the text best. Letters that a language's
text doesn't hold must be spelled out, which costs more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridvault.llm.batches import map_texts

UNDETERMINED = "und"
PAD, SPACE, OTHER, FIRST_LETTER = 0, 1, 2, 3
#: Cost of a letter that a language's text doesn't hold, so that no pointer can reach it.
LETTER_BITS = 21
#: Characters to learn from in all languages together, which bounds the model's memory.
MOST_CHARS = 6_000_000
#: A phrase never spans the border of two pieces of this many characters, so that all pieces of a text
#: can be parsed side by side.
PIECE = 512


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class Transitions:
    """The next state by state and symbol, by cuckoo hashing: one of two cells holds a transition if there is any.

    A cell has the state in its upper half and the next state in its lower half. Symbols of one state never
    share a cell, as odd factors keep them apart, so the state alone tells whose cell it is.
    """

    def __init__(self, state: np.ndarray, symbol: np.ndarray, to: np.ndarray):
        draw, bits = np.random.default_rng(0), max(int(1.25 * len(state)), int(symbol.max(initial=1))).bit_length()
        left = np.arange(len(state))
        while True:
            self.half, self.factors = 1 << bits, draw.integers(1 << 20, 1 << 30, (2, 2)) * 2 + 1
            places, side, owner = self.places(state, symbol), np.zeros(len(state), np.int8), np.full(2 << bits, -1)
            waiting = left
            for _ in range(300):
                if not len(waiting):
                    self.cells = np.where(owner < 0, -1, np.append(state.astype(np.int64) << 32 | to, -1)[owner])
                    return
                at = np.where(side[waiting] == 0, places[0][waiting], places[1][waiting])
                before = owner[at]
                owner[at] = waiting
                # Those without a cell, as another took it, go on to their other one.
                waiting = np.concatenate([waiting[owner[at] != waiting], np.unique(before[before >= 0])])
                side[waiting] ^= 1
            bits += 1

    def places(self, state: np.ndarray, symbol: np.ndarray) -> list[np.ndarray]:
        """The two cells where each transition may be."""
        return [(state * np.int64(a) + symbol * np.int64(b) & self.half - 1) + k * self.half for k, (a, b) in enumerate(self.factors)]

    def find(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and whether there is one."""
        first, second = (self.cells[at] for at in self.places(state, symbol))
        cell = np.where(first >> 32 == state, first, second)
        return cell & 0xFFFFFFFF, cell >> 32 == state


@dataclass
class LanguageModel:
    """Labelled text of each language as transitions between states.

    ``starts`` and ``pointer_bits`` have one entry for each language. A phrase ends where a state has no transition;
    the next one begins with the state that the symbol reaches from the start, which is in ``roots[language]``.
    """

    languages: list[str]
    letters: dict[str, int]
    moves: Transitions
    starts: np.ndarray
    roots: list[np.ndarray]
    pointer_bits: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, str]) -> LanguageModel:
        """Learn from one text per language; every letter in them gets a symbol of its own."""
        known = sorted({c for text in texts.values() for c in set(text.lower()) if c.isalpha()})
        none = np.zeros(0, np.int32)
        model = cls(sorted(texts), {c: i + FIRST_LETTER for i, c in enumerate(known)}, Transitions(none, none, none), none, [], none)
        parts, starts, bits, base = [np.zeros((3, 0), np.int32)], [], [], 0
        table = model.symbol_table()
        for language in model.languages:
            symbols = model.symbols(texts[language], table)
            moves = suffix_automaton(symbols.tolist())
            sizes = [len(out) for out in moves]
            state = np.repeat(np.arange(base, base + len(moves), dtype=np.int32), sizes)
            symbol = np.fromiter((s for out in moves for s in out), np.int32, len(state))
            to = np.fromiter((t for out in moves for t in out.values()), np.int32, len(state)) + np.int32(base)
            root = np.full(FIRST_LETTER + len(known), base, np.int32)
            root[symbol[:sizes[0]]] = to[:sizes[0]]
            parts.append(np.stack([state, symbol, to]))
            model.roots.append(root)
            starts.append(base)
            bits.append(np.log2(len(symbols) + 2))
            base += len(moves)
        model.moves = Transitions(*np.concatenate(parts, 1))
        model.starts, model.pointer_bits = np.array(starts, np.int32), np.array(bits)
        return model

    def symbol_table(self) -> np.ndarray:
        """The symbol of every code point: letters that were not learned are OTHER, the rest is SPACE."""
        table = np.full(0x110000, SPACE, np.int32)
        table[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER
        for letter, symbol in self.letters.items():
            table[ord(letter)] = symbol
        return table

    @staticmethod
    def symbols(text: str, table: np.ndarray) -> np.ndarray:
        """The symbols of a whole text; runs of characters that are no letters become one space."""
        found = table[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:] != SPACE) | (found[:-1] != SPACE)
        return found[keep]

    def bits_per_symbol(self, texts: list[np.ndarray]) -> np.ndarray:
        """Cost of each text (rows) in each language (columns)."""
        pieces = [max(1, -(-len(t) // PIECE)) for t in texts]
        grid = np.zeros((sum(pieces), PIECE), np.int32)
        flat, at = grid.reshape(-1), 0
        for text, n in zip(texts, pieces, strict=True):
            flat[at: at + len(text)] = text
            at += n * PIECE
        owner = np.repeat(np.arange(len(texts)), pieces)
        used = (grid != PAD).sum(1)
        order = np.argsort(-used, kind="stable")  # pieces that end early drop out of the later steps
        columns = np.ascontiguousarray(grid[order].T)
        alive = np.searchsorted(-used[order], -np.arange(PIECE), "left")
        cost = np.zeros((len(texts), len(self.languages)))
        for k, start in enumerate(self.starts):
            state = np.full(len(grid), start, np.int64)
            ends = np.ones(len(grid), np.int32)
            for symbols, n in zip(columns, alive.tolist(), strict=True):
                if not n:
                    break
                to, known = self.moves.find(state[:n], symbols[:n])
                ends[:n] += ~known
                state[:n] = np.where(known, to, self.roots[k][symbols[:n]])
            strange = (self.roots[k] == start) & (np.arange(len(self.roots[k])) >= OTHER)
            cost[:, k] = np.bincount(owner[order], ends, len(texts)) * self.pointer_bits[k]
            cost[:, k] += np.bincount(owner, strange[grid].sum(1), len(texts)) * LETTER_BITS
        return cost / np.maximum(1, [len(t) for t in texts])[:, None]


def labelled_texts(labelled: DataFrame, sample_rows: int = 400, sample_chars: int = 60_000) -> dict[str, str]:
    """Text to learn from: about ``sample_rows`` rows of each language, ``sample_chars`` characters in all.

    Every value of ``lang`` is learned; if there are so many that their texts would pass ``MOST_CHARS``, each gets an
    equal share of that. Rows are drawn by a hash of their ``doc_id``, so reruns agree.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = [(r["lang"], r["count"]) for r in labelled.groupBy("lang").count().collect()]
    if not counts:
        return {}
    sample_chars = min(sample_chars, max(200, MOST_CHARS // len(counts)))
    sample_rows = min(sample_rows, max(20, sample_chars // 50))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sizes = labelled.sparkSession.createDataFrame(counts, "lang string, rows bigint")
    texts: dict[str, list[str]] = {}
    # About sample_rows rows of each language, each cut to its share of the characters.
    each = max(200, 4 * sample_chars // sample_rows)
    rows = labelled.select("lang", draw.alias("draw"), F.substring("text", 1, each).alias("text")) \
                   .join(F.broadcast(sizes), "lang").filter(F.col("draw") * F.col("rows") < sample_rows)
    for row in sorted(rows.collect(), key=lambda r: (r["draw"], r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    joined = {lang: "\n".join(parts)[:sample_chars] for lang, parts in texts.items()}
    return {lang: text for lang, text in joined.items() if any(map(str.isalpha, text))}


def identify_languages(docs: DataFrame, learn_from: Column, sample_rows: int = 400, sample_chars: int = 60_000,
                       with_text: bool = False) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, and its ``text`` if ``with_text``.

    Only rows for which ``learn_from`` holds teach the model. The whole text is parsed. ``score`` (0 to 1) is
    the share of the runner-up's cost that the best language saves, 1 if only one was learned. A text that
    is null or has no letter is ``und`` with score 0, and so is every text if no label could be learned.
    Equal costs go to the first language by name. Repeated rows each get a result.
    """
    model = LanguageModel.fit(labelled_texts(docs.filter(learn_from), sample_rows, sample_chars))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict() -> Callable[[list[str | None]], list]:
        model = shared.value
        table = model.symbol_table()

        def of(texts: list[str | None]) -> list:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            parsed = [model.symbols(t or "", table) for t in texts]
            rows = [i for i, symbols in enumerate(parsed) if (symbols >= OTHER).any()]
            if rows and model.languages:
                cost = model.bits_per_symbol([parsed[i] for i in rows])
                languages[rows] = np.array(model.languages, object)[cost.argmin(1)]
                ranked = np.sort(cost, 1)
                scores[rows] = 1 - ranked[:, 0] / ranked[:, 1] if cost.shape[1] > 1 else 1.0
            return [languages, scores]

        return of

    return map_texts(docs, predict, "lang_pred string, score double", with_text)
