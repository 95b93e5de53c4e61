"""Chat formatting at the level of tokens.

Role and text of each turn are encoded on their own, so no token spans a border, and reserved ids are spliced
in between. The loss mask is the prefix sum of +1 where an assistant's text starts and -1 where it ends.
Control strings inside texts are escaped, so that the written form is safe for readers that search for them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridvault.llm.byte_bpe import ByteBpe, load, rank_path
from gridvault.llm.staging import find_library

#: Marks of this template, in the order of their reserved ids behind the vocabulary.
TURN, CONTENT, END = MARKS = ("<|turn|>", "<|content|>", "<|end|>")
#: Strings that common chat templates give a meaning; none may appear in a formatted text by chance.
CONTROLS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"
_ESCAPABLE = re.compile("|".join(re.escape(c[0]) + r"(?P<e%d>\\*)" % i + re.escape(c[1:]) for i, c in enumerate(CONTROLS)))


def escape(text: str) -> str:
    """Put one more backslash behind the first character of every control string, escaped ones included."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)


def unescape(text: str) -> str:
    """Take away what ``escape`` put in."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == ESCAPE else m[0], text)


@dataclass
class Formatted:
    """Token ids of a conversation and, for each, whether it counts for the loss."""

    ids: np.ndarray
    mask: np.ndarray


def assemble(bpe: ByteBpe, turns: list[tuple[str, str]]) -> Formatted:
    """Format ``(role, text)`` turns; the text of role ``assistant`` is under the loss mask."""
    first = len(bpe.tokens)
    parts = list(bpe.encode([escape(x) for turn in turns for x in turn]))
    ids: list[int] = []
    borders: list[tuple[int, int]] = []
    for (role, _), head, body in zip(turns, parts[::2], parts[1::2], strict=True):
        ids += [first, *head, first + 1]
        if role == "assistant":
            borders += [(len(ids), 1), (len(ids) + len(body), -1)]
        ids += [*body, first + 2]
    change = np.zeros(len(ids) + 1, np.int64)
    for at, by in borders:
        change[at] += by
    return Formatted(np.array(ids, np.int64), change.cumsum()[:-1] > 0)


def read_back(bpe: ByteBpe, formatted: Formatted) -> tuple[list[tuple[str, str]], list[str], str]:
    """The turns, the texts under the loss mask and the written form, all from the token ids alone."""
    first, ids, mask = len(bpe.tokens), formatted.ids, formatted.mask
    marks = np.flatnonzero(ids >= first)
    text = lambda i, j: bpe.decode(ids[i:j].tolist()).decode()
    turns, losses, written = [], [], []
    for turn, content, end in marks.reshape(-1, 3).tolist():
        head, body = text(turn + 1, content), text(content + 1, end)
        turns.append((unescape(head), unescape(body)))
        written += [TURN, head, CONTENT, body, END]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    losses = [unescape(text(i, j)) for i, j in edges.reshape(-1, 2).tolist()]
    return turns, losses, "".join(written)


def format_conversations(conversations: DataFrame, tokenizer_dir: str | None = None, with_tokens: bool = False) -> DataFrame:
    """Format every conversation and return digests of what its tokens say.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty. Turns are in
    order of ``turn`` (null first), then role and text, and repeated rows stay. Rows without ``conv_id`` are one
    conversation. Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline for each turn),
    ``loss_chars``, ``loss_sha256`` (assistant texts), ``formatted_chars``, and ``ids`` and ``mask`` if ``with_tokens``.
    """
    find_library(conversations.sparkSession)
    rows = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                    F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")) \
                  .select("conv_id", F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    names = [c.split()[0] for c in schema.split(", ")] + ["ids", "mask"] * with_tokens

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(rank_path(tokenizer_dir))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            out = []
            for conv_id, roles, texts in batch.itertuples(index=False):
                made = assemble(bpe, list(zip(roles, texts, strict=True)))
                turns, losses, written = read_back(bpe, made)
                loss = "".join(losses)
                out.append((conv_id, len(turns), digest("".join([f"{r}\n{t}\n" for r, t in turns])), len(loss), digest(loss),
                            len(written), *([made.ids, made.mask] if with_tokens else [])))
            frame = pd.DataFrame(out, columns=names)
            yield frame.assign(conv_id=frame["conv_id"].astype("Int64"))

    return grouped.mapInPandas(run, schema + ", ids array<bigint>, mask array<boolean>" * with_tokens)
