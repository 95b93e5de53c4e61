"""Byte-level BPE over Arrow batches with the ``tokenizers`` library.

A rank file lists the byte string of each token in the order of merging. ``tokenizers`` works on characters,
so every byte is written as one printable character. Decoding maps those characters back to bytes and joins
them before reading UTF-8, since a token may hold only a part of a character.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from gridvault.llm.batches import map_texts

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        chars = byte_characters()
        spelled = {token: "".join([chars[b] for b in token]) for token in self.ranks}
        merges = []
        for token, rank in self.ranks.items():
            # Any split into two tokens may come up; of equal ranks, the shorter left part stands further left.
            merges += [(rank, cut, token[:cut], token[cut:]) for cut in range(1, len(token))
                       if token[:cut] in self.ranks and token[cut:] in self.ranks]
        model = models.BPE(vocab={spelled[t]: r for t, r in self.ranks.items()},
                           merges=[(spelled[a], spelled[b]) for _, _, a, b in sorted(merges)], ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.tokenizer.decoder = decoders.ByteLevel()
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        back = {c: b for b, c in enumerate(chars)}
        for text, rank in self.tokenizer.get_vocab().items():
            self.tokens[rank] = bytes([back[c] for c in text])

    def encode(self, texts: list[str], most_chars: int = 1_000_000) -> Iterator[list[int]]:
        """Ids of every text, without special tokens; about ``most_chars`` characters are held encoded at once."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= most_chars:
                yield from (e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))
                part, size = [], 0
        yield from (e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))

    def encode_with_offsets(self, text: str) -> list[tuple[int, int, int]]:
        """Id, first character and end of each token; parts of a split character share its position."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, *span) for i, span in zip(e.ids, e.offsets, strict=True)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids; ``decode`` as UTF-8 only after joining everything."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, built once in each process; one thread, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(path)


def rank_path(folder: str | None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names in each process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas), ``decoded_sha256`` (decoded
    bytes), and ``ids`` if ``with_ids``. Null is an empty text, which has no ids. Repeated rows each get a
    result, and extra columns are ignored.
    """
    def encode() -> Callable[[list[str | None]], list]:
        bpe = load(rank_path(tokenizer_dir))
        decimal = list(map(str, range(len(bpe.tokens))))
        digest = lambda data: hashlib.sha256(data).hexdigest()

        def of(texts: list[str | None]) -> list:
            rows = [(len(ids), digest(",".join(map(decimal.__getitem__, ids)).encode()), digest(bpe.decode(ids)),
                     *[ids] * with_ids)
                    for ids in bpe.encode([t or "" for t in texts])]
            counts, ids_digests, decoded, *ids = zip(*rows, strict=True)
            return [counts, ids_digests, decoded, *(pa.array(column, pa.list_(pa.int32())) for column in ids)]

        return of

    return map_texts(docs, encode, "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
