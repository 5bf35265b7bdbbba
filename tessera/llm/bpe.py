"""Word-level byte-pair encoding in batches: many words' symbols in one flat numpy array.

Texts are cut into words, each distinct word of a batch is merged once, and its ids are
copied to every place it occurs. Merging runs in rounds over all words together: each round
looks up the ranks of adjacent pairs by binary search over the sorted pair keys and merges
the lowest-ranked pair of every word that still has one.

Vocabulary files are those of the ``tokenizers`` library: a BPE model with an end-of-word
suffix, byte-level symbols and no decoder. The file's own normaliser and splitter prepare
non-ASCII words, so results equal the library's ``encode(text, add_special_tokens=False)``
and ``decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm.batches import map_texts
from tessera.sources.tables import read_table

#: Words whose ids a Python worker remembers, about 150 bytes each; beyond that it starts afresh.
KNOWN_WORDS = 300_000
NO_PAIR = np.iinfo(np.int64).max
#: How the vocabulary's splitter cuts a lower-cased printable ASCII word.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordBPE:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, added = spec["model"], spec["added_tokens"]
        self.suffix = model["end_of_word_suffix"] or ""
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"])) for t in added)
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] or not plain:
            raise ValueError("expected a byte-level BPE vocabulary with word ends, plain added tokens and no decoder")
        self.library = Tokenizer.from_str(vocabulary)
        ids = model["vocab"]
        self.size = max(*ids.values(), *(t["id"] for t in added)) + 1
        self.symbol = np.full((2, 512), -1, np.int64)  # by word end (0 no, 1 yes) and character
        for token, i in ids.items():
            end = token.endswith(self.suffix) and token != self.suffix
            char = token.removesuffix(self.suffix) if end else token
            if len(char) == 1:
                self.symbol[int(end), ord(char)] = i
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges make the same token, so merging by rank alone is not exact")
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, made
        self.added = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        names = [""] * self.size
        for token, i in (ids | self.added).items():
            names[i] = token
        self.names = pa.array(names)
        self.known: dict[str, bytes] = {}

    def _pieces(self, word: str) -> list[str]:
        """A word's parts for merging, in byte-level characters."""
        if word.isascii() and word.isprintable():
            return ASCII_PIECES.findall(word.lower())
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all non-empty ``pieces`` one after another, and how many each has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        chars = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        last = np.zeros(len(chars), np.int64)
        last[np.cumsum(lengths) - 1] = 1
        ids, owner = self.symbol[last, chars], np.repeat(np.arange(len(pieces)), lengths)
        rank = np.full(len(ids), NO_PAIR)  # of the pair that starts at each symbol
        rank[:-1] = np.where(last[:-1] == 0, self._rank(ids[:-1], ids[1:]), NO_PAIR)
        done_ids, done_owner = [], []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(ids)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = least == NO_PAIR
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            ids, owner, rank, least = ids[~over], owner[~over], rank[~over], least[~over]
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # In a run such as "aaaa" the pairs overlap: merge every other one, from the left.
            run = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(at) != 1)), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))  # where the merged symbols are once the others are gone
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            near = np.concatenate((at, at[at > 0] - 1))
            more = near + 1 < len(ids)
            rank[near[~more]] = NO_PAIR
            near = near[more]
            rank[near] = np.where(owner[near] == owner[near + 1], self._rank(ids[near], ids[near + 1]), NO_PAIR)
        ids, owner = np.concatenate(done_ids or [ids]), np.concatenate(done_owner or [owner])
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` one after another, and how many each word has."""
        pieces: list[str] = []
        owner: list[int] = []
        fixed: list[int] = []  # the id of an added token, else -1
        for i, word in enumerate(words):
            at = 0
            for found in self.specials.finditer(word):
                before = self._pieces(word[at : found.start()])
                pieces += [*before, "!"]
                fixed += [-1] * len(before) + [self.added[found[0]]]
                owner += [i] * (len(before) + 1)
                at = found.end()
            parts = self._pieces(word[at:])
            pieces += parts
            fixed += [-1] * len(parts)
            owner += [i] * len(parts)
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        ids, sizes = self.merge(pieces)
        special = np.array(fixed, np.int64)
        at = np.flatnonzero(special >= 0)
        ids[(np.cumsum(sizes) - 1)[at]] = special[at]  # each stands in for a one-token piece
        return ids, np.bincount(np.array(owner, np.int64), weights=sizes, minlength=len(words)).astype(np.int64)

    def _packed(self, words: list[str]) -> list[bytes]:
        """Each word's packed ids; words met before, in this batch's task or an earlier one, are looked up."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        ids, sizes = self.encode_words(new)
        data, ends = ids.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        self.known.update(zip(new, (data[s:e] for s, e in zip([0, *ends], ends)), strict=True))
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = pc.ascii_split_whitespace(texts)
        found = split.flatten().dictionary_encode()
        packed = self._packed(found.dictionary.to_pylist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, starts = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes
        code = found.indices.to_numpy(zero_copy_only=False)
        counts = sizes[code]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        take = np.arange(total) + np.repeat(starts[code] - (ends - counts), counts)
        words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(words)))] * 4
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids[take])])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Each row's tokens by name, joined by spaces, as the library does without a decoder."""
        sizes = pc.binary_length(packed).to_numpy(zero_copy_only=False) // 4
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(edges, self.names.take(pa.array(ids))), " ")


@lru_cache(maxsize=2)
def coder_for(vocabulary: str) -> WordBPE:
    """The coder of a vocabulary, built once per Python worker."""
    return WordBPE(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``token_ids``: the ids of the whole text, packed as 32-bit integers.

    ``vocabulary`` is the text of a vocabulary file (see :func:`read_vocabulary`); it travels
    with the tasks, so executors need no copy. NULL text counts as empty and gives no ids.
    """

    def make():
        coder = coder_for(vocabulary)
        return lambda texts: [coder.encode(texts)]

    return map_texts(docs, text, keep, [T.StructField("token_ids", T.BinaryType())], make)


def decode(tokens: DataFrame, vocabulary: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``decoded``: the text of each row's ``token_ids`` (NULL: none)."""

    def make():
        coder = coder_for(vocabulary)
        return lambda packed: [coder.decode(packed)]

    return map_texts(tokens, "token_ids", keep, [T.StructField("decoded", T.StringType())], make)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "word_bpe_49k.json"))
    tokens = encode(read_table(spark, data_dir, "documents"), vocabulary)
    return decode(tokens, vocabulary, ["doc_id", "token_ids"]).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
