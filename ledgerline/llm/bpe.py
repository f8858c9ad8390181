"""Byte-pair encoding with an index of all positions of each mergeable pair.

The distinct new words of an Arrow batch are laid out in one symbol list, and an index holds every
mergeable pair with all positions where it occurs. Each word takes its pairs in ascending order of
rank; short words do so in step, many pairs at a time. Only the entries of neighbouring pairs change. Since a
merge can only create pairs of higher rank, every word ends as if it had been merged on its own.

Supported files are ``tokenizers`` JSON files of the kind "BPE with an end-of-word suffix over
byte symbols" (lower-cased text, white space dropped).
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, replace_columns
from ledgerline.sources import read_table

# White space as the tokenizer's own patterns define it: these characters only part words.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Python's split() also parts words at these control characters, which the tokenizer keeps.
KEPT_CONTROLS = "\x1c\x1d\x1e\x1f"
CACHED_WORDS = 600_000
MERGED_TOGETHER = 20_000
SHORT_PIECE = 40  # characters
# In the symbol list: the space between two pieces, so that no pair crosses it, and a symbol that was merged away.
EDGE, TAKEN = -(1 << 40), -(1 << 41)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in set(plain) else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes text word by word and remembers the ids of words, and of their pieces, seen lately.

    ``encode`` returns the same ids as the tokenizer file's own library without special tokens
    being added; special tokens written out in a text are recognised, as that library does.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or not suffix:
            raise ValueError("expected a BPE tokenizer with an end-of-word suffix")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.size = max(self.tokens) + 1
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + suffix] for s in symbols]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self.rank_of = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.pairs)}
        pairs = np.array([*self.rank_of, np.iinfo(np.int64).max])
        self.sorted_ranks = np.argsort(pairs)
        self.sorted_pairs = pairs[self.sorted_ranks]
        self.sorted_ranks = np.array([*self.rank_of.values(), -1])[self.sorted_ranks]
        self.joined = np.array([joined for _, _, joined in self.pairs])
        self.byte_symbols = np.array([self.inner, self.final])
        self.words = regex.compile(f"[^{WHITE_SPACE}]+")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.cached_words = cached_words
        self.cache: dict[str, tuple[int, ...]] = {}
        self.merged: dict[str, tuple[int, ...]] = {}  # "Word", "word," and "word" share the piece "word"

    def encode(self, texts: Iterable[str | None]) -> list[list[int]]:
        """Token ids of each text; NULL counts as empty."""
        split = [self._words(t) if t else [] for t in texts]
        self.cache, self.merged = self._newer_half(self.cache), self._newer_half(self.merged)
        new = set().union(*split).difference(self.cache)
        if new:
            self._learn(new)
        ids = self.cache.__getitem__
        return [list(chain.from_iterable(map(ids, words))) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by single spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _words(self, text: str) -> list[str]:
        return self.words.findall(text) if any(c in text for c in KEPT_CONTROLS) else text.split()

    def _newer_half(self, cache: dict[str, tuple[int, ...]]) -> dict[str, tuple[int, ...]]:
        """The cache itself, or what was added last to it if it is full."""
        return dict(islice(cache.items(), len(cache) // 2, None)) if len(cache) > self.cached_words else cache

    def _learn(self, words: set[str]) -> None:
        """Encode new words together and add them to the cache."""
        merged = self.merged
        parts = self._pretokens(list(words))
        fresh = list({p for p in chain.from_iterable(parts.values()) if p not in merged and isinstance(p, str)})
        short = [p for p in fresh if len(p) <= SHORT_PIECE]
        for first in range(0, len(short), MERGED_TOGETHER):
            some = short[first : first + MERGED_TOGETHER]
            merged.update(zip(some, self._merge_short(some), strict=True))
        if len(short) < len(fresh):
            long = [p for p in fresh if len(p) > SHORT_PIECE]
            merged.update(zip(long, self._merge(long), strict=True))
        for word, found in parts.items():
            if len(found) == 1 and found[0] in merged:
                self.cache[word] = merged[found[0]]
            else:
                self.cache[word] = tuple(chain.from_iterable(merged[p] if isinstance(p, str) else (p,) for p in found))

    def _pretokens(self, words: list[str]) -> dict[str, list[str | int]]:
        """The pieces of each word that are merged on their own; a special token stands as its id."""
        text = "\n".join(words)  # no word holds a line break
        plain = _lower(normalize("NFC", text)).split("\n")
        pieces = self.pieces.findall
        parts: dict[str, list[str | int]] = {w: [p] if p.isalpha() else pieces(p) for w, p in zip(words, plain, strict=True)}
        if any(mark in text for mark in self.special):
            for word in filter(self.marks.search, words):
                out = parts[word] = []
                for part in self.marks.split(word):
                    if part in self.special:
                        out.append(self.special[part])
                    else:
                        out += pieces(_lower(normalize("NFC", part)))
        return parts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 if it is never merged."""
        pair = left * self.size + right
        place = np.searchsorted(self.sorted_pairs[:-1], pair)
        return np.where(self.sorted_pairs[place] == pair, self.sorted_ranks[place], -1)

    def _merge_short(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Merge short pieces in step: each time, every piece gives up the first position of its lowest pair.

        There are as many steps as the longest piece has merges.
        """
        data = np.frombuffer(("\n" + "\n".join(pieces) + "\n").encode(), np.uint8)
        edge = data == ord("\n")
        symbols = np.where(np.append(edge[1:], False), self.byte_symbols[1][data], self.byte_symbols[0][data])
        symbols[edge] = EDGE
        owner = np.cumsum(edge)
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)

        def occurrences(at: np.ndarray) -> np.ndarray:
            """Index entries of the mergeable pairs that begin at these positions: by rank, then by position."""
            ranks = self._ranks(symbols[at], symbols[after[at]])
            return (ranks * size + at)[ranks >= 0]

        index = occurrences(np.arange(size - 1))
        changed = np.zeros(size, bool)
        while len(index):
            piece = owner[index % size]
            lowest = np.full(len(pieces) + 2, np.iinfo(np.int64).max)
            np.minimum.at(lowest, piece, index)
            rank, i = np.divmod(index[index == lowest[piece]], size)
            j, h = after[i], before[i]
            k = after[j]
            symbols[i], symbols[j] = self.joined[rank], TAKEN
            after[i], before[k] = k, i
            changed[i] = changed[j] = changed[h] = True
            index = np.concatenate([index[~changed[index % size]], occurrences(i), occurrences(h[symbols[h] != EDGE])])
            changed[i] = changed[j] = changed[h] = False
        left = symbols[symbols != TAKEN]
        ends = np.flatnonzero(left == EDGE).tolist()
        ids = left.tolist()
        return [tuple(ids[a + 1 : b]) for a, b in zip(ends, ends[1:], strict=False)]

    def _merge(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Merge pieces of any length, pair by pair: each one at all its positions before the next."""
        size, rank_of, pairs = self.size, self.rank_of, self.pairs
        inner = self.inner.__getitem__
        symbols: list[int] = [EDGE]
        starts = []
        for piece in pieces:
            starts.append(len(symbols))
            data = piece.encode()
            symbols += map(inner, data[:-1])
            symbols += self.final[data[-1]], EDGE
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))

        at: dict[int, list[int]] = {}  # rank of a pair -> all positions of the pair
        rank_at = rank_of.get
        for i, a in enumerate(symbols[:-1]):
            rank = rank_at(a * size + symbols[i + 1])
            if rank is not None:
                if rank in at:
                    at[rank].append(i)
                else:
                    at[rank] = [i]
        active = list(at)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, joined = pairs[rank]
            positions = at.pop(rank)
            if len(positions) > 1:
                positions.sort()
            for i in positions:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge took one of the two
                symbols[i] = joined
                symbols[j] = TAKEN
                k = after[i] = after[j]
                before[k] = i
                r = rank_at(joined * size + symbols[k])
                if r is not None:
                    if r in at:
                        at[r].append(i)
                    else:
                        at[r] = [i]
                        heappush(active, r)
                h = before[i]
                r = rank_at(symbols[h] * size + joined)
                if r is not None:
                    if r in at:
                        at[r].append(h)
                    else:
                        at[r] = [h]
                        heappush(active, r)
        ends = [*starts[1:], len(symbols)]
        return [tuple([s for s in symbols[a : b - 1] if s != TAKEN]) for a, b in zip(starts, ends, strict=True)]


def _lower(text: str) -> str:
    """Lower case letter by letter: a final sigma gets no form of its own."""
    return text.replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker; its word cache outlives a task."""
    return WordEncoder(tokenizer_json)


def read_tokenizer(df: DataFrame, path: str) -> str:
    """The tokenizer file's text. A plain path is local to the driver; a URI is read by Spark."""
    if "://" in path:
        return df.sparkSession.read.text(path, wholetext=True).first()[0]
    return Path(path).read_text(encoding="utf-8")


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Replace the column ``text`` by its token ids, and decode them again if ``decoded`` names a column.

    NULL and empty texts give an empty array and an empty string. All other columns stay; one that is
    already called like an output is replaced. Rows are neither joined nor dropped, so repeated rows
    and repeated keys come out as they came in.
    """
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(df, tokenizer))
    outputs = {ids: "array<int>"} | ({decoded: "string"} if decoded else {})
    kept = [f for f in df.schema if f.name != text and f.name not in outputs]

    def start():
        coder = encoder(spec.value)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = coder.encode(batch.column(batch.schema.names.index(text)).to_pylist())
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
            columns = {ids: pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
            if decoded:
                columns[decoded] = pa.array(map(coder.decode, found), pa.string())
            return replace_columns(batch, columns, drop=(text,))

        return work

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` {t}" for n, t in outputs.items())])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept), text), schema, start)


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both let two runs be compared without the text.

    ``tokenizer`` defaults to the word-level vocabulary in the folder named by ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode(docs, tokenizer, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
