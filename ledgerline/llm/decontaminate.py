"""Find benchmark items inside documents, small changes included.

An item may differ from its copy by an error budget of k edits. It is cut into k + 1 pieces, and by
the pigeonhole principle one piece at least stands unchanged in the copy. All pieces of all items are
searched in one scan of each document. A hit is verified with Myers' bit-parallel edit distance,
first together with the neighbouring piece and then over ever larger parts: a part of n pieces in a
copy has one that carries at most n - 1 edits, so chance hits end after a few characters.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.frames import map_batches, replace_columns
from ledgerline.sources import read_table

ERROR_RATE = 0.08
BLOCK_CHARS = 1_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split()) if text else ""


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    return _best_match(places, len(pattern), text)


def _best_match(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    every, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = every, 0, length
    best, end = length, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = (down | ~(diagonal | up)) & every
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up <<= 1
        up = (right_down << 1 | ~((same | down) | right_up)) & every
        down = right_up & (same | down) & every
        if distance < best:
            best, end = distance, at
    return best, end


class Item:
    """A benchmark item in pieces, with the growing parts that each piece belongs to."""

    def __init__(self, text: str, error_rate: float):
        self.text = text
        self.budget = int(error_rate * len(text))
        n = self.budget + 1
        self.cuts = [len(text) * i // n for i in range(n + 1)]
        self.parts = [list(self._parts(i, n)) for i in range(n)]

    @staticmethod
    def _parts(piece: int, n: int) -> Iterator[tuple[int, int]]:
        """Runs of pieces that hold ``piece``, from two or three pieces up to the whole item."""
        path, low, high = [], 0, n
        while high - low > 1:
            path.append((low, high))
            middle = (low + high) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
        return reversed(path)

    @functools.cached_property
    def places(self) -> dict[tuple[int, int], dict[str, int]]:
        return {}

    def verify(self, text: str, piece: int, start: int) -> tuple[int, int] | None:
        """Distance and end of the copy whose ``piece`` stands at ``start``; None beyond the budget."""
        cuts = self.cuts
        first = start - cuts[piece]
        if first >= 0 and text.startswith(self.text, first):
            return 0, first + len(self.text)
        found = (0, 0)
        for low, high in self.parts[piece]:
            spare = high - low - 1
            if (low, high) not in self.places:
                masks = self.places[low, high] = {}
                for i, c in enumerate(self.text[cuts[low] : cuts[high]]):
                    masks[c] = masks.get(c, 0) | 1 << i
            begin = max(0, first + cuts[low] - spare)
            distance, end = _best_match(self.places[low, high], cuts[high] - cuts[low], text[begin : first + cuts[high] + spare])
            if distance > spare:
                return None
            found = distance, begin + end
        return found


class Finder:
    """Finds all items of one block in a text."""

    def __init__(self, texts: list[str], error_rate: float):
        self.items = [Item(t, error_rate) for t in texts]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(self.items):
            for piece, (a, b) in enumerate(zip(item.cuts, item.cuts[1:], strict=False)):
                pieces.setdefault(item.text[a:b], []).append((n, piece))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """The closest copy of each item found: its number -> (distance, end in the plain text)."""
        line, best = plain(text), {}
        if not line or not self.items:
            return best
        for last, (length, owners) in self.pieces.iter(line):
            for n, piece in owners:
                if n in best and best[n][0] == 0:
                    continue
                match = self.items[n].verify(line, piece, last - length + 1)
                if match and (n not in best or match < best[n]):
                    best[n] = match
        return best


def benchmark_blocks(items: DataFrame, key: str, text: str, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """The distinct items with a text, in blocks of bounded size."""
    block, filled = [], 0
    for item, value in items.select(key, text).filter(F.col(text).isNotNull()).distinct().toLocalIterator():
        if line := plain(value):
            block.append((item, line))
            filled += len(line)
            if filled >= block_chars:
                yield block
                block, filled = [], 0
    if block:
        yield block


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    keep_text: bool = True,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks``, an array of (item, distance, matched) with the benchmark items found in a document.

    ``error_rate`` is the error budget as a share of an item's characters; case and white space don't
    count. The items are taken in blocks, each shipped to all executors and held against every
    document. NULL and empty documents have no leaks, items without text are never found, and
    items that are listed twice are found once. An existing column ``leaks`` is replaced.
    """
    item_type = items.schema[item_key].dataType
    leak = pa.struct([("item", to_arrow_type(item_type)), ("distance", pa.int32()), ("matched", pa.string())])
    docs = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(f"array<struct<item:{item_type.simpleString()},distance:int,matched:string>>"))
    docs = docs.withColumn("leaks", F.coalesce("leaks", F.array().cast(docs.schema["leaks"].dataType)))
    for block in benchmark_blocks(items, item_key, item_text, block_chars):
        docs = _search_block(docs, docs.sparkSession.sparkContext.broadcast(block), text, error_rate, leak)
    return docs if keep_text else docs.drop(text)


def _search_block(docs: DataFrame, block, text: str, error_rate: float, leak: pa.DataType) -> DataFrame:
    def start():
        items = block.value
        finder = Finder([t for _, t in items], error_rate)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            names = batch.schema.names
            found = []
            for value, known in zip(batch.column(names.index(text)), batch.column(names.index("leaks")), strict=True):
                line = value.as_py()
                new = finder.find(line)
                whole = plain(line) if new else ""
                found.append(
                    [
                        *(known.as_py() or []),
                        *(
                            {"item": items[n][0], "distance": d, "matched": whole[max(0, end - len(items[n][1])) : end]}
                            for n, (d, end) in sorted(new.items())
                        ),
                    ]
                )
            return replace_columns(batch, {"leaks": pa.array(found, pa.list_(leak))})

        return work

    columns = [f for f in docs.schema if f.name != "leaks"] + [docs.schema["leaks"]]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return map_batches(docs.select(*(F.col(f"`{f.name}`") for f in columns)), schema, start)


def find_leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance and the matching passage."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, root, "benchmark"), keep_text=False)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.distance", "leak.matched"
    )
