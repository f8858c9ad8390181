"""Word counts of a corpus, summed inside each task before they are shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import SLICE_BYTES, slices

COUNTED_WORDS = 300_000


def count_words(df: DataFrame, text: str, words: Callable[[object], list], word_type: str = "string", group: str | None = None) -> DataFrame:
    """Count what ``words`` returns for each text: columns word and n, and ``group`` if one is named.

    A task holds at most about ``COUNTED_WORDS`` different words; beyond that it passes its counts on
    and starts again, so memory is bounded and every occurrence is counted. A very frequent word
    reaches the shuffle as a few rows a task.
    """
    arrow = pa.binary() if word_type == "binary" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[object, Counter] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for key, found in counts.items():
                columns = {"word": pa.array(found.keys(), arrow), "n": pa.array(found.values(), pa.int64())}
                if group:
                    columns["group"] = pa.array([key] * len(found), pa.string())
                yield pa.RecordBatch.from_pydict(columns)
            counts.clear()

        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                keys = part.column(1).to_pylist() if group else [None] * part.num_rows
                for value, key in zip(part.column(0), keys, strict=True):
                    counts.setdefault(key, Counter()).update(words(value.as_py()))
                if sum(map(len, counts.values())) > COUNTED_WORDS:
                    yield from passed_on()
        yield from passed_on()

    columns = [F.col(text), *([F.col(group).cast("string")] if group else [])]
    schema = f"word {word_type}, n long" + (", group string" if group else "")
    partial = df.select(*columns).mapInArrow(run, schema)
    return partial.groupBy(*(["group"] if group else []), "word").agg(F.sum("n").alias("n"))
