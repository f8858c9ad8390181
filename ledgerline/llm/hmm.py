"""A hidden Markov language model trained by Baum-Welch over the whole corpus.

Training rounds work on word classes, so that what they exchange has a fixed size. The most frequent
words are classes of their own; the others are classed by how they end. A last pass then counts how
often each state emits each single word. These emissions grow with the corpus; only those of the most
frequent words are sent to every task. The others are summed where a word's occurrences meet, and go
back to the texts that hold the word.

Each training round is one pass: tasks run the forward and backward recursions over their
documents, and the expected counts are summed across tasks. The score of a text is exact: the
scaled forward recursion runs over all its tokens. It is computed in windows whose transition
products are then chained, which gives the same sum over all state paths.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import SLICE_BYTES, held_out, map_batches, save_stage, slices
from ledgerline.llm.word_counts import count_words
from ledgerline.sources import read_table

END = b"\n"  # closes every text; no word can hold it
OWN_CLASSES = 2_000
ENDING_CLASSES = 1_000
CLASSES = OWN_CLASSES + ENDING_CLASSES + 1
SHIPPED_WORDS = 200_000
STATES = 6
ROUNDS = 8
WINDOW = 256


def tokens(text: bytes | None) -> list[bytes]:
    """Words parted by ASCII white space, A-Z in lower case, and one end token."""
    return [*(text or b"").lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


def ending_class_column(word: Column) -> Column:
    """``ending_class`` as a column expression."""
    return (F.lit(OWN_CLASSES) + F.crc32(F.substring(word, -3, 3)) % ENDING_CLASSES).cast("int")


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: start of each in the joined tokens, its length, and its text's number."""
    first = np.cumsum(lengths) - lengths
    count = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), count)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = first[owner] + part * WINDOW
    return starts, np.minimum(WINDOW, lengths[owner] - part * WINDOW), owner


def by_step(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay windows out step by step, the longest first, so that each step's tokens are neighbours.

    Returns the starts in that order, how many windows reach each step, and the tokens' places.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    within = np.arange(running.sum()) - np.repeat(np.cumsum(running) - running, running)
    return starts, running, starts[within] + np.repeat(np.arange(len(running)), running)


class Model:
    """Start, transition and emission probabilities; emission has a row for each class or word."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, class_shares: np.ndarray, states: int, seed: int = 7) -> Model:
        """States that differ at random from the corpus' class shares, and like to stay as they are."""
        noise = np.exp(np.random.default_rng(seed).normal(size=(len(class_shares), states)))
        emit = class_shares[:, None] * noise
        move = np.full((states, states), 0.1 / max(states - 1, 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def usual(self) -> np.ndarray:
        """Share of each state far from the start of a text."""
        return np.linalg.matrix_power(self.move, 1024).mean(0)

    def expected_counts(self, classes: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None, n_words: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the texts; emissions by class, or by word if ``words`` are given.

        Each window is taken as a sequence. Only a text's first window begins with the start
        probabilities and counts for them; the others begin in the states' usual shares.
        """
        starts, sizes, _ = windows(lengths)
        starts, running, places = by_step(starts, sizes)
        opening = np.isin(starts, np.cumsum(lengths) - lengths)
        ends = np.cumsum(running)
        k = len(self.start)
        classes = classes[places]
        seen = self.emit[classes]
        state, scale = np.empty_like(seen), np.empty((len(seen), 1))
        for end, n in zip(ends, running, strict=True):
            now = slice(end - n, end)
            before = state[last.start : last.start + n] @ self.move if end > n else np.where(opening[:, None], self.start, self.usual())
            np.multiply(before, seen[now], out=state[now])
            np.sum(state[now], axis=1, keepdims=True, out=scale[now])
            state[now] /= scale[now]
            last = now
        seen /= scale
        moves, ahead = np.zeros((k, k)), np.ones((len(starts), k))
        for t in range(len(running) - 1, -1, -1):
            n, now = running[t], slice(ends[t] - running[t], ends[t])
            if t:
                weighted = seen[now] * ahead[:n]
                first = ends[t - 1] - running[t - 1]
                moves += state[first : first + n].T @ weighted
            state[now] *= ahead[:n]
            if t:
                np.matmul(weighted, self.move.T, out=ahead[:n])
        emitted, size = (classes, len(self.emit)) if words is None else (words[places], n_words)
        emissions = np.stack([np.bincount(emitted, state[:, s], size) for s in range(k)], 1)
        return state[: len(starts)][opening].sum(0), moves * self.move, emissions

    def log10_likelihood(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 of the summed probability of all state paths, for each text."""
        starts, sizes, owner = windows(lengths)
        order = np.argsort(-sizes, kind="stable")
        _, running, places = by_step(starts, sizes)
        seen = self.emit[classes[places]][:, None, :]
        k, end = len(self.start), 0
        product = np.repeat(np.eye(k)[None], len(starts), 0)  # by the state before the window
        scaled = np.zeros(len(starts))
        for t, n in enumerate(running):
            some = (product[:n].reshape(-1, k) @ self.move).reshape(n, k, k) if t else product[:n]
            some = some * seen[end : end + n]
            total = some.sum((1, 2))
            np.divide(some, total[:, None, None], out=product[:n])
            scaled[:n] += np.log10(total)
            end += n
        logs = np.empty_like(scaled)
        logs[order] = scaled
        product[order] = product.copy()

        part = np.arange(len(owner)) - np.searchsorted(owner, owner)
        state, out = np.repeat(self.start[None], len(lengths), 0), np.zeros(len(lengths))
        for p in range(part.max(initial=-1) + 1):
            at = np.flatnonzero(part == p)
            text = owner[at]
            before = state[text] if p == 0 else state[text] @ self.move
            after = np.einsum("nk,nkj->nj", before, product[at])
            total = after.sum(1)
            state[text] = after / total[:, None]
            out[text] += np.log10(total) + logs[at]
        return out


def train(encoded: DataFrame, known: np.ndarray, class_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the texts of all rows; every round is one pass over the table.

    ``known`` holds the classes of the frequent words.
    """
    shares = (class_counts + 0.5) / (class_counts + 0.5).sum()
    model = Model.first(shares, states)
    size = len(shares)
    for _ in range(rounds):
        found = np.zeros(states * (1 + states + size))
        for cell, value in _expected_counts(encoded, known, model).collect():  # as many rows as the model has parameters
            found[cell] = value
        start, move, emit = found[:states], found[states : states * (states + 1)], found[states * (states + 1) :]
        start, move = start + 1.0, move.reshape(states, states) + 1.0
        emit = emit.reshape(size, states) + shares[:, None] * 10
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def _expected_counts(encoded: DataFrame, known: np.ndarray, model: Model) -> DataFrame:
    """Sum of the expected counts of all tasks: columns cell and value."""
    shared = encoded.sparkSession.sparkContext.broadcast((known, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, model), total = shared.value, None
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                words, lengths, rare_classes, _ = joined_words(part, len(known))
                found = np.concatenate([x.ravel() for x in model.expected_counts(classes_of(words, known, rare_classes), lengths)])
                total = found if total is None else total + found
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cells), "value": pa.array(total[cells])})

    return few_tasks(encoded.select("words", "rare_classes")).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))


def few_tasks(encoded: DataFrame) -> DataFrame:
    """The same rows in at most eight tasks a core, for passes whose tasks each return a whole model."""
    return encoded.coalesce(8 * encoded.sparkSession.sparkContext.defaultParallelism)


class Numbers(dict):
    """Numbers of words. New words are numbered on and listed in ``new`` until they are forgotten."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def forget(self) -> list[bytes]:
        """Drop the new words and return them."""
        new, self.new = self.new, []
        for word in new:
            del self[word]
        return new


def encode(df: DataFrame, frequent: list[tuple[bytes, int]], text: str) -> DataFrame:
    """Replace ``text`` by n_tokens, words, and what the shipped word counts say of it.

    ``frequent`` holds the most frequent words with their counts, in order. ``count_logs`` sums
    log10(count + 1) of the tokens among them and ``n_frequent`` counts those tokens; ``rare``
    lists the other words with their number in the text, and ``rare_classes`` their classes.
    ``words`` numbers the tokens, in ``planes``: first the frequent words, then the text's rare ones.
    """
    shared = df.sparkSession.sparkContext.broadcast(frequent)
    kept = [f for f in df.schema if f.name != text]

    def start():
        numbers = Numbers([word for word, _ in shared.value])
        logs = np.log10(np.array([n for _, n in shared.value], float) + 1)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            names = batch.schema.names
            out = {n: [] for n in ("n_tokens", "n_frequent", "count_logs", "words", "rare_classes")}
            rare_words, times, ends = [], [np.empty(0, np.int64)], [0]
            for value in batch.column(names.index(text)):
                words = tokens(value.as_py())
                placed = np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                rare = numbers.forget()
                is_rare = placed >= len(logs)
                out["words"].append(planes(placed))
                out["rare_classes"].append(planes(np.array([CLASSES - 1 if w == END else ending_class(w) for w in rare], np.uint16)))
                out["n_tokens"].append(len(words))
                out["n_frequent"].append(len(words) - int(is_rare.sum()))
                out["count_logs"].append(float(logs[placed[~is_rare]].sum()))
                rare_words += rare
                times.append(np.bincount(placed[is_rare] - len(logs), minlength=len(rare)))
                ends.append(len(rare_words))
            types = {"n_tokens": pa.int64(), "n_frequent": pa.int64(), "count_logs": pa.float64(), "words": pa.binary(), "rare_classes": pa.binary()}
            columns = {f.name: batch.column(names.index(f.name)) for f in kept}
            columns |= {n: pa.array(v, types[n]) for n, v in out.items()}
            pairs = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(np.concatenate(times), pa.int32())], ["word", "times"])
            return pa.RecordBatch.from_pydict(columns | {"rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})

        return work

    own = "n_tokens long, n_frequent long, count_logs double, words binary, rare_classes binary, rare array<struct<word:binary,times:int>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), own])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).cast("binary").alias(text)), schema, start)


def planes(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second bytes and so on, which compresses better than whole numbers."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: pa.Buffer, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def joined(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of successive rows joined into one array, and how many each row has."""
    found = [from_planes(value.as_buffer(), kind) for value in column]
    return np.concatenate([np.empty(0, kind), *found]).astype(np.int64), np.array(list(map(len, found)), np.int64)


def joined_words(batch: pa.RecordBatch, n_frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and lengths of successive texts, and the classes of their rare words and where each text's begin.

    The rare words of all texts are numbered on, after the frequent ones.
    """
    words, lengths = joined(batch.column("words"), np.uint32)
    rare_classes, n_rare = joined(batch.column("rare_classes"), np.uint16)
    first = np.cumsum(n_rare) - n_rare
    words += np.where(words >= n_frequent, np.repeat(first, lengths), 0)
    return words, lengths, rare_classes, first


def classes_of(words: np.ndarray, known: np.ndarray, rare_classes: np.ndarray) -> np.ndarray:
    """Classes of numbered words: ``known`` for the frequent ones, then those of the rare ones."""
    return np.concatenate([known, rare_classes])[words]


def state_columns(states: int) -> list[str]:
    """Names of the columns that hold a word's expected emissions by state."""
    return [f"by_{s}" for s in range(states)]


def frequent_emissions(encoded: DataFrame, known: np.ndarray, model: Model) -> np.ndarray:
    """Expected emissions of each frequent word by each state; the last row sums those of all rare words."""
    shared = encoded.sparkSession.sparkContext.broadcast((known, model))
    columns = state_columns(len(model.start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        total = np.zeros((len(known) + 1, len(columns)))
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                words, lengths, rare_classes, _ = joined_words(part, len(known))
                total += model.expected_counts(classes_of(words, known, rare_classes), lengths, np.minimum(words, len(known)), len(total))[2]
        seen = np.flatnonzero(total.sum(1))
        yield pa.RecordBatch.from_pydict({"number": pa.array(seen, pa.int32())} | {c: pa.array(total[seen, s], pa.float32()) for s, c in enumerate(columns)})

    schema = ", ".join(["number int", *(f"{c} float" for c in columns)])
    found = few_tasks(encoded.select("words", "rare_classes")).mapInArrow(run, schema)
    sums = found.groupBy("number").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()  # a row for each shipped word
    out = np.zeros((len(known) + 1, len(columns)))
    out[sums["number"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], 1)
    return out


def rare_emissions(encoded: DataFrame, known: np.ndarray, model: Model) -> DataFrame:
    """What the training texts say of the rare words of each text, one row a text that has such words.

    Columns: row, n_rare (tokens among them that occur in training), rare_logs (sum of log10(count + 1) of those
    tokens) and learned (place of the word in the text's list, expected emissions by state). A
    rare word is less frequent than all shipped ones, so no word brings a large share of the rows together.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((known, model))
    states = len(model.start)

    def entries(part: pa.RecordBatch, known: np.ndarray, model: Model | None) -> pa.RecordBatch:
        """One row for each text and rare word.

        ``by`` holds the expected emissions of all states but the last, which follow from ``times``.
        It is NULL without a model to learn from the texts.
        """
        rare = part.column("rare")
        owner, found = pc.list_parent_indices(rare).to_numpy(), rare.flatten()
        by = pa.nulls(len(found), pa.list_(pa.float32()))
        words, lengths, rare_classes, first = joined_words(part, len(known))
        if model and len(found):
            at = np.maximum(words - len(known) + 1, 0)  # all frequent words count as number 0
            emitted = model.expected_counts(classes_of(words, known, rare_classes), lengths, at, len(found) + 1)[2][1:, :-1]
            by = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * (states - 1), pa.int32()), pa.array(emitted.ravel(), pa.float32()))
        place = pa.array(np.arange(len(found)) - first[owner], pa.int32())
        return pa.RecordBatch.from_pydict(
            {"row": part.column("row").take(pa.array(owner)), "place": place, "word": found.field("word"), "times": found.field("times"), "by": by}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                held = pc.fill_null(part.column("held"), True)
                yield entries(part.filter(pc.invert(held)), known, model)
                yield entries(part.filter(held), known, None)

    found = encoded.select("row", "held", "words", "rare_classes", "rare").mapInArrow(run, "row long, place int, word binary, times int, by array<float>")
    same_word = Window.partitionBy("word")
    # Dealt out by word before the sums are named, so that the short lists travel and not the sums' wide columns.
    learning = F.when(F.col("by").isNotNull(), F.col("times"))
    sums = [F.sum(F.col("by")[s]).over(same_word).alias(f"by_{s}") for s in range(states - 1)]
    summed = found.repartition("word").select("row", "place", "times", F.sum(learning).over(same_word).alias("n"), *sums)
    others = [F.col(f"by_{s}") for s in range(states - 1)]
    by = F.array(*(c.cast("float") for c in [*others, F.greatest(F.col("n") - sum(others), F.lit(0.0))]))
    return (
        summed.filter(F.col("n").isNotNull())
        .select("row", "times", "n", F.struct("place", by.alias("by")).alias("learned"))
        .groupBy("row")
        .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"), F.collect_list("learned").alias("learned"))
    )


def likelihoods(encoded: DataFrame, model: Model, shipped: np.ndarray, imagined: np.ndarray, totals: np.ndarray) -> DataFrame:
    """Replace words, rare_classes and learned by ``score``, the model's log10 probability of the text.

    A state emits a word by its expected count, from ``shipped`` or from the column ``learned``, and
    by one imagined occurrence of the word that the states share as ``imagined`` says for its class.
    ``totals`` sums both for each state.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((model, shipped, imagined / totals, totals))
    kept = [f for f in encoded.schema if f.name not in ("words", "rare_classes", "learned")]

    def start():
        model, shipped, imagined, totals = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, lengths, rare_classes, first = joined_words(batch, len(shipped))
            emit = np.concatenate([shipped, imagined[rare_classes]])
            learned = batch.column("learned")
            owner, found = pc.list_parent_indices(learned).to_numpy(), learned.flatten()
            at = len(shipped) + first[owner] + found.field("place").to_numpy()
            emit[at] += found.field("by").flatten().to_numpy().reshape(-1, len(totals)) / totals
            scores = Model(model.start, model.move, emit).log10_likelihood(words, lengths)
            columns = {f.name: batch.column(f.name) for f in kept}
            return pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores, pa.float64())})

        return work

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])
    return map_batches(encoded, schema, start)


def score_texts(df: DataFrame, held: str = "held_out", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows whose column ``held`` is false and score all rows.

    Returns key, held, n_tokens, n_known (tokens seen in training), train_tokens, ``base_score`` (log10
    probability by single word frequencies with one added to each count) and ``score`` (log10
    probability by the hidden Markov model, with one added to each word's count as well). NULL texts are
    empty and consist of the end token. Without any training row all words are unseen. Each row
    gives one row, so repeated rows and keys stay.
    """
    docs = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(held).alias("held"), F.col(text).cast("binary").alias("text"))
    counts = save_stage(count_words(docs.filter(~F.col("held")), "text", tokens, "binary"), "word-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = counts.select("word", "n").orderBy(F.desc("n"), "word").limit(SHIPPED_WORDS).toArrow()
    frequent = list(zip(most["word"].to_pylist(), most["n"].to_pylist(), strict=True))

    known = np.array([CLASSES - 1 if w == END else i if i < OWN_CLASSES else ending_class(w) for i, (w, _) in enumerate(frequent)], np.uint16)
    own = counts.sparkSession.createDataFrame(
        [(bytearray(w), int(c)) for (w, _), c in zip(frequent[:OWN_CLASSES], known, strict=False) if w != END] + [(bytearray(END), CLASSES - 1)], "word binary, own int"
    )
    sizes = np.zeros((2, CLASSES))
    by_class = counts.join(F.broadcast(own), "word", "left").groupBy(F.coalesce("own", ending_class_column(F.col("word"))).alias("class"))
    for number, n, distinct in by_class.agg(F.sum("n"), F.count("*")).collect():
        sizes[:, number] = n, distinct

    encoded = save_stage(encode(docs, frequent, "text"), "encoded-texts")
    trained = encoded.filter(~F.col("held"))
    model = train(trained, known, sizes[0])

    imagined = model.emit * model.usual()
    imagined /= imagined.sum(1, keepdims=True)
    places = sizes[1].copy()
    places[OWN_CLASSES:-1] += 1  # room for unseen words
    emitted = frequent_emissions(trained, known, model)
    totals = emitted.sum(0) + places @ imagined
    shipped = (emitted[:-1] + imagined[known]) / totals

    none = F.array().cast("array<struct<place:int,by:array<float>>>")
    texts = encoded.drop("rare").join(rare_emissions(encoded, known, model), "row", "left").withColumn("learned", F.coalesce("learned", none))
    logs = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return likelihoods(texts, model, shipped, imagined, totals).select(
        F.col("key").alias(key),
        F.col("held").alias(held),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id"), 7).alias("held_out")))
