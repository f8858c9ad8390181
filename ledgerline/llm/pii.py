"""Personal data found by labelers that vote, weighed by how reliable they prove to be.

Strict patterns find e-mail and IP addresses, card and phone numbers; those spans always count.
Looser patterns propose further spans. Three labelers vote on every span: a regex labeler on its
form, a gazetteer labeler on listed prefixes and endings, and a context labeler on the words before
it. Expectation-maximisation over the votes of the whole corpus estimates how often each labeler is
right; its posteriors train a logistic classifier, which accepts or rejects the proposed spans.

Votes and features of a span are a small number (its cell), so both models learn from exact counts
of cells over all documents, a table whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import map_batches, replace_columns, save_stage
from ledgerline.sources import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms. Each repeats a bounded number of times or never gives characters back, so long texts take linear time.
PROPOSALS = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(
        r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])"
        r"|(?<![\w:])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?|::[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})(?![\w:])"
    ),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9.])"),
    "phone": re.compile(r"(?<![0-9+.])(?:\([0-9]{2,5}\)|00?[0-9]{2,5}) ?[0-9]{2,5}(?:[ /-][0-9]{2,6}){1,3}(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9+/_-]{20,}+)*+"),  # the parts of a web token are one secret
}

# Listed beginnings and endings: mail domains, card issuers, trunk and international prefixes, token prefixes.
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu")
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
PHONE_PREFIXES = ("0", "(0", "+1", "+3", "+4", "+5", "+6", "+7", "+8", "+9")
SECRET_PREFIXES = ("ghp_", "gho_", "github_pat_", "AKIA", "ASIA", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "eyJ")

# Words that announce each kind when they stand shortly before a span.
CUES = {
    "email": re.compile(r"e-?mail|correo|courriel|contact|kontakt|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|master|amex|payment", re.I),
    "phone": re.compile(r"phone|tel\b|tel[.:]|call|mobile|mobil|fax|whatsapp", re.I),
    "secret": re.compile(r"token|secret|passw|api.?key|private.?key|access.?key|credential|bearer", re.I),
}
CONTEXT = 24
VOTES = (-1, 0, 1)
FEATURES = 2
CELLS = len(KINDS) * len(VOTES) ** 3 * 2**FEATURES
MIN_PROBABILITY = 0.9


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, from one @ to the next, so that long words take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL_CHARACTERS))
        end = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", end)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Strictly recognised spans: number of the kind, start and end, in order."""
    found = [(0, a, b) for a, b in emails(text)]
    found += [
        (1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    ]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, m.start(), m.end()))
    return found


def votes(kind: str, text: str, start: int, end: int, strict: bool) -> tuple[int, int, int]:
    """Votes of the regex, gazetteer and context labelers: 1 for, -1 against, 0 for none."""
    value = text[start:end]
    digits = "".join(filter(str.isdigit, value))
    if kind == "email":
        form = 1 if strict or "dot" in value.lower() or "." in value else -1
        listed = 1 if value.rpartition(".")[2].rpartition(" ")[2].lower() in MAIL_ENDINGS else 0
    elif kind == "ip":
        form = 1 if "::" not in value or (digits and sum(map(bool, value.split(":"))) <= 7) else -1
        listed = -1 if value.startswith(("0.", "127.", "255.")) or value == "::1" else 0
    elif kind == "card":
        form = 1 if luhn(digits) else -1
        listed = 1 if value.startswith(CARD_ISSUERS) else -1
    elif kind == "phone":
        form = 1 if 8 <= len(digits) <= 15 else -1
        listed = 1 if value.startswith(PHONE_PREFIXES) else -1
    else:
        mixed = sum(any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper))
        form = 1 if len(digits) >= 4 and mixed >= 2 and len(set(value)) >= 10 else -1
        listed = 1 if value.startswith(SECRET_PREFIXES) else 0
    before = text[max(0, start - CONTEXT) : start]
    context = 1 if CUES[kind].search(before) else 0
    if kind == "secret" and not context:
        context = -1
    return form, listed, context


def cell(kind: int, text: str, start: int, end: int, strict: bool) -> int:
    """Kind, votes and features of a span as one number below ``CELLS``."""
    form, listed, context = votes(KINDS[kind], text, start, end, strict)
    apart = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
    assigned = text[max(0, start - 3) : start].rstrip("\"' ").endswith(("=", ":"))
    number = kind
    for vote in (form, listed, context):
        number = number * len(VOTES) + vote + 1
    return (number * 2 + apart) * 2 + assigned


def proposals(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser forms that touch no strict span and no earlier proposal."""
    taken = sorted((a, b) for _, a, b in base)
    found = []
    for kind, name in enumerate(KINDS):
        if name == "email" and "(" not in text and "[" not in text:
            continue
        for m in PROPOSALS[name].finditer(text):
            if name != "secret" or any(map(str.isdigit, m[0])):
                found.append((m.start(), m.end(), kind))
    out, free_from, n = [], 0, 0
    for start, end, kind in sorted(found):
        while n < len(taken) and taken[n][1] <= start:
            n += 1
        if start >= free_from and (n == len(taken) or taken[n][0] >= end):
            out.append((kind, start, end))
            free_from = end
    return out


SPANS = "array<struct<kind:int,start:int,end:int,cell:int>>"


def with_candidates(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``base`` and ``proposed``, the strict and the proposed spans with their cells."""
    span = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end", "cell")]))
    kept = sorted((f for f in df.schema if f.name not in ("base", "proposed")), key=lambda f: f.name == text)

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = {"base": [], "proposed": []}
            for value in batch.column(batch.schema.names.index(text)):
                line = value.as_py() or ""
                base = base_spans(line)
                for name, spans, strict in (("base", base, True), ("proposed", proposals(line, base), False)):
                    columns[name].append([{"kind": k, "start": a, "end": b, "cell": cell(k, line, a, b, strict)} for k, a, b in spans])
            return replace_columns(batch, {n: pa.array(v, span) for n, v in columns.items()}, drop=() if keep_text else (text,))

        return work

    returned = [f for f in kept if keep_text or f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in returned), f"base {SPANS}, proposed {SPANS}"])
    return map_batches(df.select(*(F.col(f"`{f.name}`") for f in kept)), schema, start)


def unpack(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes (one column a labeler) and features of each cell."""
    features = np.stack([cells // 2 % 2, cells % 2], 1)
    rest, columns = cells // 2**FEATURES, []
    for _ in range(3):
        columns.append(rest % len(VOTES) - 1)
        rest = rest // len(VOTES)
    return rest, np.stack(columns[::-1], 1), features


def estimate(cells: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that the spans of each cell are personal data, from the votes alone.

    For each kind, expectation-maximisation estimates how each labeler votes on true and on false
    spans. Ten imagined spans of each sort, on which labelers are mostly right, keep the two apart
    where a kind is rare.
    """
    kind, vote, _ = unpack(cells)
    truth = 1 / (1 + np.exp(-1.5 * vote.sum(1)))
    right, wrong = np.array([1.0, 3.0, 6.0]), np.array([6.0, 3.0, 1.0])
    for k in np.unique(kind):
        at = kind == k
        p, n, v = truth[at], counts[at], vote[at] + 1
        for _ in range(rounds):
            share = (1 + (p * n).sum()) / (2 + n.sum())
            odds = np.full(at.sum(), np.log(share / (1 - share)))
            for labeler in range(3):
                true = right + np.bincount(v[:, labeler], p * n, 3)
                false = wrong + np.bincount(v[:, labeler], (1 - p) * n, 3)
                odds += np.log(true / true.sum())[v[:, labeler]] - np.log(false / false.sum())[v[:, labeler]]
            p = 1 / (1 + np.exp(-odds))
        truth[at] = p
    return truth


def inputs(cells: np.ndarray) -> np.ndarray:
    """Inputs of the classifier: the kind, each vote for and against, and the span's features."""
    kind, vote, features = unpack(cells)
    return np.hstack([np.eye(len(KINDS))[kind], vote > 0, vote < 0, features]).astype(float)


def train_classifier(cells: np.ndarray, counts: np.ndarray, truth: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression on the estimated truth, each cell weighted by its spans (Newton's method)."""
    x = inputs(cells)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return weights


def accepted_cells(candidates: DataFrame, min_probability: float = MIN_PROBABILITY) -> list[int]:
    """Cells whose proposed spans the trained classifier takes for personal data."""
    spans = candidates.select(F.explode(F.concat("base", "proposed")).alias("span"))
    counted = spans.groupBy("span.cell").count().collect()  # at most CELLS rows
    if not counted:
        return []
    cells, counts = np.array([r[0] for r in counted]), np.array([float(r[1]) for r in counted])
    weights = train_classifier(cells, counts, estimate(cells, counts))
    probability = 1 / (1 + np.exp(-inputs(cells) @ weights))
    return sorted(int(c) for c in cells[probability >= min_probability])


def find(df: DataFrame, text: str = "text", min_probability: float = MIN_PROBABILITY, keep_text: bool = True) -> DataFrame:
    """Add ``base`` and ``spans``: the strict spans, and those with the accepted proposals.

    Both are arrays of (kind, start, end) in code points, ordered by kind and start; ``kind`` numbers
    ``KINDS``. NULL and empty texts have none. Each row gives one row, repeated rows included.
    """
    candidates = save_stage(with_candidates(df, text, keep_text), "span-candidates")
    accepted = accepted_cells(candidates, min_probability)
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    added = F.filter("proposed", lambda s: s["cell"].isin(accepted))
    return candidates.withColumn("spans", ordered(F.concat("base", added))).withColumn("base", ordered(F.col("base"))).drop("proposed")


def redact(df: DataFrame, text: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Replace each personal span of ``text`` by its kind in angle brackets; spans that touch become one.

    All other columns stay as they are, whatever they are called. NULL and empty texts stay, each row
    gives one row, and an empty table gives an empty table.
    """
    others = {n: f"c{i}" for i, n in enumerate(df.columns) if n != text}
    aside = F.struct(F.lit(0).alias("c"), *(F.col(f"`{n}`").alias(c) for n, c in others.items()))
    found = find(df.select(aside.alias("kept"), F.col(f"`{text}`").alias("text")), "text", min_probability)

    def start():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            names = batch.schema.names
            lines = []
            for value, spans in zip(batch.column(names.index("text")), batch.column(names.index("spans")), strict=True):
                line, parts, done = value.as_py(), [], 0
                for span in sorted(spans.as_py(), key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= done:
                        parts += [line[done : span["start"]], f"<{KINDS[span['kind']]}>"]
                    done = max(done, span["end"])
                lines.append(line if line is None else "".join([*parts, line[done:]]))
            return pa.RecordBatch.from_pydict({"kept": batch.column(names.index("kept")), "text": pa.array(lines, pa.string())})

        return work

    done = map_batches(found.select("kept", "text", "spans"), f"kept {found.schema['kept'].dataType.simpleString()}, text string", start)
    return done.select(*(F.col("text" if n == text else f"kept.{others[n]}").alias(n) for n in df.columns))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(kind: int) -> Column:
    """Number of strict spans of one kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: strict spans counted by kind and digested, and all spans."""
    found = find(read_table(spark, root, "documents").select("doc_id", "text"), keep_text=False)
    counts = [count_kind(kind).alias(f"n_{name}") for kind, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
