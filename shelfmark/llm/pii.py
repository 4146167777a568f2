"""Personal data found by patterns and by a linear-chain conditional random field.

The patterns are exact about the usual forms.  The random field knows only
the shapes of a word and of its neighbours, learned from a small labelled
table, and so also finds numbers and addresses written in other ways.  What it
adds must still pass its kind's own check, and never replaces a pattern's find.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.pii_examples import EXAMPLES
from shelfmark.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
#: Label 0 is everything else.
LABELS = ["other", *KINDS]


#: What may surround personal data within a word.
EDGES = ".,;:!?\"'<>[]{}"


class Span(NamedTuple):
    """Code points, end exclusive; ``kind`` is the place in ``KINDS``; ``base`` tells a pattern's find."""

    start: int
    kind: int
    end: int
    base: bool


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    """14 to 19 digits whose weighted sum ends in 0: every second one from the right counts twice."""
    digits = [int(d) for d in reversed(_digits(text))] if len(text) < 60 else []
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


#: Where an address can begin: at the start of a run of its characters, or right after another address.
#: Trying every place of a long run would take time with the square of its length.
EMAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|(?<=[A-Za-z0-9-])(?=[._%+]))"

#: By kind: a character without which there is no match, the pattern, and the check that a match must pass.
PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": ("@", re.compile(EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda _: True),
    "ip": (".", re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
DIGIT = re.compile("[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of every kind that pass their check."""
    has_digit = DIGIT.search(text)
    return [
        Span(m.start(), kind, m.end(), True)
        for kind, (sign, pattern, check) in enumerate(PATTERNS.values())
        if sign in text and (has_digit or KINDS[kind] == "email")
        for m in pattern.finditer(text)
        if check(m[0])
    ]


def shapes(word: str) -> tuple[str, str, str]:
    """A word's shape, from fine to coarse: with the lengths of its numbers, without them, and its signs alone."""
    if word.isalpha():
        return "a", "a", ""
    fine = re.sub(r"[^\W\d_]+", "a", word.strip(EDGES))
    coarse = re.sub("[0-9]+", "9", fine)
    return re.sub("[0-9]+", lambda m: f"9{{{min(len(m[0]), 20)}}}", fine), coarse, "".join(sorted(set(coarse) - {"a"}))


def labelled(example: str) -> tuple[list[str], list[int]]:
    """The words of a marked-up line and their labels."""
    words, labels = [], []
    for kind, marked, plain in re.findall(r"\[(\w+) ([^]]*\S)\]\S*|(\S+)", example):
        found = (marked or plain).split()
        words += found
        labels += [LABELS.index(kind or "other")] * len(found)
    return words, labels


class Tagger:
    """A linear-chain conditional random field over the shapes of each word and its two neighbours."""

    OFFSETS = (-1, 0, 1)

    def __init__(self, examples: list[str], steps: int = 150, rate: float = 0.2, decay: float = 0.01):
        rows = [labelled(e) for e in examples if e.strip()]
        names = sorted({(level, s) for words, _ in rows for w in words for level, s in enumerate(shapes(w))})
        #: Shape ids; 0 is any shape that was never seen, and has no weight.
        self.ids = {name: i for i, name in enumerate(names, 1)}
        #: Words with the same shape ids form a class; class 0 stands beyond either end of a line.
        self.classes: dict[tuple[int, ...], int] = {(): 0}
        self.words: dict[str, int] = {}
        self.weights = np.zeros((3, len(names) + 1, len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))
        self._train(rows, steps, rate, decay)

    def classify(self, words: list[str]) -> list[int]:
        """Each word's class."""
        known = self.words
        try:
            return [known[w] for w in words]
        except KeyError:
            if len(known) > 300_000:
                known.clear()
            for w in words:
                if w not in known:
                    key = tuple(self.ids.get(x, 0) for x in enumerate(shapes(w)))
                    known[w] = self.classes.setdefault(key, len(self.classes))
            return [known[w] for w in words]

    def emissions(self) -> np.ndarray:
        """Score of each label for a word at each offset, by that word's class."""
        table = np.zeros((3, len(self.classes), len(LABELS)))
        for key, number in self.classes.items():
            table[:, number] = self.weights[:, list(key)].sum(axis=1)
        return table

    def _train(self, rows: list[tuple[list[str], list[int]]], steps: int, rate: float, decay: float) -> None:
        """Maximize the labels' likelihood by gradient steps of bounded size (Adam)."""
        longest = max(len(words) for words, _ in rows)
        classes = np.zeros((len(rows), longest + 2), int)
        gold = np.zeros((len(rows), longest, len(LABELS)))
        for i, (words, labels) in enumerate(rows):
            classes[i, 1 : len(words) + 1] = self.classify(words)
            gold[i, np.arange(len(words)), labels] = 1
        real = gold.sum(axis=2, keepdims=True)
        members = np.zeros((len(self.classes), self.weights.shape[1]))
        for key, number in self.classes.items():
            np.add.at(members[number], list(key), 1)
        members[:, 0] = 0
        pairs = np.einsum("ntk,ntl->kl", gold[:, :-1], gold[:, 1:])
        state = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            table = members @ self.weights
            scores = sum(table[1 + o][classes[:, 1 + o : longest + 1 + o]] for o in self.OFFSETS)
            alpha, beta = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                ahead = _log_sum(alpha[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
                alpha[:, t] = np.where(real[:, t], ahead, alpha[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back = _log_sum((scores + beta)[:, t + 1, None, :] + self.moves, 2)
                beta[:, t] = np.where(real[:, t + 1], back, 0)
            total = _log_sum(alpha[:, -1], 1)[:, None, None]
            miss = gold - real * np.exp(np.minimum(alpha + beta - total, 0))
            joint = alpha[:, :-1, :, None] + self.moves + (scores + beta)[:, 1:, None, :] - total[..., None]
            expected = (real[:, 1:, :, None] * np.exp(np.minimum(joint, 0))).sum(axis=(0, 1))
            slopes = np.zeros_like(self.weights)
            for o in self.OFFSETS:
                by_class = np.zeros((len(self.classes), len(LABELS)))
                np.add.at(by_class, classes[:, 1 + o : longest + 1 + o], miss)
                slopes[1 + o] = members.T @ by_class
            for x, slope, (mean, square) in zip((self.weights, self.moves), (slopes, pairs - expected), state):
                slope = slope - decay * x
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def decode(self, lines: list[list[int]]) -> list[np.ndarray]:
        """Viterbi: the best labels of every line of word classes, all lines side by side."""
        sizes = np.array([len(line) for line in lines])
        order = np.argsort(-sizes, kind="stable")
        padded = np.concatenate([np.array([0, *line, 0]) for line in lines]) if lines else np.zeros(0, int)
        begins = (np.cumsum(sizes + 2) - sizes - 1)[order]
        table, moves = self.emissions(), self.moves
        score = lambda at: table[0][padded[at - 1]] + table[1][padded[at]] + table[2][padded[at + 1]]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        best, came = np.zeros((len(lines), len(LABELS))), []
        for t, n in enumerate(active):
            if t:
                ways = best[:n, :, None] + moves
                came.append(ways.argmax(axis=1).astype(np.uint8))
                best[:n] = ways.max(axis=1) + score(begins[:n] + t)
            else:
                best[:n] = score(begins[:n])
        labels = np.zeros(len(padded), np.uint8)
        last = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if t + 1 < len(active):
                going = active[t + 1]
                last[:going] = came[t][np.arange(going), last[:going]]
            labels[begins[:n] + t] = last[:n]
        return np.split(labels, np.cumsum(sizes + 2)[:-1])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


#: Words decoded at once.
BLOCK = 200_000


def tagged_spans(text: str, labels: Iterator[np.ndarray]) -> Iterator[Span]:
    """Runs of words with one label, as spans that pass their kind's check."""
    at = 0
    for line in text.split("\n"):
        own = next(labels)[1:-1]
        if own.any():
            words = list(re.finditer(r"\S+", line))
            edges = [0, *(np.flatnonzero(np.diff(own)) + 1), len(own)]
            for a, b in zip(edges, edges[1:]):
                if own[a]:
                    raw = line[words[a].start() : words[b - 1].end()]
                    found = raw.strip(EDGES)
                    start = at + words[a].start() + len(raw) - len(raw.lstrip(EDGES))
                    kind = int(own[a]) - 1
                    _, pattern, check = PATTERNS[KINDS[kind]]
                    if found and (KINDS[kind] == "phone" or pattern.fullmatch(found)) and check(found):
                        yield Span(start, kind, start + len(found), False)
        at += len(line) + 1


def find(texts: list[str], tagger: Tagger) -> Iterator[list[Span]]:
    """All spans of each text, by start and then by kind."""
    held: list[str] = []
    lines: list[list[int]] = []
    size = 0

    def finish() -> Iterator[list[Span]]:
        labels = iter(tagger.decode(lines))
        for text in held:
            spans = pattern_spans(text)
            more = [s for s in tagged_spans(text, labels) if all(s.end <= x.start or x.end <= s.start for x in spans)]
            yield sorted(spans + more)

    for text in texts:
        held.append(text)
        for line in text.split("\n"):
            lines.append(tagger.classify(line.split()))
            size += len(lines[-1])
        if size > BLOCK:
            yield from finish()
            held, lines, size = [], [], 0
    yield from finish()


def personal_data(text: str, examples: list[str] | None = None) -> Column:
    """The personal data in a text column: an array of (start, kind, end, base); missing texts have none.

    ``examples`` are marked-up lines to learn from; the built-in ones by default.
    """
    tagger = Tagger(examples or EXAMPLES.splitlines())

    @F.arrow_udf("array<struct<start:int,kind:int,end:int,base:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        parts = (texts.slice(at, 1000).to_pylist() for at in range(0, len(texts), 1000))
        return pa.array([[s._asdict() for s in spans] for part in parts for spans in find([t or "" for t in part], tagger)], kind)

    return found(text)


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind in angle brackets; all else stays."""
    tagger = Tagger(EXAMPLES.splitlines())

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 1000):
            part = texts.slice(at, 1000).to_pylist()
            for value, spans in zip(part, find([t or "" for t in part], tagger)):
                done, pieces = 0, []
                for s in spans:
                    if s.start >= done:
                        pieces += [value[done : s.start], f"<{KINDS[s.kind]}>"]
                    done = max(done, s.end)
                out.append("".join([*pieces, value[done:]]) if spans else value)
        return pa.array(out, pa.string())

    return docs.withColumn(text, masked(text))


def _written(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a hash of what the patterns find, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", personal_data("text").alias("all"))
    base = F.filter("all", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("all", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return docs.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("all")).alias("spans"),
    )
