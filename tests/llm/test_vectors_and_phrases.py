"""Vector and phrase operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import collocations as phrases
from shelfmark.llm.collocations import _encoded, _Numbers, _stripes, _words, collocations
from shelfmark.llm.hard_negatives import mine
from shelfmark.llm.vector_duplicates import similar_vectors

VECTORS = "vec_id long, embedding array<double>, n int"


def _clusters(rng):
    """Groups of near copies from one to sixty vectors, exact and scaled copies, and vectors that link with nothing."""
    rows = []
    for size in (1, 2, 3, 60, 1, 1, 9):
        centre = rng.normal(size=20)
        rows += [(centre + rng.normal(size=20) * 0.15).tolist() for _ in range(size)]
    rows += [rows[3], rows[3], [2 * x for x in rows[3]]]
    rows += [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] + [1.0] * 19, [float("inf")] + [1.0] * 19, [1.0]]
    return [(i, v, 0) for i, v in enumerate(rows)] + [(0, rows[0], 0)]


def test_links_equal_those_of_all_pairs(spark):
    rows = _clusters(np.random.default_rng(3))
    sound = [v if v and len(v) == 20 and None not in v and np.isfinite(v).all() and any(v) else None for _, v, _ in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if v else np.zeros(20) for v in sound])
    alike = unit @ unit.T >= 0.95
    np.fill_diagonal(alike, False)
    first = np.array([r[0] for r in rows])
    for _ in rows:
        first = np.array([min(f, first[a].min()) if a.any() else f for f, a in zip(first, alike)])
    want = sorted((r[0], int(a), int(f)) for r, a, f in zip(rows, alike.sum(axis=1), first))
    assert sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, VECTORS)).collect())) == want


def test_no_vectors_give_no_rows(spark):
    assert similar_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    assert similar_vectors(spark.createDataFrame([(1, None, 0)], VECTORS)).collect() == [(1, 0, 1)]


def test_negatives_equal_those_of_a_full_ranking(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 9, 6).tolist()) for i in range(300)]
    odd = [(900, None, [1] * 6), (901, 1, None), (902, 1, [None] * 6), (None, 1, [1] * 6)]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    got = sorted(map(tuple, mine(table, table.filter("id % 20 = 0"), n_positives=4, n_negatives=6).collect()))
    want = []
    for a, label, v in rows[::20]:
        ranked = sorted(((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a))
        for p, positive, _ in [r for r in ranked if r[2] == label][:4]:
            inside = [(n, i) for n, i, other in ranked if other != label and -30 * p <= -100 * n <= -90 * p][:6]
            want += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)]
    assert got == sorted(want) and want
    assert mine(table.filter("false"), table).collect() == []


def _best_phrases(rows, least, top):
    counts, totals, best = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        frequent = [p for p in of if len(p) > 1 and of[p] >= least]
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and of[p] >= of[p[i:j]]}
        found = []
        for p in set(frequent) - inside:
            score, k = min((1000 * of[p] * totals[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        best += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(best)


@pytest.mark.parametrize("least, top", [(3, 50), (2, 5)])
def test_phrases_equal_those_of_a_full_count(spark, least, top):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["New", "york", "city", "Ünder", "a", "b", "c.", "d\t", "e,f", "x\ny"], 40)) for _ in range(60)]
    rows = [("en" if i % 3 else None, t) for i, t in enumerate(texts)] + [("en", None), ("xx", ""), ("fr", "a a a a a a a a")]
    got = collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=least, top=top).collect()
    assert sorted(map(tuple, got)) == _best_phrases(rows, least, top)


def test_encoded_texts_keep_frequent_words_and_breaks():
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": ["a rare rarer b, A", "", "x y", "b"]})
    number = _Numbers("en")
    frequent = SimpleNamespace(value=np.sort(np.array([number[b"a"], number[b"b"]], np.uint64)))
    (batch,) = _encoded(frequent)(iter([texts]))
    a, b = np.array([number[b"a"], number[b"b"]], np.uint64).view(np.int64).tolist()
    # one 0 parts what stands on either side of rare words and breaks, and ends each text
    assert batch.column(0).to_pylist() == [[a, 0, b, 0, a, 0], [0], [0], [b, 0]]


def _numbered(batch):
    number = _Numbers("en")
    return [[int(np.uint64(number[w.encode()]).view(np.int64)) for w in t.split()] + [0] for t in batch["text"].to_pylist()]


def test_tasks_hold_few_words_at_once_and_count_them_all(monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 50)
    monkeypatch.setattr(phrases, "MAX_KNOWN", 5)
    texts = [" ".join("abcdefgh"[i % 8 :]) for i in range(100)] + ["a b " * 60]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    counts = list(_words(iter([batch])))
    assert len(counts) > 10 and all(b.num_rows <= 5 + 8 for b in counts)
    found = Counter()
    for b in counts:
        found.update(dict(zip(b["word"].to_pylist(), b["a"].to_pylist())))
    assert found == Counter(w for t in texts for w in t.split())
    encoded = list(_encoded(None)(iter([batch])))
    assert len(encoded) > 5 and all(len(b["words"].values) <= 50 + 9 for b in encoded[:-1])
    assert sum((b["words"].to_pylist() for b in encoded), []) == _numbered(batch)
    whole = pa.RecordBatch.from_arrays([pa.concat_arrays([b["words"] for b in encoded])], ["words"])
    stripes = list(_stripes(2, None)(iter([whole])))
    assert len(stripes) > 5
    assert sum(a for b in stripes for row in b["a"].to_pylist() for a in row) == sum(len(t.split()) - 1 for t in texts)


def test_sorting_sequences_takes_little_memory_a_word():
    n = 200_000
    words = pa.array(np.random.default_rng(0).integers(1, 1000, n))
    batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), words)], ["words"])
    tracemalloc.start()
    try:
        list(_stripes(3, None)(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 70 * n
    finally:
        tracemalloc.stop()


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []
