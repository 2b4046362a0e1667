"""The language model, spelling variants and vector clusters against plain Python, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import centroid_clusters, ngram_model, spelling_variants


def _docs(spark, texts):
    """Rows with extra columns, two of which share names with results."""
    return spark.createDataFrame([(i, t, "extra", 0) for i, t in enumerate(texts)], "doc_id long, text string, score string, n int")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "ypsilon"]
    follow = {w: rng.choices(words, k=3) for w in words}
    texts = []
    for _ in range(200):
        w, own = rng.choice(words), []
        for _ in range(rng.choice((1, 5, 40))):
            w = rng.choice(follow[w]) if rng.random() < 0.9 else f"rare{rng.randrange(80)}"
            follow.setdefault(w, words)
            own.append(w.upper() if rng.random() < 0.1 else w)
        texts.append("  ".join(own))
    return [*texts, None, "", " \n\t", texts[0], "é über " * 3, "x" * 5000, "alpha beta " * 3000]


def _tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</end>"]


class PlainModel:
    """Interpolated modified Kneser-Ney over word pairs, by the book."""

    def __init__(self, texts):
        self.words, self.pairs, self.followed = Counter(), Counter(), defaultdict(list)
        for text in texts:
            tokens = _tokens(text)
            self.words.update(tokens)
            self.pairs.update(zip(["</end>", *tokens[:-1]], tokens, strict=True))
        self.follows = Counter(w for _, w in self.pairs)
        for (v, _), c in self.pairs.items():
            self.followed[v].append(c)
        self.of_pair, self.of_word = (self.discount(c.values()) for c in (self.pairs, self.follows))

    @staticmethod
    def discount(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]

    def new(self, w):
        n = self.follows[w]
        spare = sum(self.of_word[min(c, 3)] for c in self.follows.values())
        return (n - self.of_word[min(n, 3)] + spare / (len(self.words) + 1)) / len(self.pairs)

    def chance(self, v, w):
        if v not in self.followed:
            return self.new(w)
        c = self.pairs[v, w]
        spare = sum(self.of_pair[min(c, 3)] for c in self.followed[v])
        return (c - self.of_pair[min(c, 3)] + spare * self.new(w)) / self.words[v]


def test_text_scores_equal_a_plain_model(spark, corpus):
    train = [t for i, t in enumerate(corpus) if i % 5]
    plain = PlainModel(train)
    assert math.isclose(sum(plain.chance("alpha", w) for w in [*plain.words, "unknown"]), 1)
    model = ngram_model.train(_docs(spark, train))
    assert (model.tokens, model.vocabulary, model.pairs) == (sum(plain.words.values()), len(plain.words), len(plain.pairs))
    got = {r["doc_id"]: r for r in ngram_model.score_texts(_docs(spark, corpus), model, "doc_id").collect()}
    for i, text in enumerate(corpus):
        tokens = _tokens(text)
        score = sum(math.log10(plain.chance(v, w)) for v, w in zip(["</end>", *tokens[:-1]], tokens, strict=True))
        base = sum(math.log10((plain.words[w] + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1))) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in plain.words for w in tokens))
        assert math.isclose(got[i]["score"], score, rel_tol=1e-9) and math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
    held = [got[i] for i in range(0, len(corpus), 5)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_model_of_nothing(spark):
    model = ngram_model.train(_docs(spark, []))
    assert [tuple(r) for r in ngram_model.score_texts(_docs(spark, ["a b"]), model, "doc_id").collect()] == [(0, 3, 0, 0.0, 0.0)]
    assert ngram_model.score_texts(_docs(spark, []), model, "doc_id").count() == 0


def test_hash_of_a_pair_can_be_undone():
    pairs = np.random.default_rng(1).integers(0, 2**63, size=1000, dtype=np.uint64)
    assert (ngram_model.unmix(ngram_model.mix(pairs)) == pairs).all()


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def misspelt():
    """Invented words and slips of them: many in one block, doubled letters, ties, and a few very long ones."""
    rng = random.Random(9)
    letters = "abcdeé÷ÿ"
    words = ["".join(rng.choices(letters, k=rng.choice((6, 7, 8, 11)))) for _ in range(60)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "z" * 300, "z" * 301, *(f"commo{a}{b}" for a in "abcdefghij" for b in "abcdefghij")]
    for w in words[:60]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1:]]
    return {w: rng.choice((5, 6, 30, 151, 800)) for w in words if len(w) >= 6}


def test_near_words_and_forms(spark, misspelt):
    words = spark.createDataFrame(list(misspelt.items()), "word string, n long")
    near = {w: [x for x in misspelt if _near(w, x)] for w in misspelt}
    forms = {}
    for w, n in misspelt.items():
        best = min(near[w], key=lambda x: (-misspelt[x], x), default=None)
        forms[w] = best if best and misspelt[best] >= 5 * n else None
    expected = {}
    for w in misspelt:
        root = w
        while forms[root]:
            root = forms[root]
        expected[w] = (forms[w], root, misspelt[w], len(near[w]), misspelt.get(forms[w]))
    got = spelling_variants.spelling_variants(words).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(forms[forms[w]] for w in misspelt if forms[w])


def test_blocks_larger_than_a_lane_are_followed_in_parts(misspelt, monkeypatch):
    monkeypatch.setattr(spelling_variants, "ASKED", 7)
    for size in (6, 7):
        own = [w.encode("latin-1") for w in misspelt if len(w) in (size, size + 1)]
        codes = np.array(own).view(np.uint8).reshape(len(own), -1)
        one, other = spelling_variants.near_pairs(codes, np.array([len(w) for w in own]), np.zeros(len(own)))
        expected = {(a, b) for a in own for b in own if _near(a, b) and size in (len(a), len(b))}
        found = {(own[i], own[j]) for i, j in zip(one, other, strict=True)}
        assert expected <= found and all(_near(a, b) for a, b in found)


def test_words_are_counted_with_their_slips(spark):
    texts = ["Straßen ÜBERMUT übermut, planets—planets " * 9, None, "", "short " * 9, *["planets Galaxies\x00galaxies"] * 600, "y" * 9000 + " planets"]
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{i}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    expected = {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert dict(map(tuple, spelling_variants.count_words(_docs(spark, texts), slips=199).collect())) == expected
    assert spelling_variants.spelling_variants(spelling_variants.count_words(_docs(spark, []))).count() == 0


def _plain_clusters(points, clusters, rounds):
    """points: (vec_id, integer components)."""
    order = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [p[1] for p in order[:clusters]]
    place = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, x in points:
            own[place(x)[1]].append(x)
        for i, members in own.items():
            centres[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return [(i, place(x)[1], place(x)[0]) for i, x in points], centres


def test_clusters_equal_plain_python(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 5)).tolist()) for i in range(400)]
    rows += [(7, [0.5, -0.5, 0.25, 0.0])] * 3 + [(1000 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(30)]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 1.0, 1.0]), (2003, [1.0, float("nan"), 1.0, 1.0]), (2004, [float("inf")] * 4),
           (2005, [1e30, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = centroid_clusters.cluster_vectors(vectors, clusters=9, rounds=3, dimensions=4).collect()
    expected, centres = _plain_clusters([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 9, 3)
    assert sorted(tuple(r)[:3] for r in got) == sorted(expected)
    inertia = Counter()
    for _, c, d in expected:
        inertia[c] += d
    for r in got:
        digest = hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
        assert tuple(r)[3:] == (inertia[r["cluster"]], sum(inertia.values()), digest)
    assert centroid_clusters.cluster_vectors(vectors.where("vec_id >= 2000"), dimensions=4).count() == 0
    assert centroid_clusters.cluster_vectors(vectors.where("vec_id in (1, 2)"), dimensions=4).count() == 2
