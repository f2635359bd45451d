"""Source mixes, fill-in-middle texts and vector clusters against plain Python versions."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from jevons.llm import centroids, infill, mixing
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n", "a", "naïve\u0085word x\vy", "日本語 🙂 text", "x" * 9000, "word " * 4000, "same text", "same text"]


def shared_targets(sizes, weights, most):
    """Share all words by weight again and again until no source is above ``most`` times its own."""
    rest, open_sources, target = float(sum(sizes.values())), set(sizes), dict.fromkeys(sizes, 0.0)
    while open_sources and rest > 0:
        share = rest / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if share * weights[s] > most * sizes[s]}
        if not above:
            return target | {s: share * weights[s] for s in open_sources}
        for s in above:
            target[s] = float(most * sizes[s])
            rest -= target[s]
        open_sources -= above
    return target


def test_mix_meets_its_targets_in_whole_documents(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.choice([1, 2, 3, 50, rng.randint(1, 400)])), rng.choice("aaaaabé"), 7) for i in range(3000)]
    rows += [(9000 + i, t, s, 7) for i, t in enumerate(ODD_TEXTS) for s in ("odd", None, "")] + [rows[0]] * 40 + [(None, "no id here", "a", 7)] * 3
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, size INT")
    mix = lambda df: sorted(map(tuple, mixing.mix_sources(df, mixing.repeated_weights(df)).collect()), key=str)
    got = mix(docs.repartition(5))
    assert got == mix(docs.repartition(2, "text"))
    assert Counter((d, s, n) for d, s, n, *_ in got) == Counter((d, s, len(WORDS.findall(t or ""))) for d, t, s, _ in rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, source, size, source_size, target, copies in got:
        assert 0 <= copies <= 3
        sizes[source] += size
        taken[source] += size * copies
        targets[source] = (source_size, target)
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = shared_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(ordered)}, 3)
    for source in sizes:
        assert targets[source] == (sizes[source], pytest.approx(want[source]))
        assert abs(taken[source] - want[source]) <= 1


def test_sizes_are_fitted_as_well_as_by_trying_all_choices():
    rng = random.Random(1)
    for _ in range(300):
        sizes = np.array(sorted(rng.sample(range(1, 60), rng.randint(1, 4))))
        counts = np.array([rng.randint(1, 3) for _ in sizes])
        budget = rng.randint(0, int(sizes @ counts))
        best = min(abs(sum(s * n for s, n in zip(sizes, c, strict=True)) - budget) for c in itertools.product(*(range(n + 1) for n in counts)))
        taken = mixing.fit_counts(sizes, counts, budget)
        assert abs(int(sizes @ taken) - budget) == best and (taken >= 0).all() and (taken <= counts).all()
    sizes, counts = np.arange(1, 2000), np.full(1999, 10**7)
    taken = mixing.fit_counts(sizes, counts, 12_345_678_901_234)
    assert int(sizes @ taken) == 12_345_678_901_234 and abs(taken / counts - taken.sum() / counts.sum()).max() < 0.01


def test_infilled_texts_are_cut_between_units_and_restored(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["keep <S> as it is", "<", "a<P"] + ["".join(rng.choices("abC <>PSM1é\U0001f642\n", k=rng.randint(1, 60))) for _ in range(1500)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "some text without an id", "x"), (0, None, "x")]
    cut = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id LONG, text STRING, form STRING"))
    got = cut.withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    forms = Counter()
    for r in (r for r in got if r["doc_id"] is not None):
        text = texts[r["doc_id"]] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (len(units), form, *lengths, output)
        assert r["restored"] == text
        forms[form] += 1
    assert min(forms.values()) > 100


def plain_clusters(rows, k, rounds, scale, seed):
    """Every vector against every centroid, in whole numbers."""
    points = {i: [int(np.floor(scale * float(x))) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    middle = [points[i] for i in order[:k]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(middle)) for i, p in points.items()}
        if turn == rounds:
            return near, middle
        for n in range(len(middle)):
            mine = [points[i] for i in points if near[i][1] == n]
            middle[n] = [sum(column) // len(mine) for column in zip(*mine, strict=True)] if mine else middle[n]


def test_clusters_equal_full_comparison(spark):
    rng = np.random.default_rng(6)
    around = rng.normal(size=(12, 5))
    rows = [(i, (around[i % 12] + rng.normal(size=5) * 0.4).round(1 if i % 2 else 9).tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1e300] * 5)]
    table = spark.createDataFrame([(i, v, -1) for i, v in rows + odd], "vec_id LONG, embedding ARRAY<DOUBLE>, cluster INT").repartition(4)
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(table, k=7, rounds=4, width=5, scale=8, seed=3).collect()}
    near, middle = plain_clusters(rows, 7, 4, 8, 3)
    assert got.keys() == near.keys()
    for i, (distance, cluster) in near.items():
        r = got[i]
        assert (r["cluster"], r["distance"]) == (cluster, distance)
        assert r["cluster_inertia"] == sum(d for d, c in near.values() if c == cluster) and r["inertia"] == sum(d for d, _ in near.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middle[cluster])).encode()).hexdigest()


def test_search_skips_far_centroids_and_breaks_ties_by_number():
    rng = np.random.default_rng(3)
    middle = rng.integers(-4, 5, size=(40, 2)) * 100
    points = np.concatenate([middle[rng.integers(0, 40, 3000)] + rng.integers(-9, 10, size=(3000, 2)), rng.integers(-8, 9, size=(3000, 2)) * 50])
    distances, skipped = ((points[:, None] - middle[None]) ** 2).sum(-1), []
    own, best = centroids.nearest(points, middle, skipped)
    assert (own == distances.argmin(1)).all() and (best == distances.min(1)).all()
    assert skipped[0] > 0.3 * distances.size


def test_few_or_no_rows(spark):
    vectors = "vec_id LONG, embedding ARRAY<FLOAT>"
    assert centroids.cluster_vectors(spark.createDataFrame([], vectors)).count() == 0
    two = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5] * 64), (2, [1.0] * 64), (2, [1.0] * 64)], vectors)).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in two) == [(1, 0), (2, 0), (2, 0)]
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, source STRING")
    assert mixing.mix_sources(docs, mixing.repeated_weights(docs)).count() == infill.fill_in_middle(docs).count() == 0
