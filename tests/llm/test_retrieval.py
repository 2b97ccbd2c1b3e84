"""Token ids, ranked search and whitening against public libraries, brute force and dense algebra.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from aislekit.llm import best_positions, byte_pairs, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def tokens(request):
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken"))


def test_ids_equal_those_of_merging(tokens):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoder, rng = byte_pairs.Encoder(tokens), random.Random(1)
    parts = ["a", "e", "s", "t", "h", "é", "ñ", " ", "  ", "\n", "中", "😀", "1", "-", "'s", "\u0558", "\u00a0", "\x1c", "ing", "the", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(50))) for _ in range(5000)]
    texts += ["", " " * 9999, "ab" * 9999, "中" * 9999, "".join(rng.choice("etaoins") for _ in range(50_000))]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == known.encode_ordinary(text), text[:60]
        assert encoder.decode(ids) == text.encode()


def test_token_job_keeps_every_row(spark, tmp_path):
    rows = [(1, None, 5), (2, "", 5), (3, "Hello  world", 5), (3, "Hello  world", 5), (None, "x" * 200_000, 5)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids int").write.parquet(f"{tmp_path}/documents.parquet")
    got = byte_pairs.document_tokens(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted((r.doc_id or 0, r.decoded_sha256) for r in got) == sorted((i or 0, digest(t)) for i, t, _ in rows)
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id} == {1: 0, 2: 0, 3: 3}
    with pytest.raises(ValueError):
        (tmp_path / "ranks").write_text("YQ== 0\n")
        byte_pairs.read_ranks(str(tmp_path / "ranks"))


def brute_ranking(docs, items, most=10):
    low = lambda text: "".join(c.lower() if c < "\x80" else c for c in text or "")
    counted = [(i, Counter(TERM.findall(low(t)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, df = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        asked, scores = Counter(TERM.findall(low(text))), []
        for i, c, n in counted:
            m = 25 + 75 * n * len(counted) // total
            score = sum(k * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in asked.items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("shape", [dict(), dict(block=200), dict(most=3)])
def test_ranking_equals_brute_force(spark, shape):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Été", "ΣΑΣ", "naïve", "x-y"]
    text = lambda n: rng.choice(" .\n").join(words[min(len(words) - 1, int(rng.expovariate(0.1)))] for _ in range(n))
    docs = [(i, text(rng.randrange(80))) for i in range(400)] + [(900 + i, "w1 w2 w3 W1") for i in range(50)]
    docs += [(1000, None), (1001, ""), (1002, "...---"), (None, "w1 w2"), (1003, "w5 " * 50_000), (7, "w1 w2 w3 w1")]
    items = [(i, text(rng.randrange(1, 12))) for i in range(30)] + [(40, "w1 w2 w3 w1"), (41, "unheard"), (42, None), (43, "")]
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([*items, items[0], (None, "w1")], "item_id bigint, text string")
    got = best_positions.search(*tables, **shape).collect()
    assert sorted(map(tuple, got)) == sorted(brute_ranking(docs, items, shape.get("most", 10)))
    assert best_positions.search(tables[0].limit(0), tables[1]).count() == best_positions.search(tables[0], tables[1].limit(0)).count() == 0


def test_few_places_are_read():
    rng = np.random.default_rng(3)
    lists = [best_positions.ImpactList.of(np.arange(50_000), (1e6 * rng.random(50_000) ** 8).astype(np.int64)) for _ in range(3)]
    reads = []
    places = best_positions.ImpactList.places
    for one in lists:
        one.places = lambda docs, one=one: reads.append(len(docs)) or places(one, docs)
    docs, scores = best_positions.best_documents(lists, [1, 2, 1], 50_000, 1, 5)
    total = sum(n * one.impacts[one.place] for one, n in zip(lists, (1, 2, 1)))
    assert sorted(docs.tolist()) == sorted(np.argsort(-total, kind="stable")[:5].tolist()) and sum(reads) < 50_000


def dense(vectors, most=8):
    steps = np.floor(1024 * vectors).astype(np.int64) + 100_000
    away = steps * len(steps) - steps.sum(axis=0)
    values, turned = np.linalg.eigh((away / len(steps)).T @ (away / len(steps)) / len(steps))
    return (away**2).sum(axis=1), (away / len(steps)) @ turned[:, ::-1][:, :most] / np.sqrt(values[::-1][:most]), values[::-1][:most] / values.sum()


def test_whitening_equals_dense_algebra(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((600, 20)) * np.linspace(3, 0.1, 20)).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 3, []]
    table = spark.createDataFrame(rows + [(1000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id bigint, embedding array<float>, deviation string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.embedding_components(spark, str(tmp_path)).toPandas()
    deviation, white, explained = dense(vectors)
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == white.shape and np.abs(found * np.sign((found * white).sum(axis=0)) - white).max() < 1e-9
    assert got.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == deviation.tolist()
    assert np.allclose(got.groupby("component").explained.first(), explained, rtol=1e-10) and got.identity_error.max() < 1e-9


def test_flat_and_empty_tables_have_no_components(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert len(whitening.fit(table([])).variances) == len(whitening.fit(table([(i, [1.0, 2.0]) for i in range(4)])).variances) == 0
    line = whitening.fit(table([(i, [float(i), 2.0, float(-i)]) for i in range(4)]))
    assert len(line.variances) == 1 and np.allclose(np.abs(line.components), [[2**-0.5, 0, 2**-0.5]])
    assert np.isclose(line.variances[0], line.total) and line.error < 1e-9


def test_equal_variances_are_all_found():
    x = np.diag([3.0, 3.0, 3.0, 1.0, 1.0, 0.0])
    values, turned = whitening.bidiagonalise(lambda known, v: ((x @ known).T @ (x @ v), float((x @ v) @ (x @ v)), x.T @ (x @ v)), 6, 5)
    assert np.allclose(values[:5], [9, 9, 9, 1, 1]) and np.allclose(turned @ turned.T, np.eye(len(turned)))
