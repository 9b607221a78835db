"""Quality rules, clusters and the dataset manifest against plain versions."""

from __future__ import annotations

import base64
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthgrid.llm.clustering import cluster_vectors, nearest
from monthgrid.llm.dataset_manifest import prove
from monthgrid.llm.quality_rules import apply_rules, repeated_words
from monthgrid.llm.queries import document_proofs, documents_by_rules, vector_clusters
from tests.llm.corpora import documents, numbered


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ clusters


def plain_clusters(vectors: dict[int, list[float]], k: int = 40, rounds: int = 5) -> dict[int, tuple]:
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    centroids = [whole[i].tolist() for i in sorted(whole, key=lambda i: digest(f"2:{i}"))[:k]]

    def assigned():
        return {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        found = assigned()
        for n in range(len(centroids)):
            own = [whole[i] for i, (_, cluster) in found.items() if cluster == n]
            if own:
                centroids[n] = [int(t) // len(own) for t in sum(own)]
    found = assigned()
    inertia = Counter()
    for distance, cluster in found.values():
        inertia[cluster] += distance
    return {i: (c, d, inertia[c], sum(inertia.values()), digest(",".join(map(str, centroids[c])))) for i, (d, c) in found.items()}


def test_clusters_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    middles = rnd.normal(0, 0.3, (12, 64))
    vectors = {n: (middles[n % 12] + rnd.normal(0, 0.1, 64)).tolist() for n in range(500)} | {n: [0.25] * 64 for n in range(500, 530)}
    odd = [(900, None), (901, [None] * 64), (902, [float("nan")] * 64), (903, [float("inf")] * 64), (904, [1.0] * 63), (905, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumns({"cluster": F.lit("x"), "vector": F.lit(1)})
    expected = plain_clusters(vectors)
    assert {r[0]: tuple(r)[1:] for r in cluster_vectors(table.repartition(5)).collect()} == expected
    few = {n: vectors[n] for n in range(7)}
    assert {r[0]: tuple(r)[1:] for r in cluster_vectors(table.where("vec_id < 7")).collect()} == plain_clusters(few)
    assert cluster_vectors(table.where("false")).collect() == []


def test_clusters_of_odd_rows(spark):
    rows = [(1, [1e30] * 64), (2, [-1e30] * 64), (2, [-1e30] * 64), (None, [0.0] * 64), (3, [0.5] * 64)]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3)
    assert Counter(r.vec_id for r in found.collect()) == Counter([1, 2, 2, None, 3])


def test_nearest_passes_over_no_centroid():
    rnd = np.random.default_rng(4)
    for spread in (1, 30, 1000):
        vectors, centroids = rnd.integers(-spread, spread, (2000, 16)), rnd.integers(-spread, spread, (25, 16))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert np.array_equal(cluster, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))


def test_cluster_query(spark, sf0001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    found = vector_clusters(spark, sf0001)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_clusters(vectors)


# -------------------------------------------------------------- quality rules


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[n : n + 8]) for n in range(len(words) - 7))
    covered = {at for n in range(len(words) - 7) if windows[tuple(words[n : n + 8])] > 1 for at in range(n, n + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_brute_force(spark):
    rnd = random.Random(2)
    line = " ".join(f"w{n}" for n in range(12))
    own = [f"{line}\n{line}\n \n \n{line} end", "# * $ a%b <|x|>", " ".join(rnd.choices("ab", k=400)), "\n".join(rnd.choices(["one two", "three", ""], k=50))]
    rows = [*numbered(), *((1000 + n, text) for n, text in enumerate(own))]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = Counter((r.doc_id, *(r[name] for name in names)) for r in apply_rules(documents(spark, rows)).collect())
    assert found == Counter((i, *plain_measures(text or "")) for i, text in rows)
    assert apply_rules(documents(spark, [])).collect() == []


def test_repeated_words_of_a_long_text():
    words = [str(n).encode() for n in range(300_000)]
    assert repeated_words(words) == 0
    assert repeated_words(words + words[5:13]) == 16


def test_compression_limits(spark):
    # All texts are made up for the test.
    rnd = random.Random(9)
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "i", "or", "u")]
    prose = " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(6000))
    noise = [base64.b64encode(rnd.randbytes(60)).decode() for _ in range(300)]
    template = " ".join(f"row {n} of the same old table" for n in range(900))
    texts = [prose, prose[:700], " ".join(noise), " ".join(noise[:25]), template, prose[:20_000] + " ".join(noise[:150])]
    found = apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in found)
    assert [r.kept for r in found] == [True, True, False, False, False, False]
    assert found[5].n_odd_chunks > found[5].n_chunks / 4


def test_rules_keep_good_documents(spark, sf001):
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id")
    kept = [r.kept for r in documents_by_rules(spark, sf001).where("not base_failed").join(good, "doc_id").collect()]
    assert len(kept) > 300 and all(kept)


# ------------------------------------------------------------------- manifest


def plain_tree(leaves: list[str], fanout: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][n : n + fanout])) for n in range(0, len(levels[-1]), fanout)])
    return levels


def plain_proofs(leaves: list[tuple[str | None, int, str]], fanout: int) -> dict[int, tuple]:
    """Subroot, root and siblings by key."""
    runs = {run: sorted((key, leaf) for r, key, leaf in leaves if r == run) for run, _, _ in leaves}
    order = sorted(runs, key=lambda run: (run is not None, (run or "").encode()))
    trees = {run: plain_tree([leaf for _, leaf in own], fanout) for run, own in runs.items()}
    top = plain_tree([trees[run][-1][0] for run in order], fanout)

    def siblings(tree: list[list[str]], at: int) -> list[str]:
        found = []
        for level in tree[:-1]:
            start = at - at % fanout
            found += [node for n, node in enumerate(level[start : start + fanout], start) if n != at]
            at //= fanout
        return found

    return {key: (trees[run][-1][0], top[-1][0], siblings(trees[run], n) + siblings(top, order.index(run))) for run, own in runs.items() for n, (key, _) in enumerate(own)}


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (2, 2), (3, 1), (2, 12)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    sizes = {"en": 45, None: 5, "é": 1, "de": 16, "": 9, "z": 2}
    keys = iter(random.Random(1).sample(range(1000), 100))
    leaves = [(run, key, digest(f"leaf {key}")) for run, n in sizes.items() for _ in range(n) for key in [next(keys)]]
    rows = [(run, key, leaf, leaf if key % 3 else digest("changed")) for run, key, leaf in leaves]
    found = prove(spark.createDataFrame(rows, "run string, key long, leaf string, claim string").repartition(4), fanout, levels).collect()
    assert {r.key: (r.subroot, r.root, r.proof) for r in found} == plain_proofs(leaves, fanout)
    assert len(found) == len(leaves) and all((r.folded == r.root) == (r.key % 3 > 0) for r in found)


def test_manifest_query(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()

        def leaf(r, more=0):
            values = [r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text]
            return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

        proofs = plain_proofs([(r.lang, r.doc_id, leaf(r)) for r in docs], 2)
        found = {r.doc_id: r for r in document_proofs(spark, folder).collect()}
        assert len(found) == len(docs)
        for r in docs:
            row, (subroot, root, siblings) = found[r.doc_id], proofs[r.doc_id]
            assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf(r), subroot, root, digest("".join(siblings)))
            changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
            assert row.verified != changed and (row.folded_root == root) == row.verified


def test_manifest_of_odd_rows(spark):
    same = [("en", 1, "a", "a")] * 5 + [(None, None, "b", "b"), ("en", None, "c", "c")]
    leaves = spark.createDataFrame(same, "run string, key long, leaf string, claim string")
    assert sum(r.folded == r.root for r in prove(leaves, levels=1).collect()) == 7
    assert prove(leaves.where("false")).collect() == []
