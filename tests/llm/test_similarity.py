import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from armstats.llm.components import connected_components
from armstats.llm.simhash_dedup import near_duplicates, near_links, without_near_duplicates
from armstats.llm.tiles import blocks, compare
from armstats.llm.vector_dedup import linked_pairs, near_duplicate_vectors
from armstats.llm.vector_search import nearest


def components(nodes, linked):
    """Smallest node reachable, by walking over all links."""
    smallest = {}
    for node in sorted(nodes):
        waiting = [node]
        while waiting:
            one = waiting.pop()
            if one not in smallest:
                smallest[one] = node
                waiting += [other for other in nodes if linked(one, other)]
    return smallest


def test_components_of_chains_and_repeated_links(spark):
    pairs = [(k, k + 1) for k in range(1, 40)] + [(50, 41), (41, 50), (60, 60), (None, 3), (70, 50)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {tuple(row) for row in found.collect()} == {(k, 1) for k in range(2, 41)} | {(50, 41), (70, 41)}


def test_fingerprints_and_groups_match_brute_force(docs, no_docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(one, 42) for one in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {row.doc_id: fingerprint(row.text) for row in docs.collect()}
    groups = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicates(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {
        key: (f"{value:016x}", groups[key]) for key, value in prints.items()}
    assert near_duplicates(no_docs).count() == 0


def test_links_between_fingerprints_miss_no_group(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    found = {int(c) for c in centres}
    for c in centres.tolist():
        for _ in range(12):
            c ^= sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 4), replace=False))
            found.add(c)
    prints = dict(enumerate(sorted(found)))
    rows = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()], "id long, fingerprint long")
    links = near_links(rows, 2)
    assert all((prints[row.a] ^ prints[row.b]).bit_count() <= 2 or row.a != row.b for row in links.collect())
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    labels = {row.node: row.component for row in connected_components(links, "a", "b").collect()}
    assert {key: labels.get(key, key) for key in prints} == expected


def test_one_document_of_each_group_stays(docs, texts):
    rows = docs.unionByName(docs.limit(3)).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = without_near_duplicates(rows)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.filter("doc_id is not null").collect()]
    assert sorted(ids) == sorted({row.component_id for row in near_duplicates(docs).collect()})
    assert kept.filter("doc_id is null").count() == len(set(texts))


def test_different_texts_that_share_an_id_stay(spark):
    rows = [(5, "alpha beta gamma delta"), (5, "one two three four five"), (5, "one two three four five"), (7, "seven other words here"),
            (8, "alpha beta gamma delta"), (3, "one two three four five")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(3, rows[1][1]), (5, rows[0][1]), (7, rows[3][1])]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    base[100:160] = base[0] + rng.normal(size=(60, 16)) * 0.25
    base[160:200] = base[1]
    base[200:210] = base[1] * 3
    rows = [(k, (row / 4).tolist(), k) for k, row in enumerate(base)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    rows += [(300 + k, row, 0) for k, row in enumerate(odd)] + [(None, [1.0] * 16, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")


def usable(vectors):
    found = {}
    for row in vectors.collect():
        if row.vec_id is not None and row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding):
            found[row.vec_id] = np.array(row.embedding, dtype=float)
    return found


@pytest.mark.parametrize("scale", [256, 10 ** 9])
def test_nearest_matches_brute_force(vectors, scale):
    whole = {key: [int(x) for x in np.floor(row * scale)] for key, row in usable(vectors).items()}
    expected = set()
    for query in (key for key in whole if key % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], row)), key) for key, row in whole.items()
                  if key != query and len(row) == len(whole[query])]
        expected |= {(query, rank, key, max(min(-score, 2 ** 63 - 1), -2 ** 63)) for rank, (score, key) in enumerate(sorted(scores)[:5], 1)}
    found = nearest(vectors.filter("vec_id % 50 = 0"), vectors, 5, scale, block=64)
    assert {tuple(row) for row in found.collect()} == expected
    assert nearest(vectors.limit(0), vectors).count() == nearest(vectors, vectors.limit(0)).count() == 0


def test_vector_groups_match_brute_force(vectors):
    units = {key: row / np.linalg.norm(row) for key, row in usable(vectors).items() if len(row) and row.any()}

    def linked(a, b):
        return a != b and a in units and b in units and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9

    ids = [row.vec_id for row in vectors.collect() if row.vec_id is not None]
    groups = components(ids, linked)
    for block in (1000, 64, 50):
        found = {row.vec_id: row for row in near_duplicate_vectors(vectors, block=block).collect()}
        assert found.pop(None).n_links == 0
        assert {key: (row.n_links, row.component_id, row.kept) for key, row in found.items()} == {
            key: (sum(linked(key, other) for other in ids), groups[key], groups[key] == key) for key in ids}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_error_bounds_decide_like_double_precision():
    rng = np.random.default_rng(8)
    units = rng.normal(size=(400, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    i, j = linked_pairs(units, units, 0.9)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*[x.tolist() for x in np.nonzero(units @ units.T >= 0.9)]))


def test_comparing_blocks_neither_shuffles_nor_broadcasts_them(spark):
    rows = spark.range(40).select("id", F.lit(1).alias("copies"), F.array(F.col("id").cast("double")).alias("vector"))
    packed, n = blocks(rows, 4)
    every = F.sequence(F.lit(0), F.lit(n - 1))

    def count(left, right, same):
        return pa.RecordBatch.from_pydict({"pairs": [len(left[0]) * len(right[0])], "own": [int(same)]})

    met = compare(packed, packed, every, count, "pairs long, own long")
    found = met.agg(F.sum("pairs"), F.sum("own")).first()
    assert n == 10 and found[0] == 40 * 40 and found[1] == packed.count()
    assert "Exchange" not in met._jdf.queryExecution().executedPlan().toString()
