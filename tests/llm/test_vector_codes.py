"""Vector codes against a plain computation with Python's whole numbers."""

import hashlib
import math
import random

from armstats.llm.vector_codes import VectorCodes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error int"


def plain_codes(rows, entries, rounds, parts=4, scale=1024):
    """(codes by id, codebooks digest) by trying every entry for every part."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = max(len(v) for _, v in kept) // parts
    cut = {i: [tuple(math.floor(scale * x) for x in v[k * width:(k + 1) * width]) for k in range(parts)] for i, v in kept}
    books = [[cut[i][k] for i, _ in kept[:entries]] for k in range(parts)]

    def assign():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return {i: [min((far(own[k], e), j) for j, e in enumerate(books[k])) for k in range(parts)] for i, own in cut.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(parts):
            for j in range(len(books[k])):
                own = [cut[i][k] for i in cut if found[i][k][1] == j]
                if own:
                    books[k][j] = tuple(sum(column) // len(own) for column in zip(*own))
    codes = {i: (bytes(j for _, j in one), sum(d for d, _ in one)) for i, one in assign().items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return codes, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_a_plain_computation(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(240)]
    vectors += [vectors[3]] * 20 + [[0.0] * 12] * 3 + [[float(rng.randrange(-2, 3)) for _ in range(12)] for _ in range(60)]
    vectors += [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = list(enumerate(vectors))
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, i % 3 or None, "x", 0) for i, v in rows], SCHEMA)
    for entries, rounds in ((20, 4), (256, 2), (1, 1)):
        model = VectorCodes(table, entries=entries, rounds=rounds, columns=("label",))
        codes, digest = plain_codes(rows, entries, rounds)
        found = model.codes().collect()
        assert {row["vec_id"]: (bytes(row["code"]), row["error"]) for row in found} == codes
        assert len(found) == len(codes) and all(row["label"] == (row["vec_id"] % 3 or None) for row in found)
        assert model.digest() == digest


def test_small_tables_and_odd_lengths(spark):
    def codes(rows):
        table = spark.createDataFrame([(i, v, None, "x", 0) for i, v in rows], SCHEMA)
        return sorted((row["vec_id"], bytes(row["code"]).hex(), row["error"]) for row in VectorCodes(table).codes().collect())

    assert codes([]) == []
    assert codes([(1, None)]) == []
    assert codes([(1, [])]) == [(1, "00000000", 0)]
    assert codes([(1, [0.5]), (1, [0.5]), (2, [0.5, 1.0, 1.0]), (3, [1e300, -1e300])]) == [
        (1, "00000000", 0), (1, "00000000", 0), (2, "00020200", 0), (3, "03030000", 0)]
