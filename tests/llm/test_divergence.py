"""Divergences and distinctive terms against a plain computation."""

import random
import re
from collections import Counter, defaultdict

from armstats.llm.divergence import Profiles

SCHEMA = "text string, lang string, source string, rank int, term string"


def plain(rows, min_documents, top):
    """{(lang, source, part, item): (value, rank)}."""
    rows = [tuple(x or "" for x in row) for row in rows]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower)) for text, _, _ in rows]
    uses, having, groups = defaultdict(Counter), defaultdict(Counter), {}
    for (_, lang, source), found in zip(rows, terms):
        groups[lang, source] = None
        uses[lang, source].update(found)
        uses[lang].update(found)
        having[lang].update(set(found))
    result = {}
    for lang, source in groups:
        kept = [t for t, n in having[lang].items() if n >= min_documents]

        def rates(key):
            total = sum(uses[key][t] for t in kept)
            return {t: 1 + 10**9 * (uses[key][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, field = rates((lang, source)), rates(lang)
        pairs = [(sum(abs(own[t] - other[t]) for t in kept), name) for other, name in
                 ((rates((lang, name)), name) for at, name in groups if at == lang and name != source)]
        more = [(own[t] - field[t], t) for t in kept if uses[lang, source][t] and own[t] > field[t]]
        for part, found, limit in (("pair", pairs, None), ("term", more, top)):
            found.sort(key=lambda one: (-one[0], one[1].encode()))
            result.update({(lang, source, part, item): (value, k + 1) for k, (value, item) in enumerate(found[:limit])})
    return result


def computed(spark, rows, min_documents, top, **blocks):
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)
    profiles = Profiles(table, "lang", "source", min_documents=min_documents)
    found = [(part, row) for part, rows in (("pair", profiles.divergences(**blocks)), ("term", profiles.distinctive_terms(top)))
             for row in rows.collect()]
    result = {(row["field"], row["name"], part, row["item"]): (row["value"], row["rank"]) for part, row in found}
    assert len(result) == len(found)
    return result


def test_divergences_equal_a_plain_computation(spark, texts):
    rng = random.Random(2)
    rows = [(text, rng.choice(["en", "fr", None, ""]), rng.choice(["web", "Web", "news", None, "böoks", "a", "b", "c", "d"]))
            for text in texts * 3]
    rows += [("other words", "xx", "one"), (None, "xx", "two"), (" 123 \x00", "en", "empty")]
    expected = plain(rows, 3, 5)
    assert computed(spark, rows, 3, 5) == expected
    assert computed(spark, rows, 3, 5, groups=2, terms=7) == expected
    assert expected["xx", "one", "pair", "two"] == (0, 1)


def test_empty_and_lone_groups(spark):
    assert computed(spark, [], 1, 5) == {}
    assert computed(spark, [("a b", "en", "x")], 1, 5) == {}
    assert computed(spark, [("a", "en", "x"), ("b", "en", "y")], 1, 5) == plain([("a", "en", "x"), ("b", "en", "y")], 1, 5)
