"""Texts made up for the tests: random words with repeats, copies, empty and very long ones."""

import random

import pytest

WORDS = [a + b for a in "river stone ÉTÉ cloud Paper lamp. green".split() for b in ("", "s", "ly", "-2", "Ö")]


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(7)
    found = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 9, 40, 200]))) for _ in range(60)]
    found += [None, "", " \n\t", "one", "Two words\x1c", found[0], found[0], found[5] + " more", " ".join(rng.choices(WORDS, k=9000))]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Columns that operators use themselves clash with extra ones here."""
    rows = [(k * 7 % 101, text, "src" + str(k % 3) if k % 5 else None, "en" if k % 4 else "fr", k, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id long, block string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
