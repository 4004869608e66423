import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from armstats.llm import quality
from armstats.llm.jobs import good_documents, toxic_words
from armstats.llm.language_model import mixture_weights, score_texts
from armstats.llm.mixing import mix, rake, sampling_rates


def learned(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 != 1


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    return [word for word in lower.split(" ") if word] + [None]


def test_base_scores_match_direct_counts(docs):
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    counts = Counter(token for doc_id, text in rows if learned(doc_id) for token in tokens(text))
    total = sum(counts.values())
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    found = {row.doc_id: row for row in score_texts(docs, learn).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        row, own = found[doc_id], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (not learned(doc_id), len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        expected = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert row.score < 0


def test_context_improves_held_out_scores(spark):
    # Every even word is followed by one word of its own, which single-token counts cannot know.
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(f"a{w} b{w}" for w in rng.integers(0, 50, 40))) for k in range(300)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    row = found.filter("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > 0.6 * row.base


def test_words_seen_after_their_context_score_higher(spark):
    rows = [(k, "red blue red green blue red") for k in range(20)] + [(20, "red"), (21, "blue"), (22, "green")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20).filter("held_out").collect()
    scores = {row.doc_id: row.score for row in found}
    assert 0 > scores[20] > max(scores[21], scores[22])  # only "red" ever began and ended a text


def test_mixture_weights_sum_to_one_without_evidence():
    weights = mixture_weights(np.empty(0, np.int64), np.empty(0, np.int64), 0, 0)
    assert weights.sum(axis=0) == pytest.approx(np.ones(66))
    assert weights[0, 0] == 0


def test_scores_of_no_texts_and_of_nothing_learned(docs, no_docs):
    assert score_texts(no_docs, F.lit(True)).count() == 0
    rows = score_texts(docs, F.lit(False)).collect()
    assert {row.train_tokens for row in rows} == {0} and all(math.isfinite(row.score) for row in rows)


def test_importance_resampling_tells_junk_from_text(spark):
    rng = np.random.default_rng(5)
    words = ["the", "house", "stands", "near", "water", "and", "trees", "grow"]
    good = [" ".join(rng.choice(words, 60)) for _ in range(200)]
    junk = ["!! ".join(rng.choice(words, 60)).upper() for _ in range(60)]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(good + junk)], "doc_id long, text string, weight string")
    model = quality.fit(docs, docs.filter("doc_id < 100").select("doc_id"))
    result, condition = quality.resample(docs, model)
    kept = {row.doc_id for row in result.filter("kept").collect()}
    assert len(kept & set(range(200))) >= 195 and not kept & set(range(200, 260))
    assert {row.doc_id for row in docs.filter(condition).collect()} == kept
    fixed, _ = quality.resample(docs, model, k=17)
    assert fixed.filter("kept").count() == 17


def test_few_toxic_words_reject_a_good_text(spark):
    # Texts and labels are made up for the test; every fourth text has one insult among 200 harmless words.
    rng = np.random.default_rng(6)
    words = ["the", "house", "stands", "near", "water", "and", "trees", "grow"]
    rows = [(k, " ".join([*rng.choice(words, 200), *(["Idiot!"] if k % 4 == 0 else []), f"name{k}"])) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id < 400").selectExpr("doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic")
    unwanted = toxic_words(docs, labels)
    assert unwanted == {b"idiot"}
    result, condition = quality.resample(docs, quality.fit(docs, good_documents(labels)), k=600, unwanted=unwanted)
    kept = {row.doc_id for row in result.filter("kept").collect()}
    assert kept == {k for k in range(800) if k % 4} == {row.doc_id for row in docs.filter(condition).collect()}


def test_gumbel_top_k_draws_in_proportion_to_weights(spark):
    rows = spark.range(40_000).select(F.col("id"), quality.gumbel(3, "id").alias("noise")).withColumn("pair", F.floor(F.col("id") / 2))
    heavy = rows.groupBy("pair").agg(F.max_by(F.col("id") % 2, F.col("noise") + (F.col("id") % 2) * math.log(3)).alias("won"))
    assert heavy.agg(F.avg("won")).first()[0] == pytest.approx(0.75, abs=0.01)


def test_quality_of_odd_rows(spark, docs, no_docs):
    model = quality.fit(docs, docs.select("doc_id").limit(0))
    assert not model.ratios.any()
    result, condition = quality.resample(docs, model)
    assert result.count() == docs.count() == docs.filter(condition).count()
    model = quality.fit(no_docs, docs.select("doc_id"))
    assert quality.resample(no_docs, model)[0].count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert quality.resample(nameless, quality.fit(docs, docs.select("doc_id")), k=5)[0].count() == docs.count()


def test_raking_meets_all_margins():
    table = np.array([[900.0, 100.0], [50.0, 450.0], [10.0, 500.0]])
    targets = [np.array([0.4, 0.3, 0.3]), np.array([0.3, 0.7])]
    weights = rake(table, targets, 800)
    assert weights.sum(axis=1) / 800 == pytest.approx(targets[0], abs=1e-4)
    assert weights.sum(axis=0) / 800 == pytest.approx(targets[1], abs=1e-4)
    assert (weights <= table).all()


def test_mixture_shifts_shares_towards_targets(spark):
    rows = [(k, f"word{k % 9} " * 50, "big" if k % 10 else "small", "en") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mix(docs, keep=0.2, topics=2, targets={"source": {"big": 0.6, "small": 0.4}})
    kept = found.filter("copies = 1").groupBy("source").agg(F.sum("tokens").alias("n")).collect()
    shares = {row.source: row.n / sum(r.n for r in kept) for row in kept}
    assert sum(row.n for row in kept) == pytest.approx(0.2 * 4000 * 50, rel=0.1)
    assert shares["small"] == pytest.approx(0.4, abs=0.06)


def test_mixture_reaches_targets_when_most_tokens_are_kept(spark):
    rows = [(k, " ".join(f"w{k % 5}x{i % 7}" for i in range(40)), "a" if k % 20 else "b", "en" if k % 7 else "fr") for k in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mix(docs, keep=0.8, topics=3).cache()
    total = found.agg(F.sum(F.col("copies") * F.col("tokens"))).first()[0]
    assert total == pytest.approx(0.8 * 12000 * 40, rel=0.02)
    for dimension in ("source", "lang", "topic"):
        shares = found.groupBy(dimension).agg((F.sum("tokens") / (12000 * 40)).alias("had"),
                                              (F.sum(F.col("copies") * F.col("tokens")) / total).alias("got")).collect()
        whole = sum(row.had ** 0.7 for row in shares)
        assert all(row.got == pytest.approx(row.had ** 0.7 / whole, abs=0.01) for row in shares)


@pytest.mark.parametrize("in_memory", [200_000, 0])
def test_every_small_source_gets_its_own_share(spark, in_memory):
    rows = [("hot", "en", 5000)] + [(f"small{k}", "en", 100) for k in range(100)]
    counted = spark.createDataFrame(rows, "source string, lang string, tokens long")
    rates = {row.d0: row.rate for row in sampling_rates(counted, ["source", "lang"], 0.3, in_memory=in_memory).collect()}
    hot, small = (5000 / 15000) ** 0.7, (100 / 15000) ** 0.7
    assert len(rates) == 101
    assert rates["hot"] * 5000 / (0.3 * 15000) == pytest.approx(hot / (hot + 100 * small), rel=1e-4)
    assert {round(rate, 6) for source, rate in rates.items() if source != "hot"} == {round(rates["small0"], 6)}


def test_cells_weigh_the_same_in_memory_and_as_a_table(spark):
    rows = [(f"s{k % 7}" if k % 7 else None, f"l{k % 3}", 10 * k % 230) for k in range(21)]
    counted = spark.createDataFrame(rows, "source string, lang string, tokens long")
    wanted = {"lang": {"l0": 0.5, "(other)": 0.5}}
    one, other = [{row[:2]: row.rate for row in sampling_rates(counted, ["source", "lang"], 0.4, targets=wanted, in_memory=n).collect()}
                  for n in (100, 0)]
    assert len(one) == 21 and one == pytest.approx(other, rel=1e-6)


def test_mixture_of_odd_rows(docs, no_docs):
    found = mix(docs.withColumn("topic", F.lit("old")), topics=3)
    assert found.count() == docs.count()
    assert found.filter("sampling_rate is null or sampling_rate < 0 or sampling_rate > 4 or abs(copies - sampling_rate) >= 1").count() == 0
    assert mix(no_docs).count() == 0
