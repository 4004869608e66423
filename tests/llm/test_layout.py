import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from armstats.llm.packing import pack, plan_sequences
from armstats.llm.sharding import hilbert_index, hilbert_shards, write_shards
from armstats.llm.texts import WordTokenizer, default_vocabulary
from armstats.llm.token_counts import count_tree, edit_text, total_tokens
from armstats.llm.web_archives import read_archives, write_archives


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions)).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_word_ids_equal_the_tokenizer(tokenizer):
    letters = ["İ", "é", "e\u0301", "\u0958", "ß", "Ω", "ﬁ", "a", "Z", "中", "İİ", "1", "ǅ"]
    odd = [f"{a}{b}{c}" for a in letters for b in ("", *letters[:5]) for c in (".", "!?", ",;", "'", ".x", "")] + ["SERGİSİ.", None]
    found = WordTokenizer(default_vocabulary()).encode(pa.array(odd))
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in odd]


def test_shards_replace_columns_of_their_names(spark):
    rows = spark.range(10).select("id", (10 - F.col("id")).alias("shard"), F.lit("old").alias("slot"))
    placed = hilbert_shards(rows, ["shard"], 3, ["id"])
    assert placed.columns == ["id", "shard", "slot"]
    assert sorted(row.slot for row in placed.filter("shard = 0").collect()) == [0, 1, 2, 3]


def test_shards_are_even_gapless_and_prunable(spark, scratch):
    rows = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 17)).alias("source"),
        F.when(F.col("id") % 50 != 0, (F.col("id") * 7919 % 1000).cast("double")).alias("size"), F.lit(1).alias("shards"))
    placed = hilbert_shards(rows, ["source", "size"], 24, ["id"])
    assert placed.columns == [*rows.columns, "shard", "slot"]
    slots = defaultdict(list)
    for row in placed.collect():
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(24)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ranges = placed.groupBy("shard").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    assert ranges.filter("low <= 500 and high >= 500").count() <= 16  # a filter on one column skips shards
    written = write_shards(placed, scratch + "/shards")
    assert written.count() == 3000


def test_filters_on_texts_with_a_shared_start_skip_shards(spark):
    rows = spark.range(3200).select("id", F.format_string("https://site%02d.example/", F.col("id") % 16).alias("source"),
                                    (F.col("id") * 7919 % 1000).alias("size"))
    ranges = hilbert_shards(rows, ["source", "size"], 24, ["id"]).groupBy("shard").agg(
        F.min("source").alias("low"), F.max("source").alias("high"))
    assert ranges.filter("low <= 'https://site05.example/' and high >= 'https://site05.example/'").count() <= 12


def test_shards_of_few_equal_and_no_rows(docs, no_docs):
    few = hilbert_shards(docs.limit(5).unionByName(docs.limit(5)), ["lang", "source", "id"], 24, ["doc_id"])
    assert sorted((row.shard, row.slot) for row in few.collect()) == [(k, 0) for k in range(10)]
    assert hilbert_shards(no_docs, ["lang"], 24, ["doc_id"]).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>Größe</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "x" * 100
    rows = [(5, "http://a.example/ b\r\n", long, 1), (2, None, long, 1), (9, "http://c.example/", long, 1), (1, "u", "short", 1),
            (3, "u", "short", 1), (4, "u", None, 1), (6, "u", "", 1), (7, "u", "y" * 100_000, 1), (2, None, long, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type int")
    path = write_archives(pages, scratch + "/warc", "2025-01-01T00:00:00Z", file_bytes=50_000)
    found = read_archives(spark, path).collect()
    assert len(found) == len(rows)
    payloads = {row[0]: (row[2] or "").encode() for row in rows}
    for row in found:
        payload = payloads[int(row.record_id)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisits = int(row.record_id) in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", "2") if revisits else ("response", None))
        assert (row.payload or "").encode() == (b"" if revisits else payload)
    assert {row.url for row in found if row.record_id == "5"} == {"http://a.example/%20b%20%20"}
    empty = write_archives(pages.limit(0), scratch + "/none", "2025-01-01T00:00:00Z")
    assert read_archives(spark, empty).count() == 0


def test_damaged_archive_is_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "good text")], "page_id long, url string, html string")
    path = write_archives(pages, scratch + "/warc", "2025-01-01T00:00:00Z")
    text = spark.read.text(path, wholetext=True).first()[0].replace("good", "evil")
    spark.createDataFrame([(text,)], "value string").write.option("lineSep", "\n").text(scratch + "/damaged")
    with pytest.raises(Exception, match="damaged record"):
        read_archives(spark, scratch + "/damaged").collect()


def test_plans_hold_every_length_and_are_tight():
    rng = np.random.default_rng(1)
    counts = Counter(np.clip(rng.lognormal(5.5, 1, 20_000), 1, 1024).astype(int).tolist())
    plan = plan_sequences(counts, 1024)
    held = Counter()
    for lengths, n in plan:
        assert n > 0 and sum(lengths) <= 1024
        for length in lengths:
            held[length] += n
    assert held == counts
    least = -(-sum(length * n for length, n in counts.items()) // 1024)
    assert sum(n for _, n in plan) <= 1.002 * least + 1
    assert plan_sequences({}, 8) == []
    assert sum(n for _, n in plan_sequences({5: 4, 3: 4, 8: 2}, 8)) == 6


def test_packed_pieces_hold_all_ids_without_gaps(docs, no_docs, texts, tokenizer):
    found = pack(docs, 256).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    assert len(pieces) == len(texts)
    for doc in docs.collect():
        own = sorted(pieces[doc.doc_id], key=lambda row: row.piece)
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert b"".join(row.ids for row in own) == ids.tobytes()
        assert [row.start for row in own] == list(range(0, len(ids), 256)) and [row.piece for row in own] == list(range(len(own)))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= -(-sum(row.length for row in found) // 256) + 1
    assert pack(no_docs).count() == 0
    assert pack(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() >= len(texts)


EDITS = "array<struct<start:int,length:int,replacement:string>>"


def apply(text, edits):
    text = text or ""
    for start, length, replacement in edits:
        start = min(max(start, 0), len(text))
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0):]
    return text


def test_edited_counts_equal_fresh_ones(spark, texts, tokenizer):
    rng = np.random.default_rng(2)
    rows = []
    for key, text in enumerate(texts * 3):
        size = len(text or "")
        edits = [(int(rng.integers(-3, size + 5)), int(rng.choice([0, 1, 2, 40, 700])), rng.choice(["", "x", " ", " new words ", "é's"]).item())
                 for _ in range(rng.integers(0, 9))]
        rows.append((key, text, edits or None))
    table = spark.createDataFrame(rows, f"key int, text string, edits {EDITS}").withColumn("tree", count_tree(F.col("text")))
    edited = table.withColumn("after", edit_text(F.col("text"), F.col("tree"), F.col("edits")))
    again = edited.withColumn("twice", edit_text(F.col("after.text"), F.col("after.tree"), F.col("edits")))

    def size(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False).ids)

    found = again.select("key", "after.text", "after.encoded", F.col("twice.text").alias("last"),
                         *[total_tokens(F.col(tree)).alias(name) for tree, name in
                           (("tree", "before"), ("after.tree", "n"), ("twice.tree", "n_last"))]).collect()
    for row, (key, text, edits) in zip(sorted(found), rows):
        once = apply(text, edits or [])
        assert (row.text, row.last) == (once, apply(once, edits or []))
        assert (row.before, row.n, row.n_last) == (size(text), size(once), size(row.last))
        assert edits or row.encoded == 0


def test_only_touched_segments_are_encoded(spark):
    table = spark.createDataFrame([("word " * 100_000, [(250_002, 1, "k")])], f"text string, edits {EDITS}")
    edited = table.select(edit_text(F.col("text"), count_tree(F.col("text")), F.col("edits")).alias("after"))
    assert edited.first().after.encoded < 2000
