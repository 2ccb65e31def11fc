import re

from pyspark.sql import functions as F
from rows import PASSAGE, TEXTS, documents, empty

from touchline.llm import decontamination
from touchline.llm.decontamination import benchmark_hits, hit_items, hit_words, remove_contaminated

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, f"What now? {PASSAGE}"), (2, "NAÏVE words"), (10, "naïve words"), (3, None), (4, "..."),
         (5, "this exact question of more than ten words stands in no document at all"), (None, "one two"),
         (6, " ".join(f"w{i}x{i % 13}" for i in range(300, 330)))]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text):
    words, hit, items = WORDS.findall(lower(text)), set(), set()
    for item, question in ITEMS:
        asked = WORDS.findall(lower(question))
        size = min(10, len(asked))
        windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                items |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(items)


def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


def found(spark, docs):
    return {r.doc_id: (r.n_words, r.n, r.items) for r in benchmark_hits(docs, benchmark(spark)).select(
        "doc_id", "n_words", hit_words().alias("n"), hit_items().alias("items")).collect()}


def test_hits_equal_a_plain_search(spark):
    assert found(spark, documents(spark)) == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_a_benchmark_sent_in_blocks_gives_the_same_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert found(spark, documents(spark)) == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_removal_of_documents_or_of_spans(spark):
    docs = documents(spark).withColumn("hits", F.lit("mine")).withColumn("n_words", F.lit(None).cast("int"))
    left = remove_contaminated(docs, benchmark(spark))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(TEXTS) if not plain(t)[1]}
    cut = {r.doc_id: r.text for r in remove_contaminated(docs, benchmark(spark), spans_only=True).collect()}
    assert cut[0] == "" and cut[2] == " again" and cut[4] is None
    assert cut[3] == "Intro line\n.\nOutro, with CAFÉ and \n\n  \n"


def test_empty_tables(spark):
    assert found(spark, empty(spark)) == {}
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert remove_contaminated(documents(spark), none).count() == len(TEXTS)
