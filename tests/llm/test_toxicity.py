import os
import random

import numpy as np
from pyspark.sql import functions as F
from rows import documents, empty

from touchline.llm.jobs import toxicity_chain
from touchline.llm.toxicity import fit_chain, toxicity, train_toxicity, word_buckets

#: Stand-ins for abusive words, made up for the test.
RUDE, THREATS = ["grumbald", "snorfle", "blathersk"], ["smashify", "crumpleate"]


def sample(n, seed):
    """Texts in which threats only come with rude words."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        rude, threat = i % 3 == 0, i % 6 == 0
        words = [f"plain{pick.randrange(200)}" for _ in range(40)]
        words += pick.choices(RUDE, k=2 * rude) + pick.choices(THREATS, k=threat)
        rows.append((i, " ".join(words), int(rude), int(threat)))
    return rows


def test_chain_predicts_unseen_texts_and_uses_earlier_categories(spark):
    schema = "doc_id bigint, text string, rude int, threat int"
    docs = spark.createDataFrame(sample(600, 1), schema)
    chain = train_toxicity(docs.select("doc_id", "text"), docs.drop("text"), ("rude", "threat"))
    assert chain.models[1].earlier.shape == (1,) and chain.models[1].earlier[0] != 0
    new = spark.createDataFrame(sample(300, 2), schema).withColumn("p", toxicity("text", chain)).collect()
    for c in ("rude", "threat"):
        assert np.mean([(r.p[c] >= 0.5) == r[c] for r in new]) > 0.97


def test_held_out_accuracy_on_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    chain = train_toxicity(docs, labels.where("doc_id % 4 != 0"), ("toxic",))
    found = docs.where("lang = 'en'").join(labels.where("doc_id % 4 = 0"), "doc_id").select(
        "toxic", (toxicity("text", chain)["toxic"] >= 0.5).cast("int").alias("x"))
    assert found.where("x = toxic").count() >= 0.98 * found.count()
    assert found.where("x > toxic").count() <= 0.005 * found.count()


def test_toxic_documents_are_found_in_every_language(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity_chain(docs.where("doc_id % 4 != 0"), spark, root)
    judged = docs.where("doc_id % 4 = 0").join(labels, "doc_id").select(
        "lang", "toxic", (toxicity("text", chain)["toxic"] >= 0.5).cast("int").alias("x")).toPandas()
    for lang in ("de", "en", "es", "fr"):
        own = judged[judged.lang == lang]
        assert own.x[own.toxic == 1].mean() >= 0.6 and own.x[own.toxic == 0].mean() <= 0.005


def test_odd_texts_and_no_labels(spark):
    labels = documents(spark).select("doc_id", F.lit(1).alias("rude")).where("false")
    chain = train_toxicity(documents(spark), labels, ("rude",))
    assert {r.x.rude for r in documents(spark).select(toxicity("text", chain).alias("x")).collect()} == {0.5}
    assert empty(spark).select(toxicity("text", chain)).count() == 0
    assert fit_chain([word_buckets(b"a b")], np.ones((1, 1)), ("rude",)).predict([word_buckets(None)]).shape == (1, 1)
