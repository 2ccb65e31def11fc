import os
import random

from rows import TEXTS, documents, empty

from touchline.llm.language import fit_language_model, identify_language

SAMPLES = {"en": "the quick answer is that nobody there would know what they thought about this weather",
           "de": "der schnelle Fuchs weiß nicht warum über der Straße niemand etwas gesehen haben möchte",
           "fr": "le garçon a été très étonné de voir que les élèves étaient déjà dans la forêt"}


def mixed(language, seed):
    words = SAMPLES[language].split()
    return " ".join(random.Random(seed).choices(words, k=12))


def test_unseen_texts_get_their_language(spark):
    rows = [(mixed(lang, i), lang) for i in range(30) for lang in SAMPLES] + [(None, "en"), ("???", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en", "fr")
    new = spark.createDataFrame([(mixed(lang, 100 + i), lang) for i in range(30) for lang in SAMPLES],
                                "text string, lang string")
    found = new.select("lang", identify_language("text", model).alias("x")).collect()
    assert all(r.lang == r.x.lang_pred and 0.5 < r.x.score <= 1 for r in found)
    odd = documents(spark).select("text", identify_language("text", model).alias("x")).collect()
    for row in odd:
        assert (row.x.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.x.score <= 1


def test_held_out_accuracy_on_stored_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    found = docs.where("doc_id % 4 = 2").select("lang", identify_language("text", model)["lang_pred"].alias("x"))
    assert found.where("x = lang").count() >= 0.98 * found.where("lang IS NOT NULL").count()


def test_no_rows_to_learn_from(spark):
    model = fit_language_model(empty(spark))
    found = documents(spark).select(identify_language("text", model).alias("x")).collect()
    assert {tuple(r.x) for r in found} == {("und", 0.0)}
    assert len(found) == len(TEXTS)
