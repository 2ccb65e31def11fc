import re

from rows import TEXTS, documents, empty

from touchline.llm.licenses import PHRASES, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_phrases(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_plain_search(spark):
    texts = [*TEXTS, "MIT License mit license mit mit license", "general public\ngeneral public license apache license",
             "mit x license general public apache"]
    found = {r.doc_id: (r.n_words, sorted((x["first"], x["label"]) for x in r.licenses if x["exact"]))
             for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {i: plain_phrases(t) for i, t in enumerate(texts)}


def test_notices_are_found_with_small_changes_and_not_by_single_words(spark):
    notice = ("Permission is hereby granted, free of charge, to any person who is obtaining a copy of this "
              "software and associated documentation files")
    texts = [notice, f"x y z. {notice.replace('hereby ', '')}", "a copy of this software to any person",
             "All rights reserved.", "all rights are not reserved"]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [[x["label"] for x in rows[i].licenses] for i in range(5)] == [
        ["mit-text"], ["mit-text"], [], ["all-rights-reserved"], []]
    assert rows[0].licenses[0]["first"] == 0 and rows[1].licenses[0]["first"] == 3
    assert 0.8 <= rows[0].licenses[0]["score"] < 1 and rows[3].licenses[0]["score"] == 1


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "the mit license"), (1, "the mit license"), (None, "mit license"), (None, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.licenses)) for r in found) == [
        (0, 0, 0), (0, 2, 1), (1, 3, 1), (1, 3, 1)]
    assert scan_licenses(empty(spark)).count() == 0
