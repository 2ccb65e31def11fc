"""Small document tables for the tests of the text operators; all text is made up."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

PASSAGE = ("A lighthouse keeper counts seven grey gulls before the fog rolls in "
           "and every evening writes the number down in a small green book")

TEXTS = [
    PASSAGE,
    PASSAGE,
    PASSAGE + " again",
    f"Intro line\n{PASSAGE.upper()}.\nOutro, with CAFÉ and naïve words\n\n  \n",
    None,
    "",
    "   \t\n\r ",
    "Word",
    "one two",
    "!!! ??? ...   —",
    "Ünïcödé straße ΣΊΣΥΦΟΣ İstanbul K 東京 русский 12٣४ 🙂🙂 it's we'll",
    "Released under the MIT License. See the mit-license, MIT\nLICENSE and the GNU General Public License, version 3.",
    "This work is licensed under the GNU General Public License, version 3",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50,
    " ".join(f"w{i % 977}x{i % 13}" for i in range(30_000)) + " " + PASSAGE,
    "token\x00null byte\x0bvertical\x1cseparator\x85next space",
]


def documents(spark, texts=None, first=0):
    texts = TEXTS if texts is None else texts
    return spark.createDataFrame(
        [(first + i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"src{i % 2}", len(t or ""))
         for i, t in enumerate(texts)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
