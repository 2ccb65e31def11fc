"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function

#: Label of texts without letters.
UNDETERMINED = "und"

#: Characters worked on at a time, which bounds the memory for long texts.
CHARACTERS_AT_ONCE = 1 << 19

#: Odd multipliers that spread n-grams over the buckets, by n-gram length.
SPREAD = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D}

SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of buckets (rows) under each language (columns)."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray
    letters: bytes


def letter_table() -> bytes:
    """One bit per Unicode code point: whether it is a letter."""
    return np.packbits([chr(c).isalpha() for c in range(sys.maxunicode + 1)]).tobytes()


def read_letters(table: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)


def ngram_buckets(text: str, letters: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """Hashed n-grams of one to three characters of a lower-cased text, in blocks.

    Everything but letters counts as a space; n-grams of spaces are left out.
    """
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    for start in range(2, len(codes), CHARACTERS_AT_ONCE):
        block = codes[start - 2:start + CHARACTERS_AT_ONCE]
        block = np.where(letters[block], block, SPACE).astype(np.uint32)
        last, middle, first = block[2:], block[1:-1], block[:-2]
        is_letter = last != SPACE
        near = is_letter | (middle != SPACE)
        pair = last * np.uint32(31) + middle * np.uint32(65_599)
        triple = pair + first * np.uint32(16_777_619)
        shift = np.uint32(32 - buckets.bit_length() + 1)
        yield np.concatenate([
            (last[is_letter] * np.uint32(SPREAD[1])) >> shift,
            (pair[near] * np.uint32(SPREAD[2])) >> shift,
            (triple[near] * np.uint32(SPREAD[3])) >> shift])


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       buckets: int = 1 << 14, smoothing: float = 1.0) -> LanguageModel:
    """Learn from every row that has a text and a language.

    ``buckets`` is a power of two. Tasks count the n-grams of their rows and
    Spark adds the counts up; the driver receives one number per bucket and
    language, whatever the size of the table. Without rows the model knows no
    language.
    """
    table = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = read_letters(table)
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(buckets + 1, np.int64)
                counts[lang][buckets] += 1
                for block in ngram_buckets(text, letters, buckets):
                    counts[lang][:buckets] += np.bincount(block, minlength=buckets)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                 pa.array(own[seen], pa.int64())], names=["lang", "bucket", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    totals = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(totals["lang"].to_pylist())))
    index = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((buckets + 1, len(languages)))
    counts[totals["bucket"].to_numpy(), [index[x] for x in totals["lang"].to_pylist()]] = \
        totals["n"].to_numpy()
    rows, grams = counts[buckets], counts[:buckets] + smoothing
    return LanguageModel(languages, np.log(rows / max(rows.sum(), 1)),
                         np.log(grams / grams.sum(axis=0)), table)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, its posterior probability.

    The whole text counts. NULL, texts without letters and a model without
    languages give ``und`` with score 0; ties go to the first language by name.
    """
    def prepare():
        letters = read_letters(model.letters)
        buckets = len(model.log_prob)

        def predict(value: str | None) -> tuple[str, float]:
            counts = np.zeros(buckets, np.int64)
            for block in ngram_buckets(value or "", letters, buckets):
                counts += np.bincount(block, minlength=buckets)
            present = np.flatnonzero(counts)
            if not len(present) or not model.languages:
                return UNDETERMINED, 0.0
            scores = model.log_prior + counts[present] @ model.log_prob[present]
            best = int(np.argmax(scores))
            return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())

        def evaluate(texts: pa.Array) -> pa.Array:
            found = [predict(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])
        return evaluate

    return arrow_function("lang_pred string, score double", prepare)(text)
