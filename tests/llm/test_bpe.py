import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from rows import TEXTS, documents, empty

from touchline.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, [*TEXTS, "a longer text, whole. " * 50_000, "<|endoftext|> is text", "ab" * 3000, "  \n\n  x\t\t", "=" * 999])
    rows = docs.select("text", bpe.encode("text", ranks).alias("ids")).select(
        "text", "ids", bpe.decode("ids", ranks).alias("decoded"), bpe.token_count("ids").alias("n")).collect()
    for row in rows:
        want = library.encode_ordinary(row.text or "")
        assert memoryview(bytes(row.ids)).cast("I").tolist() == want
        assert row.n == len(want)
        assert bytes(row.decoded) == (row.text or "").encode()


def plain_merges(piece, ranks):
    tokens = [piece[i:i + 1] for i in range(len(piece))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)) if a + b in ranks]:
        i = min(pairs)[1]
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[t] for t in tokens]


def test_merges_take_the_lowest_rank_and_then_the_leftmost_pair():
    pick = random.Random(3)
    for _ in range(300):
        tokens = {bytes(pick.choices(b"abc", k=pick.randrange(2, 6))) for _ in range(25)}
        numbers = pick.sample(range(3, 60_000), len(tokens))
        ranks = {b"a": 0, b"b": 1, b"c": 2} | dict(zip(sorted(tokens), numbers, strict=True))
        piece = bytes(pick.choices(b"abc", k=40))
        assert bpe.encode_piece(piece, ranks) == plain_merges(piece, ranks)


def test_many_pieces_are_merged_together_as_each_alone(monkeypatch):
    pick = random.Random(4)
    for _ in range(30):
        tokens = {bytes(pick.choices(b"abc", k=pick.randrange(2, 6))) for _ in range(25)}
        ranks = {b"a": 0, b"b": 1, b"c": 2} | dict(zip(sorted(tokens), pick.sample(range(3, 60_000), len(tokens)), strict=True))
        pieces = {bytes(pick.choices(b"abc", k=pick.randrange(1, 40))).decode() for _ in range(200)}
        texts = [[piece for piece in pieces if piece.encode() not in ranks], []]
        want = [b"".join(r.to_bytes(4, "little") for piece in text for r in plain_merges(piece.encode(), ranks)) for text in texts]
        with monkeypatch.context() as patch:
            patch.setattr(bpe, "encode_piece", None)
            assert bpe._Pieces(ranks).joined(texts) == want


def test_remembered_pieces_take_little_memory():
    pieces = bpe._Pieces({str(i).encode(): i for i in range(350_000)})
    tracemalloc.start()
    for i in range(350_000):
        assert pieces[str(i)] == i.to_bytes(4, "little")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25_000_000


def test_results_of_a_batch_leave_in_small_parts(ranks, monkeypatch):
    # A column function is replaced by the function over batches that Spark would run.
    monkeypatch.setattr(F, "arrow_udf", lambda run, result: lambda column: run)
    texts = [f"{i} some words of a text " * 200 for i in range(1000)]
    ids = list(bpe.encode("text", ranks)(iter([pa.array(texts)])))
    decoded = list(bpe.decode("ids", ranks)(iter([pa.concat_arrays(ids)])))
    assert pa.concat_arrays(decoded).to_pylist() == [text.encode() for text in texts]
    for parts in (ids, decoded):
        assert max(part.nbytes for part in parts) * 8 < sum(part.nbytes for part in parts)


def test_empty_table(spark, ranks):
    assert empty(spark).select(bpe.decode(bpe.encode(F.col("text"), ranks), ranks)).collect() == []
