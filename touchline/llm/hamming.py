"""Links between 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import work_dir

#: A posting list up to this length is compared pair by pair; a longer one is
#: linked through shared neighbours instead, without pairs.
PAIRED_POSTINGS = 64

#: The groups into which the eight bytes are dealt, by the limit of differing bits.
BYTE_GROUPS = {0: (), 1: ((0, 1, 2), (3, 4, 5), (6, 7)), 2: ((0, 1), (2, 3), (4, 5), (6, 7))}


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct values of one column, ``fingerprint``. Fingerprints
    that differ in d bits share at least 8 - d of their eight positional bytes,
    and of d + 2 fixed groups of bytes at least two stay whole. The index therefore
    posts each fingerprint under every two byte groups; a posting under a single
    byte would hold 1/256 of all documents. Pairs that meet are tallied by shared
    positional bytes, kept from the guaranteed minimum on, and verified by their
    bits.
    """
    if max_bits not in BYTE_GROUPS:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    whole = [sum(255 << 8 * byte for byte in group) for group in BYTE_GROUPS[max_bits]]
    masks = [_signed(a | b) for a, b in combinations(whole, 2)]
    postings = prints.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("octets"))
        for i, m in enumerate(masks)])))
    # Nearly all posting lists hold one fingerprint or two, and the smallest and
    # largest are then the whole list. Stored as a table of known size, the few
    # longer lists can be sent to the postings instead of shuffling these again.
    folder = work_dir(prints.sparkSession, "postings")
    postings.groupBy("list", "octets").agg(
        F.count(F.lit(1)).alias("length"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("length > 1").write.parquet(folder)
    lists = prints.sparkSession.read.parquet(folder)
    shared = postings.join(lists.where("length > 2").select("list", "octets", "length"), ["list", "octets"]).checkpoint()
    short, long = (shared.where(F.col("length") <= PAIRED_POSTINGS), shared.where(F.col("length") > PAIRED_POSTINGS))
    met = lists.where("length = 2").select("a", "b").union(
        short.withColumnRenamed("fingerprint", "a").join(short.withColumnRenamed("fingerprint", "b"), ["list", "octets"])
        .where("a < b").select("a", "b"))
    return _verified(met, max_bits).union(_through_neighbours(long, masks, max_bits)).distinct()


def _signed(bits: int) -> int:
    """The BIGINT that has these 64 bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def _verified(pairs: DataFrame, max_bits: int) -> DataFrame:
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = reduce(lambda n, m: n + m, [
        (differing.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0).cast("int") for i in range(8)])
    return pairs.where(shared_bytes >= 8 - max_bits).where(F.bit_count(differing) <= max_bits)


def _through_neighbours(postings: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links inside long posting lists, without their pairs.

    Two fingerprints two bits apart (or one) both lie within one bit of a third
    value, so each is filed under itself and its one-bit neighbours. For a
    limit of one bit, it is filed under itself with one bit left out. At most
    33 fingerprints meet at such a value, and each is linked to the smallest.
    """
    def around(fp: Column, mask: int) -> Column:
        free = [_signed(1 << i) for i in range(64) if not mask >> i & 1]
        if max_bits == 2:
            return F.array(F.struct(F.lit(0).alias("out"), fp.alias("value")), *[
                F.struct(F.lit(0).alias("out"), fp.bitwiseXOR(F.lit(b)).alias("value")) for b in free])
        return F.array(*[F.struct(F.lit(i).alias("out"), fp.bitwiseAND(F.lit(~b)).alias("value"))
                         for i, b in enumerate(free)])

    meeting = reduce(DataFrame.union, [
        postings.where(F.col("list") == i).select(
            "list", "fingerprint", F.explode(around(F.col("fingerprint"), m)).alias("at"))
        for i, m in enumerate(masks)])
    smallest = F.min("fingerprint").over(Window.partitionBy("list", "at.out", "at.value"))
    return meeting.select(F.col("fingerprint").alias("a"), smallest.alias("b")).where("a != b")
