"""Near-duplicate lines: keep one occurrence of each."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import arrow_function
from touchline.llm.graph import connected_components
from touchline.session import checkpoint_root, shuffles_removed, work_dir

#: Smallest hashes kept of a line's pieces, each under a hash function of its own.
MINIMA = 32

#: A line is listed under this many keys, each made of three of its smallest hashes.
KEYS = 16

#: Lines up to this length are cut into three characters each, longer ones into pairs of words.
SHORT_LINE = 48

#: Lines up to this length can differ in one character at most, and are also listed without each of theirs.
ONE_EDIT = 9

#: Long lists are compared in blocks of about so many lines with each other.
PAIRED_LINES = 1024

#: Signs that do not count as part of a word.
SIGNS = ".,;:!?()[]{}\"'|*#_-"

#: Lines with fewer spaces than one in so many characters are cut like short ones, as scripts without spaces are.
FEWEST_SPACES = 24

#: Characters whose pieces are hashed at a time, which bounds the memory.
CHARACTERS_AT_ONCE = 1 << 17

_SIGN = np.isin(np.arange(128), [ord(c) for c in SIGNS])

#: Odd factors, one for each hash function.
_FACTORS = np.random.default_rng(1).integers(1 << 62, size=MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that occur earlier, exactly or nearly.

    Adds ``n_lines`` and ``n_removed`` in place of columns of these names; the text keeps its other lines as they
    were. Lines are compared in lower case without outer spaces. They link if
    their edit similarity (1 - distance / longer length) is at least
    ``similarity``, which is computed for lines that share one of their keys. The
    keys follow the share of equal pieces, so a pair with few equal pieces, such
    as one with a changed letter in every other word, can be missed. Of all lines connected by links, the first by document id
    and line number stays. Lines without words always stay. A NULL text stays
    NULL with 0 lines. Rows without an id are left as they are, and a row repeated
    under its id is treated like the first.
    """
    checkpoint_root(docs.sparkSession)
    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    with shuffles_removed(docs.sparkSession):
        classes = line_classes(known, "id", "text").checkpoint()
        groups = _similar_groups(classes, known, similarity).checkpoint()
    later = groups.where("node != component").select(F.col("node").alias("first"), F.lit(True).alias("later"))
    # Texts seen once and linked to nothing earlier have no line to remove.
    same = ["hash", "check"]
    repeated = (classes.join(later, "first", "left")
                .where("first != last OR later").select(*same, "first", F.coalesce("later", F.lit(False)).alias("later")))
    lines = _lines(known, "id", "text").select("line", *same)
    removed = (lines.join(repeated, same).where("later OR line != first")
               .groupBy(_document("line").alias("_id")).agg(F.collect_set(_number("line")).alias("_removed")))
    # As fields of one column, the documents' own columns meet no column added here.
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed", text_col)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{id_col}`").alias("id"),
                       F.col(f"`{text_col}`").alias("text"))
    kept = [F.col("row")[c].alias(c) for c in others]
    split = F.split("text", "\n")
    gone = F.coalesce("_removed", F.array().cast("array<int>"))
    left = F.filter(F.transform(split, lambda line, i: F.when(~F.array_contains(gone, i), line)),
                    lambda line: line.isNotNull())
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return rows.join(removed, F.col("id") == F.col("_id"), "left").select(
        *kept, text.alias(text_col), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.size(gone).alias("n_removed"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each line with words: ``line``, ``text``, ``hash``, ``check`` and ``length``.

    ``line`` is one number for document id and line number, in their order.
    ``hash`` and ``check`` stand for the text.
    """
    return (docs.select(F.col(f"`{id_col}`").alias("id"),
                        F.posexplode(F.split(F.lower(f"`{text_col}`"), "\n")).alias("number", "text"))
            .select(_line("id", "number").alias("line"), F.trim("text").alias("text")).where("text != ''")
            .select("line", "text", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check"),
                    F.length("text").alias("length")))


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each different line: ``hash``, ``check``, ``length``, ``keys``, ``first`` and ``last``.

    ``first`` and ``last`` are the places where it occurs; ``keys`` are those of ``line_keys``.
    """
    # Equal lines have equal keys, so one aggregate finds the different lines.
    own = ["hash", "check", "length", "keys"]
    return (_lines(docs, id_col, text_col).withColumn("keys", arrow_function("array<bigint>", lambda: line_keys)("text"))
            .groupBy(*own).agg(F.min("line").alias("first"), F.max("line").alias("last")))


def line_keys(texts: pa.Array) -> pa.Array:
    """Keys under which each line is listed.

    Two lines share each of their ``KEYS`` with the third power of their share of
    equal pieces. Lines near ``SHORT_LINE`` have keys for either kind of pieces,
    as the other line may be on the other side.
    """
    lines = texts.to_pylist()
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    words = np.fromiter((line.count(" ") + 1 for line in lines), np.int64, len(lines)) * FEWEST_SPACES >= lengths
    owners, keys = [], []
    for cut, chosen in ((_word_pairs, words & (lengths * 5 >= SHORT_LINE * 4)), (_threes, ~words | (lengths <= SHORT_LINE))):
        own = np.flatnonzero(chosen)
        blocks = np.cumsum(lengths[own]) // CHARACTERS_AT_ONCE
        for some in np.split(own, np.flatnonzero(np.diff(blocks)) + 1):
            if some.size:
                owners.append(np.repeat(some, KEYS))
                keys.append(_smallest(*cut([lines[i] for i in some])))
    for i in np.flatnonzero(lengths <= ONE_EDIT):
        line = lines[i]
        without = {line, *(line[:at] + line[at + 1:] for at in range(len(line)))}
        owners.append(np.full(len(without), i))
        keys.append(np.fromiter((xxhash.xxh64_intdigest(x.encode()) for x in without), np.uint64, len(without)))
    if not owners:
        return pa.array([[]] * len(lines), pa.list_(pa.int64()))
    owner, key = np.concatenate(owners), np.concatenate(keys).view(np.int64)
    ends = np.cumsum(np.bincount(owner, minlength=len(lines)))
    # Sorted keys make equal lines equal whatever batch they come in.
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(key[np.lexsort((key, owner))]))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _characters(lines: list[str], end: str) -> np.ndarray:
    return np.frombuffer((end.join(lines) + end).encode("utf-32-le"), np.uint32)


def _word_pairs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the next one, and where those of each line start."""
    code = _characters(lines, "\n")
    code = code[~_SIGN[np.minimum(code, 127)]]
    ends = np.flatnonzero((code == ord(" ")) | (code == ord("\n")))
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts + 1
    powers = np.multiply.accumulate(np.full(sizes.max(), _FACTORS[0]))
    values = _mixed(code.astype(np.uint64)) * powers[np.arange(code.size) - np.repeat(starts, sizes)]
    values[ends] = 0
    word = _mixed(np.add.reduceat(values, starts))
    following = np.append(word[1:], np.uint64(0))
    last = code[ends] == ord("\n")
    following[last] = 0
    return _mixed(word * _FACTORS[1] + following), np.append(0, np.flatnonzero(last)[:-1] + 1)


def _threes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every three characters in a row, and where those of each line start."""
    code = _characters(lines, "\n\n").astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    pieces = np.maximum(lengths - 2, 1)
    starts = np.cumsum(pieces) - pieces
    at = np.arange(pieces.sum()) + np.repeat(np.cumsum(lengths + 2) - lengths - 2 - starts, pieces)
    return _mixed((code[at] << np.uint64(42)) | (code[at + 1] << np.uint64(21)) | code[at + 2]), starts


def _smallest(pieces: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of each line, made of its pieces' smallest hashes."""
    # Pieces of empty words are 0, the smallest hash under every function, so all lines with one would share all keys.
    pieces = np.where(pieces == 0, _FACTORS[0], pieces)
    low = [np.minimum.reduceat(pieces * factor, starts) for factor in _FACTORS]
    keys = [_mixed(_mixed(_mixed(low[2 * k % MINIMA] + np.uint64(k)) + low[(2 * k + 1) % MINIMA]) + low[(2 * k + 7) % MINIMA])
            for k in range(KEYS)]
    return np.column_stack(keys).reshape(-1)


def _line(document: str, number: str) -> Column:
    return (F.col(document).cast("decimal(20,0)") * F.lit(1 << 31) + F.col(number)).cast("decimal(38,0)")


def _number(line: str) -> Column:
    return F.pmod(F.col(line), F.lit(1 << 31)).cast("int")


def _document(line: str) -> Column:
    return ((F.col(line) - _number(line)) / F.lit(1 << 31)).cast("bigint")


def _similar_groups(classes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of the first lines of different texts that share a key and are similar.

    Each line is first compared with two lines of its lists, which settles lists of
    up to three lines and those of one group. In the others, all lines that are not yet in
    one group are compared.
    """
    spark = classes.sparkSession
    postings = classes.select("hash", F.explode("keys").alias("key"))
    # Nearly all lists hold one line or two. Stored as a table of known size, the few
    # longer lists can be sent to the postings instead of shuffling these again.
    folder = work_dir(spark, "lines")
    postings.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("hash").alias("a"), F.max("hash").alias("b")).where(
        "size > 1").write.parquet(folder)
    lists = spark.read.parquet(folder)
    members = postings.join(lists.where("size > 2"), "key").checkpoint()
    pairs = lists.select("a", "b").union(members.select("hash", F.explode(F.array("a", "b")))).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    firsts = classes.select("hash", F.col("first").alias("line"), "length")
    for end in ("a", "b"):
        pairs = pairs.join(firsts.select(F.col("hash").alias(end), F.col("line").alias(f"{end}_line"),
                                         F.col("length").alias(f"{end}_length")), end)
    pairs = pairs.where(_similar_length("a_length", "b_length", similarity)).select(
        F.col("a_line").alias("a"), F.col("b_line").alias("b")).checkpoint()
    groups = connected_components(_similar(pairs, docs, similarity), "a", "b").checkpoint()
    left = _pairs_between_groups(members.where("size > 3").select("key", "size", "hash").join(firsts, "hash"), groups,
                                 similarity).checkpoint()
    if left.isEmpty():
        return groups
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_similar(left, docs, similarity))
    return connected_components(links, "a", "b")


def _similar_length(a: str, b: str, similarity: float) -> Column:
    longer, shorter = F.greatest(a, b), F.least(a, b)
    return longer - shorter <= longer * (1 - similarity) + 1e-9


def _pairs_between_groups(members: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs of lines that share a list but no group, and are similar in length."""
    members = members.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn(
        "group", F.coalesce("component", "line"))
    several = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    # Every two blocks of a list meet in a place of their own, so no task has to pair a whole list.
    blocks = F.ceil(F.col("size") / PAIRED_LINES).cast("int")
    members = members.join(several.select("key"), "key").select(
        "key", "line", "length", "group", blocks.alias("blocks"), F.pmod("hash", blocks).cast("int").alias("block")).checkpoint()
    a = members.select("key", F.col("line").alias("a"), F.col("length").alias("a_length"), F.col("group").alias("a_group"),
                       F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    b = members.select("key", F.col("line").alias("b"), F.col("length").alias("b_length"), F.col("group").alias("b_group"),
                       F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    # Few rows make many pairs, so the tasks are not to be merged by the size of their input.
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (side.repartition(parts, "key", "i", "j") for side in (a, b))
    return (a.join(b, ["key", "i", "j"]).where("a_group != b_group AND (i < j OR a < b)")
            .where(_similar_length("a_length", "b_length", similarity))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _similar(links: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The links whose lines have at least the given edit similarity."""
    ends = links.select(F.col("a").alias("line")).union(links.select("b")).distinct()
    wanted = ends.groupBy(_document("line").alias("_id")).agg(F.collect_list(_number("line")).alias("_numbers"))
    texts = (docs.join(wanted, F.col("id") == F.col("_id"))
             .select("_id", F.split(F.lower("text"), "\n").alias("_lines"),
                     F.explode("_numbers").alias("_number"))
             .select(_line("_id", "_number").alias("line"), F.trim(F.get("_lines", F.col("_number"))).alias("text")))
    texts = texts.checkpoint()
    both = (links.join(texts.select(F.col("line").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("y")), "b"))
    return both.where(F.arrow_udf(_near(similarity), "boolean")("x", "y")).select("a", "b")


def _near(similarity: float) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def near(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([within_distance(a, b, int(max(len(a), len(b)) * (1 - similarity) + 1e-9))
                         for a, b in zip(x.to_pylist(), y.to_pylist(), strict=True)], pa.bool_())
    return near


def within_distance(x: str, y: str, most: int) -> bool:
    """Whether at most ``most`` edits of single characters turn ``x`` into ``y``.

    Equal ends are left out. For the rest, the differences between neighbours in a column of
    the table of distances are kept as bits of whole numbers, so a column takes a few operations (Myers, 1999).
    """
    start = _equal_characters(x, y, lambda text, low, high: text[low:high])
    x, y = x[start:], y[start:]
    end = _equal_characters(x, y, lambda text, low, high: text[len(text) - high:len(text) - low])
    x, y = sorted((x[:len(x) - end], y[:len(y) - end]), key=len)
    if len(y) <= most or len(y) - len(x) > most:
        return len(y) <= most
    places: dict[str, int] = {}
    for i, c in enumerate(y):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(y)) - 1, 1 << (len(y) - 1)
    up, down, distance = every, 0, len(y)
    # Each character still to come can lower the distance by one.
    most += len(x)
    for c in x:
        equal = places.get(c, 0)
        across = ((equal & up) + up ^ up) | equal
        more, less = down | every & ~(across | up), up & across
        most -= 1
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
        if distance > most:
            return False
        more = more << 1 | 1
        up, down = (less << 1 | ~(equal | down | more)) & every, more & (equal | down) & every
    return True


def _equal_characters(x: str, y: str, part: Callable[[str, int, int], str]) -> int:
    """Number of equal characters from the end at which ``part`` counts."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if part(x, low, middle) == part(y, low, middle):
            low = middle
        else:
            high = middle - 1
    return low
