"""Repeated lines across documents, exact or with a few words changed.

A line repeats an earlier one (by ``doc_id``, then line number) if replacing, adding or removing
one word for each ``LEAST_WORDS`` words of the shorter line makes them equal.

Such lines are found by neighbouring words. A changed word touches two pairs of neighbours at most,
so with ``n`` changes two lines have all but ``2 n`` of their pairs in common. Each line gives the
first ``3 n + 2`` of its pairs in an order that all lines share, long pairs first, as they are rare.
Two alike lines then have one of their rarest ``2 n + 1`` of these in common (a few more where the
lines differ in length), so a line with enough pairs of its own is never looked up at all.

Where many lines share a pair, such as a passage that is often quoted, these lines are matched
again by their rarest words: with ``n`` changes, two lines have one of their ``n + 1`` rarest words
in common. Lines with more words of their own than changes allowed then never meet by the passage.
Everything runs in built-in functions. Equal lines are looked up once, under a hash of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenledger.llm.repeat_filter import mark_repeats, repeat_filter
from tokenledger.llm.texts import WORD_GAP, whole_text, with_value
from tokenledger.sources.tables import fresh_dir

#: So many words allow one change. Shorter lines are compared exactly: one word is too large a part.
LEAST_WORDS = 8
#: Lines that share a pair of words with more lines than this are matched by their rarest words.
CROWD = 16
#: Where a line stands. ``version``, a hash of the whole text, tells rows under one id apart.
PLACE = ["doc_id", "version", "line_no"]


class _WorkTables:
    """Tables written to a new part of the shared work folder, and deleted when the work ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_dir(spark, "lines")

    def __enter__(self) -> _WorkTables:
        return self

    def __exit__(self, *error) -> None:
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        at.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written and read back."""
        return _stored(rows, f"{self.folder}/{name}")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    rows.write.parquet(path)
    # Spark deletes the shuffle files of finished steps only after a collection in its driver,
    # which may take longer to come than this job takes to fill the disks.
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``line_no`` (from 0) and ``line``, for each line that isn't blank."""
    split = F.split(whole_text(F.col("text")), "\n")
    version = F.xxhash64("text").alias("version")
    lines = docs.select("doc_id", version, F.posexplode(split).alias("line_no", "line"))
    return lines.where(F.trim("line") != "")


def _line_words(line: Column) -> Column:
    """The words of a line, none for a line of white space."""
    # Cutting at single spaces is several times faster than at a pattern, and enough for most lines.
    cut = F.when(line.rlike(r"[\x09-\x0D]"), F.split(line, WORD_GAP)).otherwise(F.split(line, " "))
    return F.array_remove(cut, "")


def _word_pairs(words: Column) -> Column:
    """The different pairs of neighbouring words, as numbers that are smaller for longer pairs.

    The length fills the upper two bytes, which many numbers then share, so that they pack well.
    """

    def number(a: Column, b: Column) -> Column:
        length = (-F.octet_length(a) - F.octet_length(b)).cast("long")
        pair = F.shiftleft(length, 48).bitwiseXOR(F.shiftrightunsigned(F.xxhash64(a, b), 16))
        # Numbers that are never null are sorted without an object for each.
        return F.coalesce(pair, F.lit(0).cast("long"))

    rest = F.size(words) - 1
    return F.array_distinct(F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), number))


def _pair_keys(lines: DataFrame) -> DataFrame:
    """``place``, ``count`` and ``key`` for the pairs that each line must be looked up by.

    ``place`` is the hash of the line's text here. Pairs of one text only are left out.
    """
    count = F.size("words")
    most = lambda count: (3 * F.floor(count / LEAST_WORDS) + 2).cast("int")
    first = F.slice(F.sort_array(_word_pairs(F.col("words"))), 1, most(count))
    given = lines.select(F.xxhash64("line").alias("place"), _line_words(F.col("line")).alias("words")).select(
        "place", F.struct(count.alias("count"), F.when(count >= LEAST_WORDS, first).alias("keys")).alias("of")
    )
    # The number of words travels with that of pairs short of the most, which is mostly zero. It comes
    # first, and next to other zeros, so that it packs well.
    sizes = F.shiftleft(F.col("of.count").cast("long"), 32) + most(F.col("of.count")) - F.size("of.keys")
    found = given.select(sizes.alias("sizes"), "place", F.explode("of.keys").alias("key"))

    by_key = Window.partitionBy("key")
    shared = (
        found.withColumns(
            {
                "least": F.min("place").over(by_key),
                "most": F.max("place").over(by_key),
                "size": F.count(F.lit(1)).over(by_key),
            }
        )
        .where("least <> most")
        .select("sizes", "size", "place", "key")
        .distinct()
    )
    # Pairs of one text only are its rarest, so they count as the first ones.
    place = Window.partitionBy("place")
    count = F.shiftright("sizes", 32).cast("int")
    own = most(count) - F.col("sizes").bitwiseAND(F.lit(0xFFFFFFFF)) - F.count(F.lit(1)).over(place)
    rank = own + F.row_number().over(place.orderBy("size", "key"))
    changes = F.floor(count / LEAST_WORDS)
    # An alike line may be longer by a word for each change allowed, and so allow more changes.
    share = 2 * changes + 1 + F.ceil(changes / LEAST_WORDS)
    ranked = shared.select("place", count.alias("count"), "key", rank.alias("rank"), share.alias("share"))
    return ranked.where("rank <= share").select("place", "count", "key")


def _coded(words: Column, bits: int) -> Column:
    """The words as one character each, taken from 19 bits of their hashes."""
    character = lambda w: F.lit(0x10000) + F.shiftrightunsigned(F.xxhash64(w), bits).bitwiseAND(
        F.lit(0x7FFFF)
    )
    # Each is a number of five hexadecimal digits, and a character has eight.
    digits = F.array_join(F.transform(words, lambda w: F.hex(character(w))), "000")
    return F.decode(F.unhex(F.concat(F.lit("000"), digits)), "UTF-32")


def _coded_texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line``, its first ``place``, and its words in two codes, for the ``wanted`` hashes of lines.

    Two words that share a character in one code have different ones in the other. A few lines
    that aren't wanted may come too.
    """
    hashed = lines.withColumn("hash", F.xxhash64("line"))
    found = mark_repeats(hashed, "hash", repeat_filter(wanted, "hash", 1), "again").where("again")
    words = found.select("hash", F.struct(*PLACE).alias("place"), _line_words(F.col("line")).alias("words"))
    codes = words.select(
        "hash",
        F.struct("place", _coded(F.col("words"), 0).alias("a"), _coded(F.col("words"), 32).alias("b")).alias("text"),
    )
    return codes.groupBy(F.col("hash").alias("line")).agg(F.min("text").alias("text")).select("line", "text.*")


def _few_changes(pairs: DataFrame, texts: DataFrame, by: str) -> DataFrame:
    """``place`` and ``keep``, the earlier one, for those ``pairs`` (``place``, ``keep``, both values of
    ``texts``' column ``by``) whose lines differ in no more words than allowed."""
    own = texts.select(F.col(by).alias("place"), F.struct("place", "a", "b").alias("x"))
    other = own.toDF("keep", "y")
    both = pairs.join(own, "place").join(other, "keep")
    most = F.floor(F.least(F.length("x.a"), F.length("y.a")) / LEAST_WORDS).cast("int")
    changes = lambda code: F.call_function("levenshtein", F.col(f"x.{code}"), F.col(f"y.{code}"), most)
    return both.where((changes("a") >= 0) & (changes("b") >= 0)).select(
        F.greatest("x.place", "y.place").alias("place"), F.least("x.place", "y.place").alias("keep")
    )


def _sharing(members: DataFrame, others: DataFrame) -> DataFrame:
    """Each of ``members`` as ``place`` with each earlier one of ``others`` that has its ``key``,
    unless their numbers of words differ by more than the changes allowed."""
    earlier = others.select("key", F.col("place").alias("keep"), F.col("count").alias("keep_count"))
    most = F.floor(F.least("count", "keep_count") / LEAST_WORDS)
    return (
        members.join(earlier.hint("merge"), "key")
        .where((F.col("keep") < F.col("place")) & (F.abs(F.col("count") - F.col("keep_count")) <= most))
        .select("place", "keep")
        .distinct()
    )


def _rarest_words(texts: DataFrame) -> DataFrame:
    """``place``, ``count`` and ``key`` for the words that each text must be looked up by if those
    that the fewest of ``texts`` have come first; without the words of one text only."""
    count = F.size("words")
    found = texts.select(
        "place",
        count.alias("count"),
        (F.floor(count / LEAST_WORDS) + 1).alias("share"),
        F.explode(F.transform(F.array_distinct("words"), lambda w: F.xxhash64(w))).alias("key"),
    )
    sizes = found.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("size", "key"))
    ranked = found.join(sizes.hint("merge"), "key").withColumn("rank", rank)
    return ranked.where("rank <= share AND size > 1").select("place", "count", "key")


def _some_words_apart(lines: DataFrame, work: _WorkTables) -> DataFrame:
    """``place`` and ``keep``: the first of equal ``lines``, with an earlier line that it repeats with
    a few words changed."""
    members = work.stored(_pair_keys(lines), "members")
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowds = sizes.where(F.col("size") > CROWD)
    few = members.join(sizes.where(F.col("size") <= CROWD).hint("merge"), "key")
    alike = work.stored(_sharing(few, few), "pairs")
    crowded = members.join(crowds.hint("merge"), "key").select("place").distinct()
    crowded = work.stored(crowded, "crowded")

    # Only lines that may be alike are read again with their words.
    found = alike.select("place").union(alike.select("keep")).union(crowded).toDF("hash")
    texts = work.stored(_coded_texts(lines, found), "texts")
    near = work.stored(_few_changes(alike, texts, "line"), "near")

    both = F.zip_with(F.split("a", ""), F.split("b", ""), lambda a, b: F.concat(a, b))
    texts = work.stored(texts.join(crowded.toDF("line"), "line", "left_semi"), "crowd-texts")
    rarest = work.stored(_rarest_words(texts.select("place", both.alias("words"))), "rarest")
    # Most lines of a crowd are like its first one; only the others are compared with all.
    firsts = rarest.groupBy("key").agg(F.min(F.struct("place", "count")).alias("first"))
    # Lines that are known to repeat an earlier one need no other.
    others = rarest.join(near.select("place").distinct(), "place", "left_anti")
    like_first = _sharing(others, firsts.select("key", "first.*"))
    like_first = work.stored(_few_changes(like_first, texts, "place"), "like-first")
    others = others.join(like_first.select("place").distinct(), "place", "left_anti")
    rest = _few_changes(_sharing(others, rarest), texts, "place")
    return near.unionByName(like_first).unionByName(rest)


def _exact_copies(lines: DataFrame, work: _WorkTables) -> DataFrame:
    """``place`` and ``keep``: lines equal to an earlier one, and the first of these."""
    hashed = lines.select(
        F.struct(*PLACE).alias("place"),
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit(7), "line").alias("check"),
    )
    hashed = work.stored(hashed, "hashes")
    again = mark_repeats(hashed, "hash", repeat_filter(hashed, "hash"), "again").where("again")
    firsts = again.groupBy("hash", "check").agg(F.min("place").alias("keep"))
    return again.join(firsts.hint("merge"), ["hash", "check"]).where("place <> keep").select("place", "keep")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one.

    Returns ``doc_id``, ``version``, ``line_no``, ``keep_doc_id``, ``keep_line_no`` (the earlier
    line, which may repeat a still earlier one) and ``exact``. Blank lines never count. Equal rows
    under one id have the same places, so none of their lines repeats the other's; different texts
    under one id are told apart by ``version``, a hash of the text, and come in its order.
    """
    spark, lines = docs.sparkSession, text_lines(docs)
    with _WorkTables(spark) as work:
        near = _some_words_apart(lines, work).groupBy("place").agg(F.min("keep").alias("keep"))
        found = _exact_copies(lines, work).withColumn("exact", F.lit(True)).unionByName(
            near.withColumn("exact", F.lit(False))
        )
        rows = found.select(
            "place.*",
            F.col("keep.doc_id").alias("keep_doc_id"),
            F.col("keep.line_no").alias("keep_line_no"),
            "exact",
        )
        return _stored(rows, fresh_dir(spark, "repeated-lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` lacking its repeated lines, and ``dropped_lines``, their numbers.

    Every row and column of ``docs`` stays, but for an earlier ``dropped_lines``; a text of which no
    line is left becomes empty. A null text stays null, and an empty table stays empty.
    """
    dropped = (
        repeated_lines(docs)
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("line_no")).alias("cuts"))
        .select(F.struct("doc_id", "version").alias("of"), "cuts")
    )

    def kept(parts: Column) -> Column:
        """The lines between dropped ones, as one array for each stretch."""
        lines, cuts = parts["lines"], parts["cuts"]
        stretch = lambda i: F.slice(lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1)
        return F.transform(F.sequence(F.lit(0), F.size(cuts) - 2), stretch)

    # The table's own columns travel in one struct, so that no name can clash with those added.
    row, columns = F.col("row"), [c for c in docs.columns if c != "dropped_lines"]
    own = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"),
        F.struct(*[docs[c] for c in columns]).alias("row"),
    )
    lines = F.split(row["text"], "\n")
    cuts = F.concat(F.array(F.lit(-1)), "cuts", F.array(F.size(lines)))
    parts = F.struct(lines.alias("lines"), cuts.alias("cuts"))
    text = F.when(F.col("cuts").isNotNull(), F.array_join(F.flatten(with_value(parts, kept)), "\n"))
    return own.join(dropped, F.col("document").eqNullSafe(F.col("of")), "left").select(
        *[
            F.coalesce(text, row["text"]).alias(c) if c == "text" else row[c].alias(c)
            for c in columns
        ],
        F.coalesce("cuts", F.array().cast("array<int>")).alias("dropped_lines"),
    )
