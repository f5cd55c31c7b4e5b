"""Sets of whole-number keys as bitmaps, 64 keys to a row.

Surrogate keys are dense, so the keys that a column holds fit in a 64th of the
rows that a list of them takes. One pass over a table gives the sets of all its
key columns at once. Whether keys are missing or repeated then shows in the
words of the bitmaps, and single keys are listed only where a word gives cause to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def key_pairs(df: DataFrame, keys: dict[str, str]) -> DataFrame:
    """set_name and key for every row and every set; ``keys`` maps a set's name to its column."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("set_name"), F.col(column).cast("long").alias("key")) for name, column in keys.items()])))


def word_of(key: Column) -> Column:
    return F.shiftright(key, 6)


def has_bit(bits: Column, key: Column) -> Column:
    return F.call_function("shiftrightunsigned", bits, key.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1


def key_words(df: DataFrame, keys: dict[str, str]) -> DataFrame:
    """The key sets of a table: set_name, word, bits, and the rows that fall into the word. NULL keys have a NULL word."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63).cast("int"))
    return key_pairs(df, keys).groupBy("set_name", word_of(F.col("key")).alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("rows"))


def stored(words: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder for the steps that read them."""
    ensure_checkpoint_dir(words.sparkSession)
    return words.checkpoint()


#: Words that every task may hold at once: the sets of 64 million dense keys, some 40 MB.
SHARED_WORDS = 1 << 20


def shared(words: DataFrame) -> DataFrame:
    """Stored words, sent to every task unless they are too many, so that tables searched by them stay where they are."""
    return F.broadcast(words) if words.count() <= SHARED_WORDS else words


def in_set(df: DataFrame, key: str, words: DataFrame, set_name: str) -> DataFrame:
    """The rows of ``df`` whose key is in the set; columns unchanged."""
    held = words.filter(F.col("set_name") == set_name).select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    return df.join(held, (word_of(F.col(key).cast("long")) == F.col("_word")) & has_bit(F.col("_bits"), F.col(key).cast("long")), "left_semi")


def repeated_words(words: DataFrame) -> DataFrame:
    """The words that more rows fall into than they have keys, and those of NULL keys."""
    return words.filter(F.col("word").isNull() | (F.col("rows") > F.bit_count("bits")))


def missing_words(used: DataFrame, held: DataFrame) -> DataFrame:
    """Of the used sets, the words with keys that the held sets lack: set_name, word, and bits of the missing keys."""
    known = held.select("set_name", "word", F.col("bits").alias("_known"))
    missing = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("long"))))
    return used.join(known, ["set_name", "word"], "left").select("set_name", "word", missing.alias("bits")).filter("word IS NULL OR bits != 0")


def counts_in(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """How many pairs have each key of these words; NULL keys count where there is a NULL word."""
    chosen = words.select("set_name", F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    same = word_of(F.col("key")).eqNullSafe(F.col("_word")) & (F.col("key").isNull() | has_bit(F.col("_bits"), F.col("key")))
    return pairs.join(chosen.withColumnRenamed("set_name", "_set"), (F.col("set_name") == F.col("_set")) & same, "left_semi").groupBy(
        "set_name", "key").agg(F.count(F.lit(1)).alias("rows"))
