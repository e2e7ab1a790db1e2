"""Grouping spelling variants through a reduced alphabet.

Every letter of a word is mapped to one of a few symbols. Words that differ by
one letter have reduced forms that differ by one symbol at most, so all edits
of a reduced word are few enough to be written out and looked up among the
reduced vocabulary. What meets there is compared letter by letter. Words are
counted before anything is joined; from then on the work depends on the size
of the vocabulary, not of the corpus.
"""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
RUN = "[A-Za-zÀ-ÿ]+"
SYMBOLS = "abcdefgh"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent a word must be to be taken for another's form.
DOMINANCE = 5
#: Words whose edits are written out in one task.
TASK_WORDS = 20_000
#: One in so many words of a document loses a letter.
SLIP = 199


def reduced(word: Column) -> Column:
    """``word`` with every letter replaced by one of ``SYMBOLS``, other characters by the first.

    Symbols are dealt to the letters in turn, which parts the common ones.
    """
    symbols = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def one_edit_away(word: str) -> set[str]:
    """``word`` and all strings made from it by one inserted, deleted or replaced symbol."""
    found = {word}
    for at in range(len(word) + 1):
        head, tail = word[:at], word[at:]
        found.add(head + tail[1:])
        found.update(head + symbol + rest for symbol in SYMBOLS for rest in (tail, tail[1:]))
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(words: pd.Series) -> pd.Series:
    return words.map(lambda word: list(one_edit_away(word)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) one edit apart, both ways round.

    Words must be distinct and not null.
    """
    keyed = words.withColumn("key", reduced(F.col("word")))
    tasks = 1 + words.count() // TASK_WORDS
    meeting = keyed.repartition(tasks, "word").select("word", "n", F.explode(_edits("key")).alias("key"))
    known = keyed.withColumnsRenamed({"word": "near", "n": "near_n"})
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    return meeting.join(known, "key").where(close).drop("key")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``words`` (word, n) with their usual spelling.

    Adds ``n_near``, the number of words one edit apart; ``form``, the most
    frequent of them (ties: the first in code point order) if at least
    ``dominance`` (2 or more) times as frequent as the word, with its count
    ``form_n``; and ``root``, the last word reached by going from form to
    form, or the word itself. Null words are left out and repeated ones add up.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    near = stored(near.select("word", "n_near", F.when(form_n >= dominance * F.col("n"), F.struct(F.col("best.form").alias("form"), form_n.alias("form_n"))).alias("to")), "near-words")
    forms = near.where("to IS NOT NULL").select("word", F.col("to.form").alias("root"))
    # Each round doubles the steps taken; counts grow at every step, so there are few.
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return (
        words.join(near, "word", "left").join(forms, "word", "left")
        .select(
            "word", F.col("to.form").alias("form"), F.coalesce("root", "word").alias("root"),
            "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("to.form_n").alias("form_n"),
        )
    )


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in column ``word`` that are long and frequent enough."""
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def group_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual spellings of all frequent words of ``documents``.

    So that variants exist, one in 199 words loses a letter, chosen by a
    checksum of document and word. Only A-Z are lower-cased. Null texts have
    no words, and a null doc_id counts as empty text.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = read_table(spark, tables_dir, "documents").select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(RUN), 0)).alias("run"))
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run"))
    at = F.pmod(F.col("checksum"), F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.withColumn("checksum", checksum).select(F.when(F.col("checksum") % SLIP == 0, short).otherwise(F.col("run")).alias("word"))
    return group_variants(count_words(words))
