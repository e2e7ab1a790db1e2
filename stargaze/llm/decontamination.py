"""Benchmark decontamination with Wu-Manber multi-pattern search over words.

The patterns are all runs of ``window`` consecutive words of the benchmark
items. The search looks at the last two words under each pattern's possible
end. A shift table tells from such a pair how many positions no pattern can
end at, and most pairs skip nearly a whole window. Where the shift is zero,
the hash of the window picks the patterns to compare with, and comparing words
in full confirms an occurrence.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm.batches import annotate
from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

#: Benchmark text searched for in one pass over the documents, in bytes.
PASS_BYTES = 16 << 20
WINDOW = 10

#: Digits, a-z and bytes of non-ASCII characters make words; A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, lower-cased letters and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its start."""
    runs = zip(*(itertools.islice(words, first, None) for first in range(length)))
    return np.fromiter(map(hash, runs), np.int64)


class WordSearch:
    """Finds the runs of ``length`` words of some items in documents.

    Kept in flat arrays: the items' words as numbers, the shift by hashed pair
    of words (pairs that share a slot share the smaller shift), and the
    different runs by their hash, each with the items that hold it.
    """

    def __init__(self, length: int, items: dict[int, list[bytes]]) -> None:
        self.length = length
        self.block = min(2, length)
        self.skip = min(length - self.block + 1, 255)
        every = list(itertools.chain.from_iterable(items.values()))
        number: dict[bytes, int] = {}
        self.words = np.fromiter((number.setdefault(word, len(number)) for word in every), np.int32, len(every))
        self.vocabulary = list(number)
        sizes = np.array([len(words) for words in items.values()])
        place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = np.repeat(sizes, sizes) - place

        self.mask = (1 << (4 * len(every)).bit_length()) - 1
        pairs = np.flatnonzero(left >= self.block)
        to_end = np.clip(length - self.block - place[pairs], 0, self.skip).astype(np.uint8)
        shift = np.full(self.mask + 1, self.skip, np.uint8)
        np.minimum.at(shift, run_hashes(every, self.block)[pairs] & self.mask, to_end)
        self.shift = shift.tobytes()

        starts = np.flatnonzero(left >= length).astype(np.int32)
        hashes = run_hashes(every, length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        new = np.ones(len(starts), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        for k in range(length):
            new[1:] |= self.words[starts[1:] + k] != self.words[starts[:-1] + k]
        self.first = np.flatnonzero(new)
        self.hashes, self.starts = hashes[self.first], starts[self.first]
        self.items = np.repeat(np.array(list(items), np.int32), sizes)[starts]
        self.first = np.append(self.first, len(starts))

    def find(self, words: list[bytes]) -> Iterable[tuple[int, int, np.ndarray]]:
        """(start, end, items) of every occurrence, by end."""
        shift, mask, block, length = self.shift, self.mask, self.block, self.length
        ends = []
        end = length
        while end <= len(words):
            jump = shift[hash(tuple(words[end - block : end])) & mask]
            if jump:
                end += jump
            else:
                ends.append(end)
                end += 1
        wanted = np.fromiter((hash(tuple(words[end - length : end])) for end in ends), np.int64, len(ends))
        low, high = np.searchsorted(self.hashes, wanted), np.searchsorted(self.hashes, wanted, "right")
        for k in np.flatnonzero(low < high).tolist():
            run = words[ends[k] - length : ends[k]]
            for at in range(low[k], high[k]):
                start = self.starts[at]
                if [self.vocabulary[word] for word in self.words[start : start + length]] == run:
                    yield ends[k] - length, ends[k], self.items[self.first[at] : self.first[at + 1]]


def searches_for(items: list[tuple[int, str | None]], window: int) -> list[WordSearch]:
    """One search per run length; an item shorter than the window is one run."""
    by_length: dict[int, dict[int, list[bytes]]] = {}
    once: dict[bytes, bytes] = {}  # equal words share their memory
    for item, text in items:
        words = [once.setdefault(word, word) for word in words_of(text)]
        if words:
            by_length.setdefault(min(window, len(words)), {})[item] = words
    return [WordSearch(length, chosen) for length, chosen in by_length.items()]


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges as disjoint ones in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the benchmark text found in column ``text``.

    Adds ``n_words``, ``leaks`` (disjoint ranges of word positions inside any
    occurrence of a window) and ``leaked_items`` (ids, as strings, of the items
    whose windows occur). Texts without words, on either side, match nothing;
    an item without an id still marks words. The benchmark is searched for in
    passes of about ``PASS_BYTES`` of text, so its size is not limited by
    memory; each further pass writes the documents once more. ``keep`` names the columns of ``docs`` to return.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = docs.drop("n_words", "leaks", "leaked_items")
    keep = found.columns if keep is None else keep
    for k in range(passes):
        if k:  # each pass in workers of its own, so that only one part is in memory
            found = stored(found, "leaks")
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        names = [row["item_id"] for row in chosen]
        part = spark.sparkContext.broadcast({"texts": list(enumerate(row["text"] for row in chosen))})

        def start(part=part, names=names):
            held = part.value  # a worker keeps it from task to task, and so the searches
            if "searches" not in held:
                held["searches"] = searches_for(held.pop("texts"), window)
            searches = held["searches"]

            def process(texts):
                columns = [], [], []
                for text in texts:
                    words, items, ranges = words_of(text), [np.zeros(0, np.int32)], []
                    for search in searches:
                        for first, end, which in search.find(words):
                            ranges.append((first, end))
                            items.append(which)
                    columns[0].append(len(words))
                    columns[1].append([{"start": a, "end": b} for a, b in merged(ranges)])
                    columns[2].append(sorted({names[i] for i in np.unique(np.concatenate(items))} - {None}))
                return columns

            return process

        last = k == passes - 1
        before = [c for c in found.columns if c.startswith("__leak")]
        found = annotate(
            found,
            f"n_words bigint, __leaks{k} array<struct<start: bigint, `end`: bigint>>, __leaked{k} array<string>",
            start,
            keep=[*keep, *before] if last else [*dict.fromkeys([*keep, "text"]), *before],
        )
    ranges = F.array_sort(F.flatten(F.array(*[f"__leaks{k}" for k in range(passes)])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"__leaked{k}" for k in range(passes)]))))
    return found.select(*[f"`{c}`" for c in keep], "n_words", _disjoint(ranges).alias("leaks"), items.alias("leaked_items"))


def _disjoint(ranges):
    """Sorted ranges with the part that earlier ones cover cut off."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.slice(ranges, 1, 0).alias("out"))

    def add(state, r):
        first = F.greatest(state["upto"], r["start"])
        kept = F.struct(first.alias("start"), r["end"].alias("end"))
        return F.struct(
            F.greatest(state["upto"], r["end"]).alias("upto"),
            F.when(r["end"] > first, F.concat(state["out"], F.array(kept))).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(ranges, start, add, lambda state: state["out"])


def leaked_words(leaks: str = "leaks"):
    """Number of words inside the ranges of ``find_leaks``."""
    return F.aggregate(leaks, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents = read_table(spark, tables_dir, "documents")
    found = find_leaks(documents, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        leaked_words().alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )
