"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. An n-gram is the product of its
letters' vectors, each rotated by its place; a text or a language is the sum
of its n-grams' vectors. A text gets the language whose profile has the
largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm.batches import annotate
from stargaze.sources.tables import read_table

DIMENSIONS = 512
SEED = 20
#: Texts are bundled in groups of about this many characters and texts.
BLOCK_CHARS = 1 << 20
BLOCK_TEXTS = 512
#: Trigrams are numbered through a table of up to this many cells, and by sorting beyond.
DIRECT_CELLS = 1 << 22
#: Labelled texts a profile is learned from, at most (a hash picks them).
TRAINING_TEXTS = 10_000
DRAWS = 1 << 48
UNKNOWN = "und"


def letter_vector(letter: int) -> np.ndarray:
    """The vector of one code point (0: anything that is not a letter)."""
    return np.random.default_rng((SEED, letter)).integers(0, 2, DIMENSIONS, np.int8).astype(np.float32) * 2 - 1


def _bundle_block(pieces: list[str], owners: list[int], out: np.ndarray, vectors: dict[int, np.ndarray]) -> None:
    pieces = [piece.lower() for piece in pieces]
    codes = np.frombuffer("\n".join(["", *pieces, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(owners, [len(piece) + 1 for piece in pieces])
    letters = [int(c) for c in np.flatnonzero(np.bincount(codes)) if chr(c).isalpha()]
    if not letters:
        return
    size = len(letters) + 1
    number = np.zeros(int(codes.max()) + 1, np.int64)
    number[letters] = np.arange(1, size)
    ids = number[codes]
    middle = np.flatnonzero(ids)  # each trigram stands around a letter
    trigrams = (ids[middle - 1] * size + ids[middle]) * size + ids[middle + 1]
    if size**3 <= DIRECT_CELLS:
        distinct = np.flatnonzero(np.bincount(trigrams))
        place = np.zeros(size**3, np.int32)
        place[distinct] = np.arange(len(distinct))
        column = place[trigrams]
    else:
        distinct, column = np.unique(trigrams, return_inverse=True)
    # Only the rows of this block are counted, not the whole batch.
    first, rows = min(owners), max(owners) - min(owners) + 1
    row = owner[middle - 1] - first
    for letter in {0, *letters} - vectors.keys():
        vectors[letter] = letter_vector(letter)
    base = np.stack([vectors[letter] for letter in (0, *letters)])
    turned = [np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base]
    for at in range(0, len(distinct), 8192):
        part = distinct[at : at + 8192]
        inside = (column >= at) & (column < at + len(part))
        counts = np.bincount(row[inside] * len(part) + column[inside] - at, minlength=rows * len(part))
        bound = turned[0][part // size**2] * turned[1][part // size % size] * turned[2][part % size]
        out[first : first + rows] += counts.reshape(rows, -1).astype(np.float32) @ bound


def bundle(texts: Iterable[tuple[int, str | None]], rows: int, vectors: dict[int, np.ndarray]) -> np.ndarray:
    """Sums of trigram vectors: row ``i`` holds those of the texts given with ``i``.

    ``vectors`` caches letters' vectors between calls. Long texts are bundled
    piecewise with the same result.
    """
    out = np.zeros((rows, DIMENSIONS), np.float32)
    pieces: list[str] = []
    owners: list[int] = []
    total = 0
    for row, text in texts:
        for at in range(0, len(text or ""), BLOCK_CHARS):
            pieces.append(text[at : at + BLOCK_CHARS])
            owners.append(row)
            total += len(pieces[-1])
            if total >= BLOCK_CHARS or len(pieces) >= BLOCK_TEXTS:
                _bundle_block(pieces, owners, out, vectors)
                pieces, owners, total = [], [], 0
    if pieces:
        _bundle_block(pieces, owners, out, vectors)
    return out


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    def predict(self, texts: list[str | None], letters: dict[int, np.ndarray]) -> tuple[list[str], list[float]]:
        """Language and cosine of each text; ``und`` and 0 without letters."""
        found = bundle(enumerate(texts), len(texts), letters)
        length = np.linalg.norm(found, axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        cosine = found @ self.vectors.T / np.maximum(length, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        names = [self.languages[k] if size else UNKNOWN for k, size in zip(best, length, strict=True)]
        return names, np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(float).tolist()


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter; null for null."""
    return F.col(text).rlike(r"\p{L}")


def learn_profiles(labelled: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageProfiles:
    """Profiles from the columns text and lang of ``labelled``.

    About ``max_texts`` rows of each language are read, picked by a hash of the
    text, and at least one text with all its copies. Rows without a letter or
    language teach nothing; with no rows at all every text is ``und``. One
    vector per language comes to the driver.
    """
    labelled = labelled.select("text", "lang").where(has_letter() & F.col("lang").isNotNull())
    draw = F.pmod(F.xxhash64("text"), F.lit(DRAWS))
    share = F.lit(float(DRAWS * max_texts)) / F.count("*")
    cuts = labelled.groupBy("lang").agg(F.greatest(F.min(draw).cast("double"), share).alias("cut"))
    sample = labelled.join(F.broadcast(cuts), "lang").where(draw <= F.col("cut")).select("text", "lang")

    def sums(batches):
        letters: dict[int, np.ndarray] = {}
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            index = {name: k for k, name in enumerate(dict.fromkeys(names))}
            found = bundle(
                zip(map(index.get, names), batch.column("text").to_pylist(), strict=True), len(index), letters
            )
            for name, k in index.items():
                totals[name] = totals.get(name, 0) + found[k].astype(np.int64)
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "at": list(range(DIMENSIONS)), "total": total})

    rows = (
        sample.mapInArrow(sums, "lang string, at bigint, total bigint")
        .groupBy("lang", "at").agg(F.sum("total").alias("total"))
        .collect()
    )
    names = tuple(sorted({row["lang"] for row in rows}))
    vectors = np.zeros((len(names), DIMENSIONS))
    for row in rows:
        vectors[names.index(row["lang"]), row["at"]] = row["total"]
    length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(names, (vectors / length).astype(np.float32))


def identify(docs: DataFrame, profiles: LanguageProfiles, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (cosine, 0 to 1) from column text.

    Texts that are null or have no letter get ``und`` and 0. ``keep`` names
    the columns to return beside these two.
    """

    def start():
        letters: dict[int, np.ndarray] = {}
        return lambda texts: profiles.predict(texts, letters)

    return annotate(docs, "lang_pred string, score double", start, keep=keep)


def held_out(key: str, folds: int, fold: int):
    """Whether a row belongs to the fold that a CRC of its key names."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    profiles = learn_profiles(documents.where("NOT held_out"))
    return identify(documents, profiles, keep=["doc_id", "held_out"])
