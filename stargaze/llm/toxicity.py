"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits that
stand for letters become plain letters, and everything else separates words.
An Aho-Corasick automaton then finds the lexicon's terms, which are beginnings
of words or whole words, in one pass. Matches inside exception phrases do not
count. The weights found, relative to the text's length, give the score.

Terms, weights, exceptions and the curve from weight to score are learned
from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm.batches import annotate
from stargaze.llm.language import held_out
from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones, and digits used for letters.
LOOK_ALIKES = dict(
    zip("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeikvoptux", strict=True)
) | dict(zip("0134578", "oieastb", strict=True))


class _Folding(dict):
    """What each code point becomes; worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        # l, 1 and i look alike as well; all of them become i.
        folded = "i" if letter == "l" else LOOK_ALIKES.get(letter, letter)
        self[code] = folded if folded.isalpha() else " "
        return self[code]


FOLDING = _Folding()

#: Labelled texts that a lexicon is learned from, at most.
TRAINING_TEXTS = 20_000
PREFIXES = range(4, 8)
#: A term must be this much likelier in toxic texts (log odds), beyond chance.
MIN_WEIGHT = 1.5
MIN_EVIDENCE = 30.0
#: Words over which a text's weight is spread at the least.
LEAST_WORDS = 20
MAX_TERMS = 50_000
THRESHOLD = 0.7


def fold(text: str | None) -> str:
    """Words of letters, each with a blank before it, and a final blank."""
    return f" {' '.join((text or '').lower().translate(FOLDING).split())} "


def _word_terms(words: Iterable[str]) -> set[str]:
    """Beginnings of words, and whole words closed by a blank."""
    terms = set()
    for word in words:
        terms.add(f" {word} ")
        terms.update(f" {word[:n]}" for n in PREFIXES if n < len(word))
    return terms


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights, exception phrases and the scoring curve.

    A term starts with a blank, and ends with one if it is a whole word.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> Callable[[str], list[tuple[int, int, str]]]:
        """Function from a folded text to (start, end, term), longest terms first come."""
        import ahocorasick

        def automaton(phrases):
            found = ahocorasick.Automaton()
            for phrase in phrases:
                found.add_word(phrase, phrase)
            found.make_automaton()
            return found

        if not self.terms:
            return lambda text: []
        terms = automaton(self.terms)
        exceptions = automaton(self.exceptions) if self.exceptions else None

        def find(text: str) -> list[tuple[int, int, str]]:
            longest: dict[int, tuple[int, str]] = {}
            for end, term in terms.iter(text):
                longest[end + 1 - len(term)] = (end + 1, term)  # a later end is a longer term
            if longest and exceptions:
                for end, phrase in exceptions.iter(text):
                    # The phrase's last blank already begins the next word's term.
                    for start in range(end + 1 - len(phrase), end):
                        longest.pop(start, None)
            return [(start, end, term) for start, (end, term) in longest.items()]

        return find

    def density(self, text: str, matches: list[tuple[int, int, str]]) -> float:
        """Weight of the matches relative to the root of the number of words."""
        if not matches:
            return 0.0
        return sum(self.terms[term] for *_, term in matches) / math.sqrt(max(LEAST_WORDS, text.count(" ") - 1))

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * density + self.offset))))


def _counted(docs: DataFrame, terms_of: Callable[[], Callable[[str], Iterable[str]]]) -> DataFrame:
    """(term, toxic, clean): how many texts of either label contain each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = terms_of()
        counts = Counter(), Counter()

        def emit() -> pa.RecordBatch:
            terms = list(counts[0].keys() | counts[1].keys())
            columns = {"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]}
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for text, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(set(find(text)))
                if len(counts[0]) > 500_000:
                    yield emit()
        yield emit()

    schema = "term string, toxic bigint, clean bigint"
    return docs.mapInArrow(count, schema).groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _contexts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(term, toxic, clean): in how many different contexts each label's texts use a term.

    A context is the word that a term begins with its two neighbours.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            found = set()
            for text, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                for end, term in automaton.iter(text):
                    start = end + 1 - len(term)
                    after = text.find(" ", text.index(" ", start + 1) + 1)
                    found.add((term, toxic, text[text.rfind(" ", 0, start) + 1 : after if after > 0 else None]))
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = pa.string(), pa.int32(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names=["term", "toxic", "context"]
            )

    distinct = docs.mapInArrow(find, "term string, toxic int, context string").distinct()
    return distinct.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> Lexicon:
    """A lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Learns from at most ``max_texts`` labelled rows, picked by a hash of their
    key. Null labels, null texts and labels without a document teach nothing.
    The lexicon holds the ``MAX_TERMS`` terms with the strongest evidence and as
    many exception phrases, the most frequent ones; it must fit in every task.
    Where no term sets the two apart, the lexicon is empty and all scores are
    low.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_texts)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    folded = annotate(texts, "folded string", lambda: lambda batch: [list(map(fold, batch))], keep=["toxic"])
    folded = stored(folded, "toxicity-texts")
    toxic, clean = folded.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    if not toxic or not clean:
        return Lexicon({}, offset=-1.0)

    log_odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    total, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    surprise = lambda n, expected: F.when(n > 0, n * F.log(n / (total * expected))).otherwise(0.0)
    evidence = 2 * (surprise(F.col("toxic"), share) + surprise(F.col("clean"), 1 - share))
    counts = _counted(folded, lambda: lambda text: _word_terms(set(text.split())))
    rows = (
        counts.withColumns({"weight": log_odds, "evidence": evidence})
        .where((F.col("weight") >= MIN_WEIGHT) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()
    )
    if not rows:
        return Lexicon({}, offset=-1.0)
    weights = {row["term"]: row["weight"] for row in rows}
    # Copies of a toxic text repeat its harmless words too, but always in one context.
    varied = _contexts(folded, list(weights)).where(evidence >= MIN_EVIDENCE).select("term").collect()
    lexicon = Lexicon({row["term"]: weights[row["term"]] for row in varied})

    # Phrases of up to two words around a match that clean texts use as much as toxic ones.
    def phrases():
        find = lexicon.matcher()

        def around(text: str) -> Iterator[str]:
            for start, _, _ in find(text):
                end = text.index(" ", start + 1)
                after, before = text.find(" ", end + 1), text.rfind(" ", 0, start)
                yield text[start : end + 1]
                if after > 0:
                    yield text[start : after + 1]
                if before >= 0:
                    yield text[before : end + 1]

        return around

    benign = _counted(folded, phrases).where((log_odds <= 0) & (F.col("clean") >= 3))
    benign = benign.orderBy(F.desc("clean"), "term").limit(MAX_TERMS).collect()
    lexicon = Lexicon(lexicon.terms, tuple(row["term"] for row in benign))

    def densities():
        find = lexicon.matcher()
        return lambda batch: [[round(lexicon.density(text, find(text)), 2) for text in batch]]

    found = annotate(folded, "density double", densities, text="folded", keep=["toxic"])
    curve = found.groupBy("density").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("density").collect()
    slope, offset = _fit_curve(*np.array([[row["density"], row["toxic"], row["n"]] for row in curve], float).T)
    return Lexicon(lexicon.terms, lexicon.exceptions, slope, offset)


def _fit_curve(density: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve, by Newton's method."""
    x = np.stack([density, np.ones_like(density)], axis=1)
    beta, penalty = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - n * p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def score_texts(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``matches`` (folded terms found, in order) from column text.

    Null and empty texts match nothing and get the lowest score.
    """

    def start():
        find = lexicon.matcher()

        def process(texts):
            scores, terms = [], []
            for text in map(fold, texts):
                matches = sorted(find(text))
                scores.append(lexicon.score(lexicon.density(text, matches)))
                terms.append([term.strip() for *_, term in matches])
            return scores, terms

        return process

    return annotate(docs, "score double, matches array<string>", start, keep=keep)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    scored = score_texts(documents, learn_lexicon(documents, labels), keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
