"""The corpus jobs, with all their columns, against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stargaze.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    secret_scan,
    sharding,
    simhash,
    site_lines,
    token_store,
    toxicity,
)
from tests.conftest import assert_same_rows

BLANKS = "\x20\t\n\x0b\x0c\r"
both_tables = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
#: The smallest tables hold no secrets and too few pages a site.
larger_tables = pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])


@pytest.fixture
def tables_dir(request, folder):
    return request.getfixturevalue(folder)


def documents_of(spark, tables_dir, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", *columns).collect()]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def plain_secrets(text):
    """(start, place of the kind, kind, end) of every secret."""
    assigned = re.compile(
        "((?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
        "[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    )
    found = [(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


@larger_tables
def test_secrets(spark, tables_dir):
    expected = []
    for doc_id, text in documents_of(spark, tables_dir, "text"):
        found = plain_secrets(text or "")
        kinds = Counter(kind for _, _, kind, _ in found)
        spans = digest(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        expected.append((doc_id, kinds["assign"], kinds["access"], kinds["hex"], spans))
    assert sum(sum(row[1:4]) for row in expected) > 0
    scanned = secret_scan.scan_documents(spark, tables_dir)
    assert_same_rows(scanned.drop("spans"), expected, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"])
    for row in scanned.collect():
        base = [s for s in row["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert digest(base) == row["base_sha256"]


def plain_fingerprint(text):
    words = [w for w in re.split(f"[{BLANKS}]+", lowered(text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    ones = [int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)]
    return sum(1 << bit for bit, n in enumerate(ones) if 2 * n > len(hashes))


def plain_groups(documents):
    """doc_id -> (fingerprint, smallest doc_id of its group), by comparing all fingerprints."""
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in documents}
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    root = np.arange(len(distinct))
    for at, value in enumerate(distinct):
        close = np.flatnonzero(np.bitwise_count(distinct ^ value) <= 2)
        for other in root[close]:
            root[root == other] = root[at]
    group = dict(zip(distinct.tolist(), root.tolist(), strict=True))
    least = {}
    for doc_id, value in prints.items():
        least[group[value]] = min(doc_id, least.get(group[value], doc_id))
    return {doc_id: (value, least[group[value]]) for doc_id, value in prints.items()}


@both_tables
def test_near_duplicate_groups(spark, tables_dir):
    documents = documents_of(spark, tables_dir, "text")
    groups = plain_groups(documents)
    expected = [(doc_id, f"{groups[doc_id][0]:016x}", groups[doc_id][1]) for doc_id, _ in documents]
    assert any(row[0] != row[2] for row in expected)
    assert_same_rows(simhash.group_documents(spark, tables_dir), expected, ["doc_id", "fingerprint", "component_id"])


@both_tables
def test_token_ids(spark, tables_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY))
    expected, start = [], 0
    for doc_id, text in sorted(documents_of(spark, tables_dir, "text"), key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert_same_rows(token_store.encode_documents(spark, tables_dir), expected, ["doc_id", "start", "n_tokens", "ids_crc32"])


def plain_words(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lowered(text))


def plain_leaks(documents, items):
    """doc_id -> (words, words inside a benchmark window, items found)."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item_id))
    sizes = {len(window) for window in windows}
    leaks = {}
    for doc_id, text in documents:
        words, hit, found = plain_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if which := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= which
        leaks[doc_id] = len(words), len(hit), sorted(found)
    return leaks


@both_tables
def test_benchmark_leaks(spark, tables_dir):
    documents = documents_of(spark, tables_dir, "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect()
    leaks = plain_leaks(documents, items)
    expected = [(d, n, hit, len(found), digest(found), hit > 0) for d, _ in documents for n, hit, found in [leaks[d]]]
    assert any(row[-1] for row in expected)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert_same_rows(decontamination.check_documents(spark, tables_dir), expected, columns)


@both_tables
def test_source_mix(spark, tables_dir):
    sizes, of_source = {}, defaultdict(int)
    for doc_id, text, source in documents_of(spark, tables_dir, "text", "source"):
        sizes[doc_id] = source, len([w for w in re.split(f"[{BLANKS}]+", text or "") if w])
        of_source[source] += sizes[doc_id][1]
    mixed = mixing.mix_documents(spark, tables_dir)
    assert mixed.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = mixed.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(sizes)
    taken, target, longest = Counter(), {}, Counter()
    for r in rows:
        source, size = sizes[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, of_source[source]) and 0 <= r["taken"] <= 3 * size
        taken[source] += r["taken"]
        longest[source] = max(longest[source], size)
        target[source] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(of_source.values()))
    assert all(abs(taken[source] - target[source]) <= longest[source] for source in target)
    assert sorted(mixing.mix_documents(spark, tables_dir).collect()) == sorted(rows)


def test_texts_are_sums_of_bound_letters():
    """Every trigram around a letter counts; what is not a letter shares one vector."""
    texts = ["Ab c", "éa", "", "1 2", "word. Word, wörd!", "日本 x"]
    found = language.bundle(enumerate(texts), len(texts), {})
    for text, row in zip(texts, found, strict=True):
        letters = [ord(c) if c.isalpha() else 0 for c in f" {text.lower()} "]
        vectors = [language.letter_vector(c) for c in letters]
        around = [i for i, c in enumerate(letters) if c]
        bound = [np.roll(vectors[i - 1], 2) * np.roll(vectors[i], 1) * vectors[i + 1] for i in around]
        assert np.array_equal(row, np.sum(bound, axis=0) if bound else np.zeros(language.DIMENSIONS))


def test_lexicon_matches_are_the_longest_outside_exceptions():
    random.seed(4)
    word = lambda: "".join(random.choices("ab", k=random.randint(1, 4)))
    for _ in range(300):
        terms = {f" {word()}{random.choice(['', ' '])}": 1.0 for _ in range(6)}
        exceptions = tuple({f" {word()} ", f" {word()} {word()} "})
        text = toxicity.fold(" ".join(word() for _ in range(12)))
        # A phrase covers its letters; its last blank belongs to what follows.
        covered = {
            i for phrase in exceptions for at in range(len(text)) if text.startswith(phrase, at) for i in range(at, at + len(phrase) - 1)
        }
        expected = []
        for at in set(range(len(text))) - covered:
            if fits := [term for term in terms if text.startswith(term, at)]:
                term = max(fits, key=len)
                expected.append((at, at + len(term), term))
        found = toxicity.Lexicon(terms, exceptions).matcher()(text)
        assert sorted(found) == sorted(expected)


class VisibleText(HTMLParser):
    """Text outside heads, scripts and styles, without blanks."""

    def __init__(self, page):
        super().__init__(convert_charrefs=False)
        self.hidden, self.text = 0, ""
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("head", "script", "style")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("head", "script", "style")

    def handle_data(self, data):
        self.text += "" if self.hidden else "".join(data.split())

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


@larger_tables
def test_site_lines(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    read = pages.select("page_id", "html", site_lines.host_of(F.col("url")).alias("host"), site_lines.page_lines(F.col("html")).alias("lines")).collect()
    n_pages, seen = Counter(r["host"] for r in read), Counter()
    for r in read:
        if r["html"] is not None:
            assert "".join("".join(r["lines"]).split()) == VisibleText(r["html"]).text
        seen.update((r["host"], line) for line in set(r["lines"] or []))
    site_line = lambda host, line: host is not None and seen[host, line] >= 3 and seen[host, line] > 0.2 * n_pages[host]
    expected = []
    for r in read:
        lines = r["lines"] or []
        kept = [line for line in lines if not site_line(r["host"], line)]
        missing = r["lines"] is None
        expected.append((r["page_id"], r["host"], None if missing else "\n".join(kept), None if missing else len(kept), len(lines) - len(kept)))
    assert any(row[-1] for row in expected)
    assert_same_rows(site_lines.clean_pages(spark, tables_dir), expected, ["page_id", "host", "text", "n_kept", "n_dropped"])


@both_tables
def test_toxic_documents(spark, tables_dir):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    scored = toxicity.score_documents(spark, tables_dir)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)
    clean = [r["predicted"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == 0]
    assert sum(clean) <= 0.02 * len(clean)


@pytest.mark.parametrize("job", [
    secret_scan.scan_documents, simhash.group_documents, language.identify_documents, neighbours.search_embeddings, site_lines.clean_pages,
    sharding.shard_documents, token_store.encode_documents, mixing.mix_documents, decontamination.check_documents, toxicity.score_documents,
    corpus_pipeline.run,
])
def test_empty_tables_give_empty_results(spark, tmp_path, odd_dir, job):
    for table in ("documents", "pages", "embeddings", "benchmark", "labels"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


@both_tables
def test_prepared_corpus(spark, tables_dir):
    """What is left has letters, no near-duplicate with a smaller id and no benchmark text, and sits on one shard."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    result = corpus_pipeline.run(spark, tables_dir)
    assert result.columns == [*documents.columns, "shard"]
    rows = result.collect()
    copies = Counter(r["doc_id"] for r in rows)
    assert max(copies.values()) <= 3 and len({(r["doc_id"], r["shard"]) for r in rows}) == len(copies)
    assert all(r["text"] == texts[r["doc_id"]] for r in rows)

    known = [(d, text) for d, text in texts.items() if any(c.isalpha() for c in text or "")]
    first = {group for _, group in plain_groups(known).values()}
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect()
    clean = {d for d, (_, hit, _) in plain_leaks([(d, texts[d]) for d in first], items).items() if not hit}
    assert set(copies) <= clean
    sizes = {d: len((texts[d] or "").split()) for d in clean}
    assert sum(sizes[d] * n for d, n in copies.items()) == pytest.approx(sum(sizes.values()), rel=0.1)
