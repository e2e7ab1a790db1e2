"""Feature jobs: hashed terms, IDF, TF-IDF, category indexes and vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label, to_double
from stargaze.functions.text import strip_non_ascii, word_count
from stargaze.operators import cleaning, features, sampling, word_pairs
from stargaze.plans.reports import landed_reviews
from stargaze.schema import CATEGORY_COLUMNS
from stargaze.plans.sqlparts import USABLE, clean, words
from stargaze.sources.storage import spread
from stargaze.sources.zones import session_workspace

KEYS = ["review_id", "source_file"]


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing(landed_reviews(spark, tables_dir))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per hashed bucket of each distinct usable review."""
    docs = features.unique_documents(_usable(spark, tables_dir).select(*KEYS, "review_body", "total_votes"), KEYS)
    return features.hashed_term_counts(docs, KEYS)


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight per hashed bucket over all usable reviews."""
    docs = _usable(spark, tables_dir).select("review_body", "total_votes")
    return features.document_frequencies(docs)


def explain_text_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words behind each hashed text slot, with how many reviews use them."""
    return features.bucket_words(_usable(spark, tables_dir))


def sentiment_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring words beside what each word alone tells about the rating."""
    return word_pairs.sentiment_pairs(landed_reviews(spark, tables_dir))


def tf_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights per bucket of each distinct usable review (IDF over all usable rows)."""
    counts = features.term_count_model().transform(spread(_usable(spark, tables_dir).select(*KEYS, "review_body", "total_votes")))
    every, first = features.stored_documents(counts.select(*KEYS, "clean_review_tf"), KEYS)
    return features.tf_idf_weights(first, features.idf_stage().fit(every), KEYS)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered index of each category value, NULL last."""
    return features.category_frequencies(_usable(spark, tables_dir))


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot set to 1 per category column for every usable review, with widths."""
    usable = _usable(spark, tables_dir).select(*KEYS, *CATEGORY_COLUMNS)
    indexer = features.category_stages()[0].fit(usable)
    return features.one_hot_slots(indexer, usable, KEYS)


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero slots of each distinct usable review's model feature vector."""
    usable = _usable(spark, tables_dir).select(*KEYS, "review_body", "total_votes", *CATEGORY_COLUMNS)
    every, first = features.stored_documents(features.counted_inputs(spread(usable), *KEYS), KEYS)
    return features.assembled_slots(Pipeline(stages=features.learned_stages()).fit(every), first, KEYS)


def feature_table(df: DataFrame) -> tuple:
    """The trusted feature table of cleaned reviews and its fitted stages.

    Adds word count, label, tokens, term counts, TF-IDF, category indexes
    and vectors, and the assembled ``features`` vector.
    """
    selected = df.withColumns(
        {
            "clean_review_headline": strip_non_ascii("review_headline"),
            "clean_review_body": strip_non_ascii("review_body"),
            "review_body_wordcount": word_count("review_body").cast("double"),
            "total_votes_double": to_double("total_votes"),
            "helpful_votes_double": to_double("helpful_votes"),
            "label": binary_label("star_rating"),
        }
    )
    fitted = features.feature_pipeline().fit(selected)
    return fitted.transform(selected), fitted


def featurize(spark: SparkSession, cleaned: DataFrame, trusted_path: str, fraction: float = 0.1) -> str:
    """Write the trusted feature table for the repeatable sample of cleaned reviews."""
    sample = sampling.sample_by_key(cleaning.drop_missing(cleaned), "review_id", fraction)
    table, _ = feature_table(sample)
    table.write.mode("errorifexists").parquet(trusted_path)
    return trusted_path


def featurize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trusted feature table of the 10% sample and read it back."""
    zones = session_workspace(spark, "features")
    path = featurize(spark, landed_reviews(spark, tables_dir), zones.trusted_table("product_reviews"))
    table = spark.read.parquet(path)
    u = F.unwrap_udt(F.col("features"))
    return table.select(
        *KEYS,
        "label",
        "review_body_wordcount",
        F.size("clean_review_words").alias("tokens"),
        u["size"].alias("width"),
        F.size(u["values"]).alias("stored_values"),
        "features",
    )


# Expected results as SQL (DuckDB) for the jobs above.

INDEX_CATEGORIES_SQL = f"""
WITH v AS (
  SELECT 'product_category' AS column_name, product_category AS value FROM product_reviews WHERE {USABLE}
  UNION ALL SELECT 'vine', vine FROM product_reviews WHERE {USABLE}
  UNION ALL SELECT 'verified_purchase', verified_purchase FROM product_reviews WHERE {USABLE}),
f AS (SELECT column_name, value, count(*) AS row_count FROM v WHERE value IS NOT NULL GROUP BY ALL),
k AS (SELECT c AS column_name, (SELECT count(*) FROM v WHERE v.column_name = c AND value IS NULL) AS n,
             (SELECT count(*) FROM f WHERE f.column_name = c) AS k
      FROM (VALUES ('product_category'), ('vine'), ('verified_purchase')) AS t(c))
SELECT column_name, value, row_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS INTEGER) AS category_index
FROM f
UNION ALL SELECT column_name, NULL, n, CAST(k AS INTEGER) FROM k
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH idx AS ({INDEX_CATEGORIES_SQL}),
w AS (SELECT column_name, CAST(max(category_index) + 1 AS INTEGER) AS width FROM idx GROUP BY ALL)
SELECT r.review_id, r.source_file,
       coalesce(c.category_index, (SELECT max(category_index) FROM idx WHERE column_name = 'product_category')) AS category_slot,
       coalesce(v.category_index, (SELECT max(category_index) FROM idx WHERE column_name = 'vine')) AS vine_slot,
       coalesce(p.category_index, (SELECT max(category_index) FROM idx WHERE column_name = 'verified_purchase')) AS verified_slot,
       (SELECT width FROM w WHERE column_name = 'product_category') AS category_width,
       (SELECT width FROM w WHERE column_name = 'vine') AS vine_width,
       (SELECT width FROM w WHERE column_name = 'verified_purchase') AS verified_width
FROM product_reviews AS r
LEFT JOIN idx AS c ON c.column_name = 'product_category' AND c.value = r.product_category
LEFT JOIN idx AS v ON v.column_name = 'vine' AND v.value = r.vine
LEFT JOIN idx AS p ON p.column_name = 'verified_purchase' AND p.value = r.verified_purchase
WHERE {USABLE.replace('star_rating', 'r.star_rating').replace('review_body', 'r.review_body')}
"""

# MurmurHash3 (x86, 32-bit, seed 42) of an ASCII token, modulo 8,192: the
# bucket of a token, written with integer arithmetic on 32-bit blocks.
_TOKEN_BUCKET = """
WITH a AS (
  SELECT w, length(w) AS n,
         list_transform(range(length(w) // 4 + 1), lambda i:
           ((ascii(substr(w, 4*i+1, 1))::BIGINT + 256 * ascii(substr(w, 4*i+2, 1))::BIGINT
             + 65536 * ascii(substr(w, 4*i+3, 1))::BIGINT + 16777216 * ascii(substr(w, 4*i+4, 1))::BIGINT
            )::HUGEINT * 3432918353) % 4294967296) AS ks
  FROM terms),
b AS (SELECT w, n, list_transform(ks, lambda k:
        ((((k << 15) | (k >> 17)) % 4294967296) * 461845907) % 4294967296) AS ks FROM a),
c AS (SELECT w, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda h, k:
        ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296),
        ks[-1]), n::HUGEINT) AS h FROM b),
d AS (SELECT w, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM c),
e AS (SELECT w, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM d)
SELECT w, (xor(h, h >> 16) % 8192)::INT AS bucket FROM e
"""

_UNIQUE_DOC_TOKENS = f"""
  SELECT review_id, source_file, unnest(regexp_extract_all(lower(coalesce({clean('review_body')}, '')), '[a-z0-9_]+')) AS w
  FROM (SELECT DISTINCT ON (review_id, source_file) * FROM product_reviews WHERE {USABLE})
"""

HASHED_TERM_COUNTS_SQL = f"""
WITH terms AS (SELECT DISTINCT w FROM ({_UNIQUE_DOC_TOKENS})),
bk AS ({_TOKEN_BUCKET})
SELECT t.review_id, t.source_file, bk.bucket, count(*) AS term_count
FROM ({_UNIQUE_DOC_TOKENS}) AS t JOIN bk USING (w) GROUP BY ALL
"""

_DOC_FREQ = f"""
  WITH docs AS (SELECT row_number() OVER () AS doc, review_body FROM product_reviews WHERE {USABLE}),
  toks AS (SELECT doc, unnest(regexp_extract_all(lower(coalesce({clean('review_body')}, '')), '[a-z0-9_]+')) AS w
           FROM docs),
  terms AS (SELECT DISTINCT w FROM toks),
  bk AS ({_TOKEN_BUCKET}),
  f AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM toks JOIN bk USING (w) GROUP BY bucket)
  SELECT bucket, doc_freq,
         CASE WHEN doc_freq >= 5 THEN ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) ELSE 0.0 END AS idf
  FROM f
"""

DOCUMENT_FREQUENCIES_SQL = _DOC_FREQ

EXPLAIN_TEXT_SLOTS_SQL = f"""
WITH toks AS (
  SELECT star_rating, unnest(list_distinct(regexp_extract_all(lower(coalesce({clean('review_body')}, '')), '[a-z0-9_]+'))) AS w
  FROM product_reviews WHERE {USABLE}),
terms AS (SELECT DISTINCT w FROM toks),
bk AS ({_TOKEN_BUCKET}),
n AS (SELECT w, count(*) AS reviews, count(*) FILTER (WHERE star_rating >= 4) AS positive FROM toks GROUP BY w)
SELECT w AS word, bucket, reviews, positive AS positive_reviews, positive / reviews AS positive_share,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY reviews DESC, w) AS INTEGER) AS bucket_rank
FROM n JOIN bk USING (w)
"""

TF_IDF_WEIGHTS_SQL = f"""
SELECT h.review_id, h.source_file, h.bucket, h.term_count, h.term_count * d.idf AS weight
FROM ({HASHED_TERM_COUNTS_SQL}) AS h JOIN ({_DOC_FREQ}) AS d USING (bucket)
WHERE h.term_count * d.idf > 0
"""

# The assembled vector: category, vine and verified one-hot blocks (k + 1 slots
# each), total votes, word count, then the 8,192 TF-IDF slots; nonzero slots only.
ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH idx AS ({INDEX_CATEGORIES_SQL}),
w AS (SELECT max(category_index) FILTER (WHERE column_name = 'product_category') + 1 AS wc,
             max(category_index) FILTER (WHERE column_name = 'vine') + 1 AS wv,
             max(category_index) FILTER (WHERE column_name = 'verified_purchase') + 1 AS wp FROM idx),
docs AS (SELECT DISTINCT ON (review_id, source_file) * FROM product_reviews WHERE {USABLE}),
base AS (
  SELECT d.review_id, d.source_file,
         coalesce(c.category_index, (SELECT wc FROM w) - 1) AS sc,
         (SELECT wc FROM w) + coalesce(v.category_index, (SELECT wv FROM w) - 1) AS sv,
         (SELECT wc + wv FROM w) + coalesce(p.category_index, (SELECT wp FROM w) - 1) AS sp,
         (SELECT wc + wv + wp FROM w) AS o,
         CAST(coalesce(d.total_votes, 0) AS DOUBLE) AS votes,
         CAST({words('d.review_body')} AS DOUBLE) AS wcount
  FROM docs AS d
  LEFT JOIN idx AS c ON c.column_name = 'product_category' AND c.value = d.product_category
  LEFT JOIN idx AS v ON v.column_name = 'vine' AND v.value = d.vine
  LEFT JOIN idx AS p ON p.column_name = 'verified_purchase' AND p.value = d.verified_purchase),
slots AS (
  SELECT review_id, source_file, sc AS slot, 1.0 AS value FROM base
  UNION ALL SELECT review_id, source_file, sv, 1.0 FROM base
  UNION ALL SELECT review_id, source_file, sp, 1.0 FROM base
  UNION ALL SELECT review_id, source_file, o, votes FROM base WHERE votes <> 0
  UNION ALL SELECT review_id, source_file, o + 1, wcount FROM base WHERE wcount <> 0
  UNION ALL SELECT t.review_id, t.source_file, b.o + 2 + t.bucket, t.weight
  FROM ({TF_IDF_WEIGHTS_SQL}) AS t JOIN base AS b USING (review_id, source_file))
SELECT review_id, source_file, CAST(slot AS INTEGER) AS slot, CAST(value AS DOUBLE) AS value,
       CAST((SELECT wc + wv + wp + 2 + 8192 FROM w) AS INTEGER) AS width
FROM slots
"""

SENTIMENT_WORD_PAIRS_SQL = rf"""
WITH r AS (SELECT row_number() OVER () AS id, star_rating >= 4 AS good,
  regexp_extract_all(lower(regexp_replace(review_body, '[^\x00-\x7F]', '', 'g')), '[a-z0-9_]+') AS w FROM product_reviews WHERE {USABLE}),
words AS (SELECT word, avg(good::INT) AS share FROM (SELECT DISTINCT id, good, unnest(w) AS word FROM r) GROUP BY ALL),
pairs AS (SELECT DISTINCT id, good, unnest(w[:-2]) AS a, unnest(w[2:]) AS b FROM r WHERE len(w) > 1)
SELECT a, b, count(*), count(*) FILTER (good), avg(good::INT), any_value(x.share), any_value(y.share)
FROM pairs JOIN words x ON x.word = a JOIN words y ON y.word = b GROUP BY a, b HAVING count(*) >= 5
"""
