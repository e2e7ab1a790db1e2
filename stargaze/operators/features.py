"""Model features: tokens, hashed term counts, TF-IDF, one-hot categories.

The feature stages are stock MLlib stages in one ``Pipeline``, so the
fitted statistics (IDF weights, category orders) and the classifier can be
saved and reloaded together and applied to batch or streaming DataFrames.
A ``SQLTransformer`` first derives the model's inputs from a landed review
row, so the saved model scores raw landed rows directly:

* text: the body with non-ASCII characters deleted ('' when missing),
  tokenised into lower-cased runs of ASCII word characters;
* total votes as double, NULL read as 0;
* word count: pieces of the raw body split at single spaces.

Term hashing is MLlib's ``HashingTF`` (MurmurHash3 of the UTF-8 bytes,
seed 42) into 8,192 buckets, and IDF weights are ln((N+1)/(df+1)), or 0
for buckets in fewer than 5 documents. Vectors stay sparse throughout;
the row-level views below expose them as (slot, value) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label
from stargaze.functions.text import strip_non_ascii, word_tokens
from stargaze.operators.repeats import split_repeats
from stargaze.schema import CATEGORY_COLUMNS
from stargaze.sources.storage import stored

NUM_FEATURES = 2**13
MIN_DOC_FREQ = 5

# Model categories start with this mark, since MLlib names slots after them
# and takes no empty name.
CATEGORY_MARK = "="

# Derives the model inputs from a landed review row.
PREPARE_SQL = r"""
SELECT *,
  coalesce(regexp_replace(nullif(review_body, ''), '[^\\x00-\\x7F]', ''), '') AS model_text,
  CAST(coalesce(total_votes, 0) AS DOUBLE) AS model_total_votes,
  CAST(size(split(coalesce(review_body, ''), ' ', -1)) AS DOUBLE) AS model_word_count
FROM __THIS__
"""

INDEX_SUFFIX = "Index"
VECTOR_SUFFIX = "Vector"


def prepare_stage() -> SQLTransformer:
    """Derives model_text, model_total_votes and model_word_count."""
    return SQLTransformer(statement=PREPARE_SQL)


def mark_stage() -> SQLTransformer:
    """Derives the marked categories ``model_{column}`` that the indexer reads."""
    marked = ", ".join(f"concat('{CATEGORY_MARK}', {c}) AS model_{c}" for c in CATEGORY_COLUMNS)
    return SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__")


def text_stages(num_features: int = NUM_FEATURES) -> list:
    """Tokenise the cleaned body and count tokens in hashed buckets."""
    return [
        RegexTokenizer(inputCol="model_text", outputCol="clean_review_words", pattern=r"\w+", gaps=False),
        HashingTF(numFeatures=num_features, inputCol="clean_review_words", outputCol="clean_review_tf"),
    ]


def idf_stage(min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    return IDF(minDocFreq=min_doc_freq, inputCol="clean_review_tf", outputCol="clean_review_features")


def category_stages(columns: list[str] | None = None, source: str = "") -> list:
    """Frequency-ordered indexes and one-hot vectors with a last slot for NULL.

    ``source`` is put before each column's name to find its input.
    """
    columns = list(columns or CATEGORY_COLUMNS)
    return [
        StringIndexer(
            inputCols=[source + c for c in columns],
            outputCols=[c + INDEX_SUFFIX for c in columns],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(
            inputCols=[c + INDEX_SUFFIX for c in columns],
            outputCols=[c + VECTOR_SUFFIX for c in columns],
            dropLast=True,
            handleInvalid="keep",
        ),
    ]


def assembler_stage(columns: list[str] | None = None) -> VectorAssembler:
    """Category vectors, total votes, word count, then TF-IDF, in that order."""
    columns = list(columns or CATEGORY_COLUMNS)
    inputs = [c + VECTOR_SUFFIX for c in columns] + ["model_total_votes", "model_word_count", "clean_review_features"]
    return VectorAssembler(inputCols=inputs, outputCol="features")


def learned_stages(min_doc_freq: int = MIN_DOC_FREQ) -> list:
    """The stages after term counting: those that are fitted, and what joins their results."""
    return [idf_stage(min_doc_freq), mark_stage(), *category_stages(source="model_"), assembler_stage()]


def feature_pipeline(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
    """All feature stages, unfitted."""
    return Pipeline(stages=[prepare_stage(), *text_stages(num_features), *learned_stages(min_doc_freq)])


def term_count_model(num_features: int = NUM_FEATURES) -> PipelineModel:
    """The stateless text stages (no fitting needed)."""
    return PipelineModel(stages=[prepare_stage(), *text_stages(num_features)])


def counted_inputs(docs: DataFrame, *keep: str) -> DataFrame:
    """Term counts and the other inputs of the learned stages, with the columns ``keep``.

    Counting terms learns nothing, so one stored result serves every fit and
    every later transformation. It holds no text.
    """
    counted = term_count_model().transform(docs)
    return counted.select("clean_review_tf", "model_total_votes", "model_word_count", *CATEGORY_COLUMNS, *keep)


def vector_entries(vector: str) -> Column:
    """A vector column as an array of (slot, value) structs, sparse or dense."""
    u = F.unwrap_udt(F.col(vector))
    slots = F.when(u["type"] == 1, F.sequence(F.lit(0), u["size"] - 1)).otherwise(u["indices"])
    return F.zip_with(slots, u["values"], lambda i, v: F.struct(i.alias("slot"), v.alias("value")))


def word_tokens_column(df: DataFrame, body: str = "review_body", out: str = "tokens") -> DataFrame:
    """Add the model's tokens of the body: the MLlib tokenizer on the cleaned text."""
    staged = df.withColumn("_word_text", F.coalesce(strip_non_ascii(body), F.lit("")))
    tokenizer = RegexTokenizer(inputCol="_word_text", outputCol=out, pattern=r"\w+", gaps=False)
    return tokenizer.transform(staged).drop("_word_text")


def whitespace_tokens_column(df: DataFrame, body: str = "review_body", out: str = "tokens") -> DataFrame:
    """Add tokens split at each white-space character of the lower-cased clean body.

    Empty tokens between separators and at the start are kept, trailing ones
    dropped; an empty body gives one empty token.
    """
    staged = df.withColumn("_ws_text", F.coalesce(strip_non_ascii(body), F.lit("")))
    return Tokenizer(inputCol="_ws_text", outputCol=out).transform(staged).drop("_ws_text")


def hashed_term_counts(docs: DataFrame, keys: list[str], num_features: int = NUM_FEATURES) -> DataFrame:
    """Rows (keys..., bucket, term_count) for every bucket holding a token."""
    counted = term_count_model(num_features).transform(docs)
    entries = counted.select(*keys, F.explode(vector_entries("clean_review_tf")).alias("e"))
    return entries.select(*keys, F.col("e.slot").alias("bucket"), F.col("e.value").cast("bigint").alias("term_count"))


def document_frequencies(
    docs: DataFrame, num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """(bucket, doc_freq, idf) for buckets found in at least one document.

    Each document contributes its distinct buckets plus one marker entry
    (bucket -1) that counts the documents, so one aggregation (at most
    num_features + 1 rows per task after the partial step) gives both.
    idf = ln((N + 1) / (doc_freq + 1)) when doc_freq >= min_doc_freq, else 0,
    as MLlib's IDF computes it.
    """
    counted = term_count_model(num_features).transform(docs)
    marked = F.array_union(F.unwrap_udt(F.col("clean_review_tf"))["indices"], F.array(F.lit(-1)))
    freq = counted.select(F.explode(marked).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    # The frequency table has at most num_features + 1 rows, so one window over it is cheap.
    docs_total = F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))).over(Window.partitionBy())
    weight = F.when(
        F.col("doc_freq") >= min_doc_freq, F.log((docs_total + 1.0) / (F.col("doc_freq") + 1.0))
    ).otherwise(F.lit(0.0))
    return (
        freq.select("bucket", "doc_freq", weight.alias("idf"))
        .where(F.col("bucket") >= 0)
        .select(F.col("bucket").cast("int"), F.col("doc_freq").cast("bigint"), "idf")
    )


def bucket_words(reviews: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """The words behind each hashed bucket, with how many reviews use them.

    ``reviews`` has columns review_body and star_rating. Per word: bucket,
    reviews, positive_reviews, positive_share and ``bucket_rank``, by which
    the most used word of a bucket comes first. Reviews are folded to counts per
    word in every task; only distinct words are hashed and ranked, and each
    bucket holds a small share of them.
    """
    used = reviews.select(F.explode(F.array_distinct(word_tokens("review_body"))).alias("word"), binary_label().alias("label"))
    words = used.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("label") == 1.0).alias("positive_reviews")
    )
    hashing = HashingTF(numFeatures=num_features, inputCol="_words", outputCol="_counts")
    hashed = hashing.transform(words.withColumn("_words", F.array("word")))
    order = Window.partitionBy("bucket").orderBy(F.desc("reviews"), "word")
    return hashed.withColumn("bucket", F.unwrap_udt(F.col("_counts"))["indices"][0]).select(
        "word",
        "bucket",
        "reviews",
        "positive_reviews",
        (F.col("positive_reviews") / F.col("reviews")).alias("positive_share"),
        F.row_number().over(order).alias("bucket_rank"),
    )


def tf_idf_weights(counted: DataFrame, idf_model, keys: list[str]) -> DataFrame:
    """Rows (keys..., bucket, term_count, weight) with weight = count x idf above 0.

    ``counted`` holds the documents' term counts.
    """
    counted = idf_model.transform(counted)
    pairs = F.zip_with(
        vector_entries("clean_review_tf"),
        F.unwrap_udt(F.col("clean_review_features"))["values"],
        lambda tf, w: F.struct(tf["slot"].alias("bucket"), tf["value"].alias("tf"), w.alias("weight")),
    )
    out = counted.select(*keys, F.explode(pairs).alias("e")).where(F.col("e.weight") > 0)
    return out.select(*keys, "e.bucket", F.col("e.tf").cast("bigint").alias("term_count"), "e.weight")


def category_frequencies(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, row_count, category_index) per category column.

    Values are indexed 0..k-1 by descending row count, ties by ascending
    text; NULL gets index k and its row is present even with count 0. One
    aggregation; the result has one row per distinct value.
    """
    columns = list(columns or CATEGORY_COLUMNS)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    freq = df.select(F.explode(entries).alias("e")).groupBy("e.column_name", "e.value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    spark = df.sparkSession
    null_rows = spark.createDataFrame([(c, None, 0) for c in columns], "column_name string, value string, row_count bigint")
    freq = freq.unionByName(null_rows).groupBy("column_name", "value").agg(F.sum("row_count").alias("row_count"))
    # One window per category column over its distinct values: small groups.
    order = Window.partitionBy("column_name").orderBy(
        F.col("value").isNull().asc(), F.col("row_count").desc(), F.col("value").cast("binary").asc()
    )
    return freq.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def unique_documents(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; copies sharing the key are identical, so any one serves.

    Only rows with repeated keys are moved.
    """
    once, repeated = split_repeats(df, keys)
    return once.unionByName(repeated.dropDuplicates(keys))


def stored_documents(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` stored, and the same table with the first row of each key only.

    Rows are numbered when they are written. The repeated keys, few beside the
    rows, say which numbers stay, so the table is read once and not moved.
    """
    table = stored(df.withColumn("_row", F.monotonically_increasing_id()), "documents")
    copies = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).where("_n > 1")
    copies = stored(copies.drop("_n").withColumnsRenamed({k: f"_key_{k}" for k in keys}), "repeated-keys")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    first = table.join(copies, same, "left").where("_first IS NULL OR _first = _row")
    return table.drop("_row"), first.select(*df.columns)


def assembled_slots(fitted: PipelineModel, docs: DataFrame, keys: list[str]) -> DataFrame:
    """Nonzero slots of the assembled feature vector: (keys..., slot, value, width).

    ``docs`` are rows that the fitted stages take.
    """
    out = fitted.transform(docs)
    u = F.unwrap_udt(F.col("features"))
    rows = out.select(*keys, u["size"].alias("width"), F.explode(vector_entries("features")).alias("e"))
    return rows.where(F.col("e.value") != 0).select(*keys, F.col("e.slot").cast("int").alias("slot"), F.col("e.value").alias("value"), "width")


def one_hot_slots(fitted_indexer, df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Slot set to 1 per category column, with each column's width (k + 1)."""
    columns = list(columns or CATEGORY_COLUMNS)
    indexed = fitted_indexer.transform(df)
    widths = [len(labels) + 1 for labels in fitted_indexer.labelsArray]
    short = {"product_category": "category", "vine": "vine", "verified_purchase": "verified"}
    cols = [F.col(k) for k in keys]
    cols += [F.col(c + INDEX_SUFFIX).cast("int").alias(f"{short.get(c, c)}_slot") for c in columns]
    cols += [F.lit(w).cast("int").alias(f"{short.get(c, c)}_width") for c, w in zip(columns, widths)]
    return indexed.select(*cols)
