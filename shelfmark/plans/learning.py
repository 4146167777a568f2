"""Learning jobs on the catalog with Spark ML.

The holdout is chosen from book_id alone (a fixed 20% by hash), so it is the
same on every run and never depends on partitioning.  Training, scoring and
evaluation are distributed Spark ML stages; nothing is collected except the
fitted models' small coefficient sets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import four_digit_year, split_list, trim_space

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def in_holdout(book_id: str = "book_id") -> Column:
    """True for the fixed 20% of books held out from training."""
    return F.pmod(F.xxhash64(F.col(book_id)), F.lit(HOLDOUT_BUCKETS)) == 0


def _rated() -> Column:
    return (F.col("averageRating") > 0) & (F.col("ratingsCount") > 0)


def _clip(c: Column) -> Column:
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), c))


def _level(c: Column) -> Column:
    """A categorical level; blank and NULL become one named level."""
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit("(none)")).otherwise(c)


def rating_features(books: DataFrame) -> DataFrame:
    """Numeric and categorical features from catalog columns other than the rating ones."""
    price = F.col("amount_retailPrice").cast("double")
    year = four_digit_year("year")
    return books.select(
        "book_id",
        F.col("averageRating").cast("double").alias("label"),
        _rated().alias("rated"),
        _level(F.col("language")).alias("language_s"),
        _level(trim_space(F.substring_index(F.coalesce("categories", F.lit("")), ",", 1))).alias("category_s"),
        _level(F.col("saleability")).alias("sale_s"),
        F.log1p(F.greatest(F.coalesce(F.col("pageCount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("pages"),
        F.coalesce(F.col("isEbook").cast("double"), F.lit(0.0)).alias("ebook"),
        F.coalesce(F.col("text_readingModes").cast("double"), F.lit(0.0)).alias("text_mode"),
        F.coalesce(F.col("image_readingModes").cast("double"), F.lit(0.0)).alias("image_mode"),
        F.coalesce((year - 2000).cast("double"), F.lit(0.0)).alias("year_c"),
        year.isNull().cast("double").alias("no_year"),
        F.log1p(F.greatest(F.coalesce(price, F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        price.isNull().cast("double").alias("no_price"),
        F.size(split_list("book_authors")).cast("double").alias("n_authors"),
        F.log1p(F.coalesce(F.length("book_description"), F.lit(0)).cast("double")).alias("desc_len"),
    )


SHRINKAGE = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_regressor(books: DataFrame, reg: float = 0.3) -> DataFrame:
    """Predict every book's average rating (clipped to 1..5) from its other catalog fields.

    A ridge-regularized linear model is fitted on four fifths of the training
    books; the remaining fifth (chosen by a second hash of book_id) picks how
    far predictions move from the training mean.  Features without signal
    therefore fall back to the mean instead of adding noise.
    """
    feats = rating_features(books)
    cats = ["language_s", "category_s", "sale_s"]
    nums = ["pages", "ebook", "text_mode", "image_mode", "year_c", "no_year", "log_price", "no_price",
            "n_authors", "desc_len"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=nums + [f"{c}_v" for c in cats], outputCol="features"),
            LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=True),
        ]
    )
    train = feats.filter(F.col("rated") & ~in_holdout())
    tune = F.pmod(F.xxhash64(F.col("book_id"), F.lit(17)), F.lit(HOLDOUT_BUCKETS)) == 0
    fit_rows, tune_rows = train.filter(~tune), train.filter(tune)
    mean = F.lit(fit_rows.agg(F.avg("label")).first()[0])
    model = pipeline.fit(fit_rows)
    errors = model.transform(tune_rows).agg(
        *[F.avg((_clip(mean + a * (F.col("prediction") - mean)) - F.col("label")) ** 2).alias(f"e{i}")
          for i, a in enumerate(SHRINKAGE)]
    ).first()
    best = min(range(len(SHRINKAGE)), key=lambda i: (errors[f"e{i}"] if errors[f"e{i}"] is not None else 0, i))
    alpha = SHRINKAGE[best]
    scored = model.transform(feats)
    return scored.select(
        "book_id", _clip(mean + F.lit(alpha) * (F.col("prediction") - mean)).alias("predicted_rating")
    )


def _main_category() -> Column:
    return trim_space(F.substring_index(F.col("categories"), ",", 1))


def _text() -> Column:
    return F.concat_ws(" ", F.coalesce("book_title", F.lit("")), F.coalesce("book_subtitle", F.lit("")),
                       F.coalesce("book_description", F.lit("")))


def _text_stages(out: str, features: int):
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol=out, minDocFreq=2),
    ]


def _words(col: str, out: str, features: int):
    return [
        RegexTokenizer(inputCol=col, outputCol=f"{out}_tok", pattern=r"\W+", minTokenLength=2),
        StopWordsRemover(inputCol=f"{out}_tok", outputCol=f"{out}_words"),
        HashingTF(inputCol=f"{out}_words", outputCol=out, numFeatures=features),
    ]


def _classifier_input(books: DataFrame) -> DataFrame:
    return books.select(
        "book_id",
        F.concat_ws(" ", F.coalesce("book_title", F.lit("")), F.coalesce("book_subtitle", F.lit(""))).alias("head"),
        F.coalesce("book_description", F.lit("")).alias("body"),
        _main_category().alias("category"),
    )


def category_classifier_model(books: DataFrame):
    """Fit the text classifier on labelled books outside the holdout.

    Title and subtitle words and description words are counted in separate
    hashed feature blocks, so the short, telling title is not drowned by the
    long description; a multinomial naive Bayes model learns from the counts
    in one distributed pass.  Returns (label indexer, model, labelled rows).
    """
    rows = _classifier_input(books)
    labelled = rows.filter(F.col("category").isNotNull() & (F.col("category") != ""))
    train = labelled.filter(~in_holdout())
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip").fit(train)
    pipeline = Pipeline(
        stages=[
            *_words("head", "head_tf", 1 << 15),
            *_words("body", "body_tf", 1 << 15),
            VectorAssembler(inputCols=["head_tf", "body_tf"], outputCol="features"),
            NaiveBayes(smoothing=0.5, modelType="multinomial"),
        ]
    )
    return indexer, pipeline.fit(indexer.transform(train)), labelled


def predicted_labels(indexer, scored: DataFrame) -> DataFrame:
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.withColumn("predicted_category", F.element_at(labels, F.col("prediction").cast("int") + 1))


def category_classifier(books: DataFrame) -> DataFrame:
    """Suggest a main category for books stored without categories, from title, subtitle and description."""
    indexer, model, _ = category_classifier_model(books)
    unlabelled = _classifier_input(books.filter(F.col("categories").isNull() | (F.col("categories") == "")))
    return predicted_labels(indexer, model.transform(unlabelled)).select("book_id", "predicted_category")


def description_topic_clusters(books: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster book descriptions into ``k`` topics (TF-IDF, unit length, k-means).

    One row per book with a non-blank description: its topic and the topic's
    most frequent words among its members, for browsing.
    """
    docs = books.filter(F.col("book_description").isNotNull() & (F.trim("book_description") != "")).select(
        "book_id", F.col("book_description").alias("text")
    )
    pipeline = Pipeline(
        stages=[
            *_text_stages("tfidf", 1 << 16),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=30),
        ]
    )
    assigned = pipeline.fit(docs).transform(docs).select("book_id", F.col("prediction").alias("topic"), "words")
    counts = assigned.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").count()
    top = top_k_per_group(counts, "topic", "word", "count", 5)
    words = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(-F.col("count"), "word"))), lambda x: x["word"]).alias(
            "topic_words"
        )
    )
    return assigned.select("book_id", "topic").join(words, "topic").select("book_id", "topic", "topic_words")


def top_k_per_group(df: DataFrame, group: str, item: str, score: str, k: int, salts: int = 64) -> DataFrame:
    """The ``k`` highest-scoring rows per group (ties by item), without ranking a whole group in one task.

    Rows are first ranked within (group, salt) sub-groups, keeping k each;
    only those k * ``salts`` candidates per group are ranked again.
    """
    order = [F.col(score).desc(), F.col(item).asc()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(item), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    candidates = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    second = candidates.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return second.filter(F.col("_r") <= k).drop("_r")
