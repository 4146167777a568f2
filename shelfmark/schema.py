"""Fixed schemas of the catalog and of the raw inputs it is loaded from."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 catalog columns in table order.  The loader fills all but
# search_key; book_id is the key.
BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.StringType(), False),
        T.StructField("search_key", T.StringType()),
        T.StructField("book_title", T.StringType()),
        T.StructField("book_subtitle", T.StringType()),
        T.StructField("book_authors", T.StringType()),
        T.StructField("book_description", T.StringType()),
        T.StructField("industryIdentifiers", T.StringType()),
        T.StructField("text_readingModes", T.BooleanType()),
        T.StructField("image_readingModes", T.BooleanType()),
        T.StructField("pageCount", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("imageLinks", T.StringType()),
        T.StructField("ratingsCount", T.IntegerType()),
        T.StructField("averageRating", T.DecimalType(3, 2)),
        T.StructField("country", T.StringType()),
        T.StructField("saleability", T.StringType()),
        T.StructField("isEbook", T.BooleanType()),
        T.StructField("amount_listPrice", T.DecimalType(10, 2)),
        T.StructField("currencyCode_listPrice", T.StringType()),
        T.StructField("amount_retailPrice", T.DecimalType(10, 2)),
        T.StructField("currencyCode_retailPrice", T.StringType()),
        T.StructField("buyLink", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)

BOOK_COLUMNS = [f.name for f in BOOKS_SCHEMA.fields]

# Columns a load writes (all but search_key).
LOADED_COLUMNS = [c for c in BOOK_COLUMNS if c != "search_key"]

# Columns a repeated id overwrites; every other column keeps its first value.
UPDATED_COLUMNS = ["book_title", "book_authors", "averageRating", "ratingsCount"]

_PRICE = T.StructType(
    [T.StructField("amount", T.DoubleType()), T.StructField("currencyCode", T.StringType())]
)

VOLUME_INFO = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("publisher", T.StringType()),
        T.StructField("publishedDate", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField(
            "industryIdentifiers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("type", T.StringType()), T.StructField("identifier", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "readingModes",
            T.StructType([T.StructField("text", T.BooleanType()), T.StructField("image", T.BooleanType())]),
        ),
        T.StructField("pageCount", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("ratingsCount", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField(
            "imageLinks",
            T.StructType(
                [T.StructField("smallThumbnail", T.StringType()), T.StructField("thumbnail", T.StringType())]
            ),
        ),
    ]
)

SALE_INFO = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("saleability", T.StringType()),
        T.StructField("isEbook", T.BooleanType()),
        T.StructField("listPrice", _PRICE),
        T.StructField("retailPrice", _PRICE),
        T.StructField("buyLink", T.StringType()),
    ]
)

# One raw volume as the search service returns it.
RAW_VOLUME = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("volumeInfo", VOLUME_INFO),
        T.StructField("saleInfo", SALE_INFO),
    ]
)

# Arrival order of a landed row: the load, the term, the page, the slot.
ARRIVAL_KEYS = ["batch_id", "search_key", "start_index", "position"]

VOLUMES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("start_index", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("volumeInfo", VOLUME_INFO),
        T.StructField("saleInfo", SALE_INFO),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("start_index", T.IntegerType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

SEARCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("search_key", T.StringType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("lang_restrict", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

LOAD_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("terms_requested", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "books": BOOKS_SCHEMA,
    "volumes": VOLUMES_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
    "load_batches": LOAD_BATCHES_SCHEMA,
}

# Page size the search service uses unless a term asks for another.
DEFAULT_PAGE_SIZE = 40
# The service serves offsets below this bound only.
OFFSET_LIMIT = 1000
