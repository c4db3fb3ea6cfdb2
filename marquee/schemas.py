"""Table schemas, primary keys and payload schemas of the job.

Columns are declared, never inferred, and always matched by name.
"""

from pyspark.sql import types as T

# Landed inputs, as the crawlers and bulk drops deliver them.
TRENDING_PAGES = T.StructType([
    T.StructField("fetch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

DETAIL_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TITLE_BASICS_TEXT = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres")
])

TITLE_RATINGS_TEXT = T.StructType([
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("numVotes", T.StringType()),
])

# The tab-separated bulk ratings file has no landing time column.
RATINGS_TSV = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("numVotes", T.StringType()),
])

# Payload schemas. Scalars are read as text and cast afterwards, and fields
# whose JSON type or absence matters are variants (an absent key is SQL null, a
# JSON null is a variant null). No field can then fail on its type, so the
# corrupt-record column is set exactly when a body is not a well-formed JSON
# object, and one parse serves both the validity check and the fields.
CORRUPT_RECORD = "_corrupt_record"

# Feed page envelope: each results element is kept as its JSON text.
PAGE_ENVELOPE = f"page variant, total_pages variant, results array<string>, {CORRUPT_RECORD} string"

# A trending record.
TRENDING_RECORD = ("id string, media_type variant, title string, name string, original_title string, "
                   "original_name string, overview string, popularity string, vote_average string, "
                   "vote_count string, release_date string, first_air_date string, genre_ids variant, "
                   f"{CORRUPT_RECORD} string")

# A details payload.
DETAIL_PAYLOAD = ("id string, runtime string, episode_run_time variant, revenue string, budget string, "
                  f"genres variant, networks variant, external_ids variant, {CORRUPT_RECORD} string")

# Top-level JSON object with every value kept as text; a null value and an
# absent key stay distinguishable through map_contains_key.
JSON_OBJECT_TEXT = "map<string,string>"

# Genre or network tags inside a details payload.
NAMED_TAGS = "array<struct<name:string>>"

FLATTENED_PAGES = T.StructType([
    T.StructField("fetch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("record", T.StringType()),
])

BRONZE_TRENDING = T.StructType([
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("genre_ids", T.StringType()),
    T.StructField("raw_json", T.StringType()),
])

BRONZE_DETAILS = T.StructType([
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("networks", T.StringType()),
    T.StructField("raw_json", T.StringType()),
])

BRONZE_BASICS = T.StructType([
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
] + [T.StructField(name, T.StringType()) for name in (
    "tconst", "title_type", "primary_title", "original_title", "is_adult",
    "start_year", "end_year", "runtime_minutes", "genres")])

BRONZE_RATINGS = T.StructType([
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("tconst", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_votes", T.LongType()),
])

SILVER_TITLES = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("runtime_minutes", T.IntegerType()),
    T.StructField("genres", T.StringType()),
    T.StructField("networks", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("tmdb_vote_average", T.DoubleType()),
    T.StructField("tmdb_vote_count", T.LongType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("imdb_vote_count", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("budget", T.LongType()),
])

TRENDING_TRACKER = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("popularity_change", T.DoubleType()),
    T.StructField("trend_direction", T.StringType()),
])

GENRE_PERFORMANCE = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("genre", T.StringType()),
    T.StructField("title_count", T.LongType()),
    T.StructField("weighted_imdb_rating", T.DoubleType()),
    T.StructField("avg_popularity", T.DoubleType()),
])

NETWORK_SCORECARD = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("network", T.StringType()),
    T.StructField("title_count", T.LongType()),
    T.StructField("avg_imdb_rating", T.DoubleType()),
    T.StructField("avg_popularity", T.DoubleType()),
])

CONTENT_VELOCITY = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("velocity_score", T.DoubleType()),
    T.StructField("velocity_label", T.StringType()),
])

CATALOG_ENGAGEMENT = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("release_decade", T.IntegerType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("title_count", T.LongType()),
    T.StructField("avg_popularity", T.DoubleType()),
    T.StructField("avg_imdb_rating", T.DoubleType()),
])

# Primary keys of the snapshot and metric tables.
KEYS = {
    "silver_titles": ("snapshot_date", "tmdb_id"),
    "snapshot_archive": ("snapshot_date", "tmdb_id"),
    "trending_tracker": ("snapshot_date", "tmdb_id"),
    "genre_performance": ("snapshot_date", "genre"),
    "network_scorecard": ("snapshot_date", "network"),
    "content_velocity": ("snapshot_date", "tmdb_id"),
    "catalog_engagement": ("snapshot_date", "release_decade", "media_type"),
}

# Key parts a table may hold as null: a null media type forms its own decade group.
NULLABLE_KEY_PARTS = {
    "catalog_engagement": ("media_type",),
}

METRIC_SCHEMAS = {
    "trending_tracker": TRENDING_TRACKER,
    "genre_performance": GENRE_PERFORMANCE,
    "network_scorecard": NETWORK_SCORECARD,
    "content_velocity": CONTENT_VELOCITY,
    "catalog_engagement": CATALOG_ENGAGEMENT,
}

# The metric names in the order the daily job builds them.
METRICS = tuple(METRIC_SCHEMAS)


def select_schema(df, schema):
    """Project df onto schema's columns, by name and in schema order, with schema types."""
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
