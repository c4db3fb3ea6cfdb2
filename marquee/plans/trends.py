"""Views over the whole snapshot history: archived days and newly built ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas, tables
from marquee.operators.tags import explode_tags
from marquee.plans import gold, history
from marquee.workspace import materialize

TEXT_ATTRIBUTES = ("media_type", "imdb_id", "title", "genres", "networks")
ATTRIBUTES = ("media_type", "imdb_id", "title", "release_year", "runtime_minutes", "genres", "networks")


def genre_trend_by_week(snapshots: DataFrame, min_titles: int = gold.MIN_TITLES) -> DataFrame:
    """Per ISO week and genre: days seen, occurrences and vote-weighted rating over all of them."""
    rating = F.coalesce(F.nanvl(F.col("imdb_rating"), F.lit(0.0)), F.lit(0.0))
    votes = F.coalesce(F.col("imdb_vote_count"), F.lit(0))
    per_day = explode_tags(snapshots, "genres", "genre").groupBy("snapshot_date", "genre").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(rating * votes).alias("_rv"), F.sum(votes).alias("_v"))
    weeks = per_day.groupBy(F.date_trunc("week", "snapshot_date").cast("date").alias("week_start"), "genre").agg(
        F.count(F.lit(1)).alias("days"), F.sum("_n").alias("occurrences"),
        F.sum("_rv").alias("_rv"), F.sum("_v").alias("_v"))
    return weeks.filter(F.col("occurrences") >= min_titles).select(
        "week_start", "genre", "days", "occurrences",
        F.when(F.col("_v") > 0, F.col("_rv") / F.col("_v")).alias("weighted_imdb_rating"))


def title_versions(snapshots: DataFrame) -> DataFrame:
    """The spans of days over which a title's attributes stayed the same.

    An unknown attribute keeps its last known value. Days without a row neither
    start nor end a version; the newest version has no ``valid_to``.
    """
    def known(name):
        if name not in TEXT_ATTRIBUTES:
            return F.col(name)
        text = F.nullif(F.trim(F.col(name)), F.lit(""))
        return F.nullif(text, F.lit("unknown")) if name == "media_type" else text

    by_day = Window.partitionBy("tmdb_id").orderBy("snapshot_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    filled = (snapshots.select("tmdb_id", "snapshot_date", *[known(a).alias(a) for a in ATTRIBUTES])
              .select("tmdb_id", "snapshot_date",
                      *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in ATTRIBUTES]))
    now = F.struct(*ATTRIBUTES)
    numbered = (filled.withColumn("_changed", (~now.eqNullSafe(F.lag(now).over(by_day))).cast("int"))
                .withColumn("_version", F.sum("_changed").over(so_far)))
    spans = numbered.groupBy("tmdb_id", "_version", *ATTRIBUTES).agg(
        F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).alias("days_seen"))
    following = F.lead("valid_from").over(Window.partitionBy("tmdb_id").orderBy("valid_from"))
    return spans.withColumn("valid_to", F.date_sub(following, 1)).select(
        "tmdb_id", "valid_from", "valid_to", "days_seen", *ATTRIBUTES)


def archive_restatement(archive: DataFrame, new: DataFrame) -> DataFrame:
    """Titles that an export of ``new`` would add, remove or change on days that the archive holds too."""
    keys = ["snapshot_date", "tmdb_id"]
    values = [f.name for f in schemas.SILVER_TITLES.fields if f.name not in keys]
    # At most one row per calendar day.
    shared = F.broadcast(history.dates_of(archive).join(history.dates_of(new), "snapshot_date", "left_semi"))

    def side(df, name):
        return df.join(shared, "snapshot_date", "left_semi").select(*keys, F.struct(*values).alias(name))

    both = side(archive, "_old").join(side(new, "_new"), keys, "full_outer")
    differing = [F.when(~F.col(f"_old.{v}").eqNullSafe(F.col(f"_new.{v}")), F.lit(v)) for v in values]
    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    compared = both.withColumn("changed_columns", F.when(in_both, F.array_join(F.array(*differing), ",")).otherwise(""))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
               .when(F.col("changed_columns") != "", "changed"))
    return compared.select(*keys, change.alias("change"), "changed_columns").filter("change IS NOT NULL")


def trending_survival(snapshots: DataFrame) -> DataFrame:
    """Per media type and number of days: the runs in the feed that lasted so long, those that ended, and the share that goes on.

    A run is a title's stay over successive days of the feed, whatever days the
    feed itself lacks. Runs from the first day on are left out, since their start
    is unknown; runs up to the last day count as not over (Kaplan-Meier).
    """
    # Calendar days only.
    dates = sorted(row[0] for row in history.dates_of(snapshots).collect())
    days = snapshots.sparkSession.createDataFrame(list(enumerate(dates)), "day int, snapshot_date date")
    by_day = Window.partitionBy("tmdb_id").orderBy("day")
    runs = (snapshots.select("snapshot_date", "tmdb_id", "media_type").join(F.broadcast(days), "snapshot_date")
            .withColumn("_run", F.col("day") - F.row_number().over(by_day))
            .groupBy("tmdb_id", "_run").agg(F.min_by("media_type", "day").alias("media_type"), F.min("day").alias("first"),
                                            F.count("*").alias("length"), F.max(F.col("day") == len(dates) - 1).alias("open"))
            .filter("first > 0"))
    lengths = runs.groupBy("media_type", "length").agg(F.count("*").alias("runs"), F.count_if(~F.col("open")).alias("over"))
    counts = (lengths.select("*", F.explode(F.sequence(F.lit(1), F.col("length").cast("int"))).alias("days"))
              .groupBy("media_type", "days").agg(
                  F.sum("runs").alias("at_risk"),
                  F.sum(F.when(F.col("days") == F.col("length"), F.col("over")).otherwise(0)).alias("ended")))
    so_far = Window.partitionBy("media_type").orderBy("days")
    return counts.withColumn("share_remaining", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))


def metric_rollup(snapshots: DataFrame, min_titles: int = gold.MIN_TITLES) -> DataFrame:
    """Genres, networks and release decades per day, per ISO week and over all days, in one pass.

    ``level`` is day, week or all, and ``period_start`` its first day (null for
    all). A title counts once for each day and tag (``occurrences``); ratings are
    plain means and, weighted by votes, as in the genre metric. Networks are those
    of shows. Groups with fewer than ``min_titles`` occurrences are left out.
    """
    def tags(kind: str, column: str) -> Column:
        names = F.transform(F.split(F.coalesce(column, F.lit("")), "[|]"), F.trim)
        return F.transform(F.filter(names, lambda name: name != ""), lambda name: F.struct(F.lit(kind).alias("dimension"), name.alias("value")))

    year = F.col("release_year")
    decade = F.struct(F.lit("decade").alias("dimension"), (year - F.pmod(year, F.lit(10))).cast("string").alias("value"))
    none = F.array().cast("array<struct<dimension:string,value:string>>")
    members = F.concat(
        tags("genre", "genres"),
        F.when(F.col("media_type") == "tv", tags("network", "networks")).otherwise(none),
        F.when(year.between(gold.MIN_YEAR, gold.MAX_YEAR), F.array(decade)).otherwise(none))
    votes = F.coalesce("imdb_vote_count", F.lit(0))
    rows = (snapshots.select("snapshot_date", F.date_trunc("week", "snapshot_date").cast("date").alias("week"), "popularity", "imdb_rating",
                             votes.alias("votes"), (F.coalesce("imdb_rating", F.lit(0.0)) * votes).alias("weighted"), F.explode(members).alias("member"))
            .select("*", "member.*"))
    group = [F.col("dimension"), F.col("value")]
    totals = rows.groupingSets([[*group, F.col("snapshot_date")], [*group, F.col("week")], group], *group, F.col("snapshot_date"), F.col("week")).agg(
        F.count("*").alias("occurrences"), F.avg("popularity").alias("avg_popularity"), F.avg("imdb_rating").alias("avg_imdb_rating"),
        F.sum("weighted").alias("_weighted"), F.sum("votes").alias("_votes"))
    level = F.when(F.col("snapshot_date").isNotNull(), "day").when(F.col("week").isNotNull(), "week").otherwise("all")
    return totals.filter(F.col("occurrences") >= min_titles).select(
        "dimension", "value", level.alias("level"), F.coalesce("snapshot_date", "week").alias("period_start"), "occurrences",
        "avg_popularity", "avg_imdb_rating", F.when(F.col("_votes") > 0, F.col("_weighted") / F.col("_votes")).alias("weighted_imdb_rating"))


# From landed tables.

def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_merge(gold.silver_materialized(spark, data_dir), tables.snapshot_archive(spark, data_dir))


def build_genre_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_trend_by_week(full_history(spark, data_dir))


def build_title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_versions(full_history(spark, data_dir))


def build_archive_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_restatement(tables.snapshot_archive(spark, data_dir), gold.silver_materialized(spark, data_dir))


def build_trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_survival(materialize(full_history(spark, data_dir)))


def build_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_rollup(full_history(spark, data_dir))
