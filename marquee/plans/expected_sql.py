"""What each query returns, stated independently as DuckDB SQL.

The statements run over the landed tables registered as views under their
names (trending_pages, detail_responses, title_basics, title_ratings,
snapshot_archive). They are written from the job's rules, not from the Spark
plans, and the tests compare each query's rows with them.
"""

_FEED = """
parsed AS (
  SELECT fetch_id, ingested_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM trending_pages),
landed AS (
  SELECT fetch_id, ingested_at, body, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
  FROM parsed),
typed AS (
  SELECT fetch_id, ingested_at, body, doc,
         CASE WHEN json_type(doc, '$.page') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(doc, '$.page') AS BIGINT) END AS page,
         CASE WHEN json_type(doc, '$.total_pages') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(doc, '$.total_pages') AS BIGINT) END AS total_pages,
         CASE WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results') END AS results
  FROM landed),
valid AS (
  SELECT fetch_id, ingested_at, body, page, total_pages, results
  FROM typed WHERE page >= 1 AND page <= 2147483647 AND results IS NOT NULL),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, page ORDER BY ingested_at, body) AS rn
    FROM valid) WHERE rn = 1),
flags AS (
  SELECT fetch_id, page, ingested_at, results,
         (json_array_length(results) = 0 OR page >= coalesce(total_pages, 1) OR page >= 5) AS stop,
         row_number() OVER (PARTITION BY fetch_id ORDER BY page) AS k
  FROM chosen),
kept AS (
  SELECT f.* FROM flags f
  WHERE f.page = f.k
    AND NOT EXISTS (SELECT 1 FROM flags g WHERE g.fetch_id = f.fetch_id AND g.page < f.page AND g.stop)),
flat AS (
  SELECT fetch_id, ingested_at, CAST(page AS INTEGER) AS page, CAST(i AS INTEGER) AS position,
         json_extract(results, '$[' || i || ']')::VARCHAR AS record
  FROM kept, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS t(i)),
bt AS (
  SELECT ingested_at, 'tmdb_trending' AS source,
         CASE WHEN json_exists(record, '$.media_type') THEN json_extract_string(record, '$.media_type')
              ELSE 'unknown' END AS media_type,
         TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS tmdb_id,
         CASE WHEN coalesce(json_extract_string(record, '$.title'), '') = ''
              THEN json_extract_string(record, '$.name') ELSE json_extract_string(record, '$.title') END AS title,
         CASE WHEN coalesce(json_extract_string(record, '$.original_title'), '') = ''
              THEN json_extract_string(record, '$.original_name')
              ELSE json_extract_string(record, '$.original_title') END AS original_title,
         json_extract_string(record, '$.overview') AS overview,
         CASE WHEN isnan(TRY_CAST(json_extract_string(record, '$.popularity') AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(json_extract_string(record, '$.popularity') AS DOUBLE) END AS popularity,
         TRY_CAST(json_extract_string(record, '$.vote_average') AS DOUBLE) AS vote_average,
         TRY_CAST(json_extract_string(record, '$.vote_count') AS BIGINT) AS vote_count,
         CASE WHEN coalesce(json_extract_string(record, '$.release_date'), '') = ''
              THEN json_extract_string(record, '$.first_air_date')
              ELSE json_extract_string(record, '$.release_date') END AS release_date,
         CASE WHEN json_exists(record, '$.genre_ids') THEN json_extract(record, '$.genre_ids')::VARCHAR
              ELSE '[]' END AS genre_ids,
         record AS raw_json
  FROM flat),
lt AS (
  SELECT snapshot_date, tmdb_id, media_type, title, popularity, vote_average, vote_count, release_date
  FROM (SELECT *, CAST(ingested_at AS DATE) AS snapshot_date,
               row_number() OVER (PARTITION BY CAST(ingested_at AS DATE), tmdb_id
                                  ORDER BY ingested_at DESC, media_type ASC NULLS LAST, title ASC NULLS LAST,
                                           popularity ASC NULLS LAST, vote_average ASC NULLS LAST,
                                           vote_count ASC NULLS LAST, release_date ASC NULLS LAST) AS rn
        FROM bt WHERE tmdb_id IS NOT NULL) WHERE rn = 1),
ts AS (SELECT * FROM lt WHERE title IS NOT NULL),
tracker AS (
  SELECT s.snapshot_date, s.tmdb_id, s.title, s.media_type, s.popularity,
         coalesce(s.popularity - y.popularity, 0.0) AS popularity_change,
         CASE WHEN y.popularity IS NULL THEN 'new'
              WHEN s.popularity > y.popularity * 1.05 THEN 'rising'
              WHEN s.popularity < y.popularity * 0.95 THEN 'falling'
              ELSE 'stable' END AS trend_direction
  FROM ts s LEFT JOIN ts y
    ON y.tmdb_id = s.tmdb_id AND y.snapshot_date = CAST(s.snapshot_date - INTERVAL 1 DAY AS DATE)),
velocity AS (
  SELECT snapshot_date, tmdb_id, title, media_type, velocity_score,
         CASE WHEN velocity_score >= 90 AND popularity > 50 THEN 'breakout'
              WHEN velocity_score >= 55 THEN 'climbing'
              WHEN velocity_score <= 45 THEN 'fading'
              ELSE 'steady' END AS velocity_label
  FROM (SELECT *, CASE WHEN hi = lo THEN 50.0 ELSE 100.0 * (popularity_change - lo) / (hi - lo) END AS velocity_score
        FROM (SELECT *, min(popularity_change) OVER (PARTITION BY snapshot_date) AS lo,
                        max(popularity_change) OVER (PARTITION BY snapshot_date) AS hi
              FROM tracker)))
"""

_DETAILS = """,
worklist AS (
  SELECT fetch_id, page, position, ingested_at, tmdb_id, media_type,
         '/' || media_type || '/' || CAST(tmdb_id AS VARCHAR) AS path
  FROM (SELECT fetch_id, page, position, ingested_at,
               TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) AS tmdb_id,
               CASE WHEN json_exists(record, '$.media_type') THEN json_extract_string(record, '$.media_type')
                    ELSE 'movie' END AS media_type
        FROM flat)
  WHERE tmdb_id IS NOT NULL AND tmdb_id <> 0 AND media_type IN ('movie', 'tv')),
responses AS (
  SELECT fetch_id, path, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' END, false) AS is_obj
  FROM detail_responses),
ok_responses AS (
  SELECT fetch_id, path, min(body) AS body
  FROM responses WHERE status BETWEEN 200 AND 299 AND is_obj
  GROUP BY fetch_id, path),
attached AS (
  SELECT w.fetch_id, w.path, w.tmdb_id, w.media_type, w.ingested_at, r.body
  FROM (SELECT fetch_id, path, min(tmdb_id) AS tmdb_id, min(media_type) AS media_type,
               min(ingested_at) AS ingested_at
        FROM worklist GROUP BY fetch_id, path) w
  JOIN ok_responses r USING (fetch_id, path)),
bd AS (
  SELECT ingested_at, 'tmdb_details' AS source, media_type,
         TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS tmdb_id,
         json_extract_string(body, '$.external_ids.imdb_id') AS imdb_id,
         CASE WHEN coalesce(TRY_CAST(json_extract_string(body, '$.runtime') AS INTEGER), 0) = 0
              THEN TRY_CAST(json_extract_string(body, '$.episode_run_time[0]') AS INTEGER)
              ELSE TRY_CAST(json_extract_string(body, '$.runtime') AS INTEGER) END AS runtime,
         TRY_CAST(json_extract_string(body, '$.revenue') AS BIGINT) AS revenue,
         TRY_CAST(json_extract_string(body, '$.budget') AS BIGINT) AS budget,
         CASE WHEN json_exists(body, '$.genres') THEN json_extract(body, '$.genres')::VARCHAR ELSE '[]' END AS genres,
         CASE WHEN json_exists(body, '$.networks') THEN json_extract(body, '$.networks')::VARCHAR ELSE '[]' END AS networks,
         body AS raw_json
  FROM attached),
ld AS (
  SELECT snapshot_date, tmdb_id, media_type, imdb_id, runtime, revenue, budget, genres, networks
  FROM (SELECT *, CAST(ingested_at AS DATE) AS snapshot_date,
               row_number() OVER (PARTITION BY CAST(ingested_at AS DATE), tmdb_id
                                  ORDER BY ingested_at DESC, media_type ASC NULLS LAST, imdb_id ASC NULLS LAST,
                                           runtime ASC NULLS LAST, revenue ASC NULLS LAST, budget ASC NULLS LAST,
                                           genres ASC NULLS LAST, networks ASC NULLS LAST) AS rn
        FROM bd WHERE tmdb_id IS NOT NULL) WHERE rn = 1),
tag_lists AS (
  SELECT snapshot_date, tmdb_id, kind, CASE
           WHEN json_type(tags) = 'ARRAY' THEN json_extract(tags, '$[*]')
           WHEN json_type(tags) = 'OBJECT' THEN [tags]
         END AS elems
  FROM (SELECT snapshot_date, tmdb_id, kind, CASE WHEN json_valid(tags) THEN CAST(tags AS JSON) END AS tags
        FROM (SELECT snapshot_date, tmdb_id, 'genres' AS kind, genres AS tags FROM ld
        UNION ALL SELECT snapshot_date, tmdb_id, 'networks', networks FROM ld))),
tag_names AS (
  SELECT snapshot_date, tmdb_id, kind,
         CASE WHEN elems IS NULL OR NOT coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), true)
              THEN ''
              ELSE coalesce(array_to_string(list_filter(list_transform(elems, lambda e: json_extract_string(e, '$.name')),
                                                        lambda n: n IS NOT NULL AND n <> ''), '|'), '') END AS names
  FROM tag_lists),
br AS (
  SELECT landed_at AS ingested_at, 'imdb_ratings' AS source, tconst,
         CASE WHEN regexp_matches(averageRating, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN TRY_CAST(averageRating AS DOUBLE) END AS average_rating,
         CASE WHEN regexp_matches(numVotes, '^[+-]?[0-9]+$') THEN TRY_CAST(numVotes AS BIGINT) END AS num_votes
  FROM title_ratings),
lr AS (
  SELECT tconst, average_rating, num_votes
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst
                                     ORDER BY ingested_at DESC, average_rating ASC NULLS LAST,
                                              num_votes ASC NULLS LAST) AS rn
        FROM br WHERE tconst IS NOT NULL) WHERE rn = 1),
silver AS (
  SELECT t.snapshot_date, t.media_type, t.tmdb_id, d.imdb_id, t.title,
         CASE WHEN regexp_matches(substr(t.release_date, 1, 4), '^[0-9]+$')
              THEN CAST(substr(t.release_date, 1, 4) AS INTEGER) END AS release_year,
         d.runtime AS runtime_minutes,
         coalesce(g.names, '') AS genres, coalesce(n.names, '') AS networks,
         t.popularity, t.vote_average AS tmdb_vote_average, t.vote_count AS tmdb_vote_count,
         r.average_rating AS imdb_rating, r.num_votes AS imdb_vote_count, d.revenue, d.budget
  FROM ts t
  LEFT JOIN ld d USING (snapshot_date, tmdb_id)
  LEFT JOIN tag_names g ON g.snapshot_date = t.snapshot_date AND g.tmdb_id = t.tmdb_id AND g.kind = 'genres'
  LEFT JOIN tag_names n ON n.snapshot_date = t.snapshot_date AND n.tmdb_id = t.tmdb_id AND n.kind = 'networks'
  LEFT JOIN lr r ON r.tconst = d.imdb_id),
genre_perf AS (
  SELECT snapshot_date, genre, count(*) AS title_count,
         CASE WHEN sum(coalesce(imdb_vote_count, 0)) > 0
              THEN sum(coalesce(imdb_rating, 0.0) * coalesce(imdb_vote_count, 0))
                   / sum(coalesce(imdb_vote_count, 0)) END AS weighted_imdb_rating,
         avg(popularity) AS avg_popularity
  FROM (SELECT *, trim(unnest(string_split(genres, '|'))) AS genre FROM silver)
  WHERE genre <> ''
  GROUP BY snapshot_date, genre HAVING count(*) >= 3),
network_card AS (
  SELECT snapshot_date, network, count(*) AS title_count, avg(imdb_rating) AS avg_imdb_rating,
         avg(popularity) AS avg_popularity
  FROM (SELECT *, trim(unnest(string_split(networks, '|'))) AS network FROM silver WHERE media_type = 'tv')
  WHERE network <> ''
  GROUP BY snapshot_date, network HAVING count(*) >= 3),
engagement AS (
  SELECT snapshot_date, CAST(release_year - release_year % 10 AS INTEGER) AS release_decade, media_type,
         count(*) AS title_count, avg(popularity) AS avg_popularity, avg(imdb_rating) AS avg_imdb_rating
  FROM silver WHERE release_year BETWEEN 1950 AND 2025
  GROUP BY ALL)
"""


def _with(select: str, details: bool = False) -> str:
    """The feed CTEs (and the detail and ratings ones), then select.

    A select that starts with ',' adds CTEs of its own before its final SELECT.
    """
    return "WITH " + _FEED + (_DETAILS if details else "") + "\n" + select


TRENDING_PAGES_FLATTEN_SQL = _with("SELECT fetch_id, ingested_at, page, position, record FROM flat")
BRONZE_TRENDING_SQL = _with("SELECT * FROM bt")
LATEST_TRENDING_SQL = _with("SELECT * FROM lt")
RELEASE_YEAR_SQL = _with("""
SELECT snapshot_date, tmdb_id,
       CASE WHEN regexp_matches(substr(release_date, 1, 4), '^[0-9]+$')
            THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year
FROM lt""")
TRENDING_TRACKER_SQL = _with("SELECT * FROM tracker")
CONTENT_VELOCITY_SQL = _with("SELECT * FROM velocity")
TREND_DIRECTION_COUNTS_SQL = _with("""
SELECT snapshot_date, trend_direction, count(*) AS titles FROM tracker GROUP BY ALL""")
DAILY_POPULARITY_RANK_SQL = _with("""
SELECT snapshot_date, tmdb_id, popularity,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS LAST, tmdb_id) AS popularity_rank
FROM ts""")
TRENDING_STREAKS_SQL = _with("""
SELECT tmdb_id, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end, count(*) AS days
FROM (SELECT tmdb_id, snapshot_date,
             snapshot_date - CAST(row_number() OVER (PARTITION BY tmdb_id ORDER BY snapshot_date) AS INTEGER) AS island
      FROM ts)
GROUP BY tmdb_id, island""")
TITLE_TREND_SUMMARY_SQL = _with("""
SELECT tmdb_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS days_present,
       max(popularity) AS peak_popularity,
       min(snapshot_date) FILTER (WHERE popularity = peak) AS peak_date,
       arg_max(struct_pack(t := title, m := media_type), snapshot_date).t AS last_title,
       arg_max(struct_pack(t := title, m := media_type), snapshot_date).m AS last_media_type
FROM (SELECT *, max(popularity) OVER (PARTITION BY tmdb_id) AS peak FROM ts)
GROUP BY tmdb_id""")
REFRESH_STATUS_SQL = _with("""
SELECT max(snapshot_date) AS latest_date, count(DISTINCT snapshot_date) AS date_count FROM tracker""")
AVAILABLE_DATES_SQL = _with("SELECT DISTINCT snapshot_date FROM tracker ORDER BY snapshot_date DESC")
TRENDING_LEADERBOARD_SQL = _with("""
SELECT snapshot_date, CAST(position AS INTEGER) AS position, tmdb_id, title, media_type, popularity,
       popularity_change, trend_direction,
       CASE trend_direction WHEN 'rising' THEN '↑' WHEN 'falling' THEN '↓' WHEN 'stable' THEN '→'
                            WHEN 'new' THEN '★' ELSE '?' END AS glyph
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS LAST, tmdb_id) AS position
      FROM tracker)
WHERE position <= 20""")
TOP_TITLE_TREND_SQL = _with(""",
dates AS (SELECT DISTINCT snapshot_date FROM tracker ORDER BY snapshot_date DESC LIMIT 7),
leaders AS (
  SELECT title FROM tracker WHERE snapshot_date = (SELECT max(snapshot_date) FROM tracker)
  ORDER BY popularity DESC NULLS LAST, tmdb_id LIMIT 5)
SELECT snapshot_date, tmdb_id, title, popularity FROM tracker
WHERE snapshot_date IN (SELECT snapshot_date FROM dates)
  AND title IN (SELECT title FROM leaders)
  AND (SELECT count(*) FROM dates) >= 2""")
VELOCITY_POOL = """,
pool AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                              ORDER BY velocity_score DESC, tmdb_id) AS pool_rank
                 FROM velocity) WHERE pool_rank <= 50)"""
VELOCITY_CLIMBERS_SQL = _with(VELOCITY_POOL + """
SELECT snapshot_date, CAST(pool_rank AS INTEGER) AS pool_rank, tmdb_id, title, media_type, velocity_score, velocity_label
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY pool_rank) AS k
      FROM pool WHERE velocity_label IN ('breakout', 'climbing'))
WHERE k <= 10""")
VELOCITY_FADERS_SQL = _with(VELOCITY_POOL + """
SELECT snapshot_date, CAST(pool_rank AS INTEGER) AS pool_rank, tmdb_id, title, media_type, velocity_score,
       velocity_label, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY pool_rank DESC) AS position
      FROM pool WHERE velocity_label = 'fading')
WHERE position <= 10""")
VELOCITY_LABEL_COUNTS_SQL = _with(VELOCITY_POOL + """
SELECT snapshot_date, velocity_label, count(*) AS titles FROM pool GROUP BY ALL""")
MEDIA_TYPE_COLLISIONS_SQL = _with("""
SELECT CAST(ingested_at AS DATE) AS snapshot_date, tmdb_id, count(*) AS row_count,
       coalesce(array_to_string(list_sort(list_distinct(list(title))), '|'), '') AS titles
FROM bt WHERE tmdb_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(media_type = 'movie') AND bool_or(media_type = 'tv')""")
APPROX_DISTINCT_TITLES_SQL = _with("""
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS records, count(DISTINCT tmdb_id) AS distinct_titles
FROM bt GROUP BY ALL""")
DETAIL_WORKLIST_SQL = _with("SELECT * FROM worklist", details=True)
DETAIL_RESPONSES_ATTACH_SQL = _with("SELECT * FROM attached", details=True)
BRONZE_DETAILS_SQL = _with("SELECT * FROM bd", details=True)
LATEST_DETAILS_SQL = _with("SELECT * FROM ld", details=True)
GENRE_NAMES_SQL = _with("""
SELECT snapshot_date, tmdb_id, names AS genre_names FROM tag_names WHERE kind = 'genres'""", details=True)
NETWORK_NAMES_SQL = _with("""
SELECT snapshot_date, tmdb_id, names AS network_names FROM tag_names WHERE kind = 'networks'""", details=True)
BRONZE_RATINGS_SQL = _with("SELECT * FROM br", details=True)
LATEST_RATINGS_SQL = _with("SELECT * FROM lr", details=True)
SILVER_TITLES_SQL = _with("SELECT * FROM silver", details=True)
GENRE_PERFORMANCE_SQL = _with("SELECT * FROM genre_perf", details=True)
NETWORK_SCORECARD_SQL = _with("SELECT * FROM network_card", details=True)
CATALOG_ENGAGEMENT_SQL = _with("SELECT * FROM engagement", details=True)
GENRE_RANKING_SQL = _with("""
SELECT snapshot_date, genre, title_count, weighted_imdb_rating, avg_popularity, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                   ORDER BY round(weighted_imdb_rating, 6) DESC, genre) AS position
      FROM genre_perf WHERE weighted_imdb_rating IS NOT NULL)
WHERE position <= 15""", details=True)
GENRE_SCATTER_SQL = _with("SELECT * FROM genre_perf WHERE weighted_imdb_rating IS NOT NULL", details=True)
NETWORK_RANKING_SQL = _with("""
SELECT snapshot_date, network, title_count, avg_imdb_rating, avg_popularity, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                   ORDER BY round(avg_imdb_rating, 6) DESC NULLS LAST, network) AS position
      FROM network_card)
WHERE position <= 25""", details=True)
NETWORK_SCATTER_SQL = _with("SELECT * FROM network_card WHERE avg_imdb_rating IS NOT NULL", details=True)
DECADE_REPORT_SQL = _with("""
SELECT snapshot_date, release_decade, CAST(release_decade AS VARCHAR) || 's' AS decade_label, media_type,
       title_count, avg_popularity, avg_imdb_rating
FROM engagement ORDER BY snapshot_date, release_decade, media_type NULLS LAST""", details=True)
DECADE_RATING_VIEW_SQL = _with("""
SELECT snapshot_date, release_decade, CAST(release_decade AS VARCHAR) || 's' AS decade_label, media_type,
       title_count, avg_popularity, avg_imdb_rating
FROM engagement WHERE avg_imdb_rating IS NOT NULL
ORDER BY snapshot_date, release_decade, media_type NULLS LAST""", details=True)
SILVER_COVERAGE_SQL = _with("""
SELECT s.snapshot_date, count(*) AS titles,
       count(*) FILTER (WHERE d.tmdb_id IS NULL) AS without_details,
       count(*) FILTER (WHERE s.imdb_rating IS NULL) AS without_rating,
       count(*) FILTER (WHERE s.release_year IS NULL) AS year_null,
       count(*) FILTER (WHERE s.release_year < 1950) AS year_before_1950,
       count(*) FILTER (WHERE s.release_year > 2025) AS year_after_2025,
       count(*) FILTER (WHERE s.media_type IS NULL OR s.media_type NOT IN ('movie', 'tv')) AS other_types
FROM silver s LEFT JOIN ld d USING (snapshot_date, tmdb_id)
GROUP BY s.snapshot_date""", details=True)
NAMESAKE_TITLES_SQL = _with("""
SELECT snapshot_date, title, count(DISTINCT tmdb_id) AS id_count,
       array_to_string(list_transform(list_sort(list_distinct(list(tmdb_id))), lambda x: CAST(x AS VARCHAR)), ',') AS ids
FROM silver GROUP BY snapshot_date, title HAVING count(DISTINCT tmdb_id) >= 2""", details=True)
RATING_DRIFT_SQL = _with(""",
drops AS (
  SELECT tconst, ingested_at, average_rating, num_votes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, ingested_at
                                 ORDER BY average_rating ASC NULLS LAST, num_votes ASC NULLS LAST) AS rn
    FROM br WHERE tconst IS NOT NULL) WHERE rn = 1),
paired AS (
  SELECT d.*, p.ingested_at AS previous_landed_at, p.average_rating AS previous_rating, p.num_votes AS previous_votes
  FROM drops d JOIN drops p ON p.tconst = d.tconst
   AND p.ingested_at = (SELECT max(q.ingested_at) FROM drops q WHERE q.tconst = d.tconst AND q.ingested_at < d.ingested_at))
SELECT ingested_at AS landed_at, tconst, previous_landed_at, previous_rating, average_rating, previous_votes, num_votes,
       average_rating - previous_rating AS rating_change, num_votes - previous_votes AS vote_change
FROM paired
WHERE average_rating IS DISTINCT FROM previous_rating OR num_votes IS DISTINCT FROM previous_votes""", details=True)
TITLE_BASICS_SCAN_SQL = """
SELECT """ + ", ".join(
    f"CASE WHEN {src} = '\\N' OR {src} = '' THEN NULL ELSE {src} END AS {dst}"
    for src, dst in (("tconst", "tconst"), ("titleType", "title_type"), ("primaryTitle", "primary_title"),
                     ("originalTitle", "original_title"), ("isAdult", "is_adult"), ("startYear", "start_year"),
                     ("endYear", "end_year"), ("runtimeMinutes", "runtime_minutes"), ("genres", "genres"))) + """
FROM title_basics WHERE titleType IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie')"""
TITLE_RATINGS_SCAN_SQL = _with("""
SELECT ingested_at AS landed_at, tconst, average_rating, num_votes FROM br""", details=True)
DETAIL_STATUS_COUNTS_SQL = _with(""",
fetch_days AS (SELECT fetch_id, CAST(min(ingested_at) AS DATE) AS fetch_date FROM flat GROUP BY fetch_id)
SELECT f.fetch_date, r.status, count(*) AS responses
FROM detail_responses r LEFT JOIN fetch_days f USING (fetch_id)
GROUP BY ALL""")
DETAIL_FETCH_GAPS_SQL = _with(""",
wanted AS (SELECT DISTINCT fetch_id, path FROM worklist),
tried AS (
  SELECT fetch_id, path, count(*) AS attempts,
         bool_or(status BETWEEN 200 AND 299 AND is_obj) AS any_ok
  FROM responses GROUP BY fetch_id, path)
SELECT * FROM (
  SELECT coalesce(w.fetch_id, t.fetch_id) AS fetch_id, coalesce(w.path, t.path) AS path,
         CASE WHEN w.fetch_id IS NOT NULL AND t.fetch_id IS NULL THEN 'missing'
              WHEN w.fetch_id IS NOT NULL AND NOT t.any_ok THEN 'failed'
              WHEN w.fetch_id IS NULL AND t.any_ok THEN 'orphan' END AS gap,
         coalesce(t.attempts, 0) AS attempts
  FROM wanted w FULL OUTER JOIN tried t ON w.fetch_id = t.fetch_id AND w.path = t.path)
WHERE gap IS NOT NULL""", details=True)
FETCH_PAGE_AUDIT_SQL = _with("""
SELECT l.fetch_id, count(*) AS landings,
       (SELECT count(DISTINCT page) FROM valid v WHERE v.fetch_id = l.fetch_id) AS valid_pages,
       (SELECT count(DISTINCT page) FROM flat f WHERE f.fetch_id = l.fetch_id) AS used_pages,
       (SELECT count(*) FROM flat f WHERE f.fetch_id = l.fetch_id) AS records,
       min(l.ingested_at) AS first_ingested_at
FROM landed l GROUP BY l.fetch_id""")
LANDED_PAYLOAD_QUARANTINE_SQL = _with("""
SELECT 'trending_pages' AS source, fetch_id, CAST(NULL AS VARCHAR) AS path, CAST(NULL AS INTEGER) AS status,
       ingested_at, body
FROM trending_pages landed WHERE NOT EXISTS (
  SELECT 1 FROM valid v WHERE v.fetch_id IS NOT DISTINCT FROM landed.fetch_id
    AND v.ingested_at IS NOT DISTINCT FROM landed.ingested_at AND v.body IS NOT DISTINCT FROM landed.body)
UNION ALL
SELECT 'detail_responses', fetch_id, path, status, CAST(NULL AS TIMESTAMP), body
FROM responses WHERE status BETWEEN 200 AND 299 AND NOT is_obj""", details=True)
MISSING_SNAPSHOT_DATES_SQL = _with("""
SELECT snapshot_date, count(*) AS expected_rows FROM ts
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM snapshot_archive)
GROUP BY snapshot_date""")
HISTORY_MERGE_EXPORT_SQL = _with("""
SELECT * FROM silver
UNION ALL
SELECT * FROM snapshot_archive WHERE snapshot_date NOT IN (SELECT snapshot_date FROM silver)""", details=True)
HISTORY_RESTORE_SQL = _with("""
SELECT * FROM silver
UNION ALL
SELECT * FROM snapshot_archive
WHERE snapshot_date <> DATE '2026-09-20' AND snapshot_date NOT IN (SELECT snapshot_date FROM silver)""", details=True)
SNAPSHOT_REPLACE_SQL = _with("""
SELECT * FROM snapshot_archive WHERE snapshot_date NOT BETWEEN DATE '2026-09-30' AND DATE '2026-10-05'
UNION ALL
SELECT * FROM silver WHERE snapshot_date BETWEEN DATE '2026-09-30' AND DATE '2026-10-05'""", details=True)
SNAPSHOT_SLICE_SQL = _with("SELECT * FROM tracker WHERE snapshot_date = DATE '2026-10-15'")
STALE_GOLD_DATES_SQL = _with("""
SELECT m.table_name, r.d AS snapshot_date
FROM (VALUES (DATE '2026-10-05'), (DATE '2026-10-12')) r(d),
     (VALUES ('genre_performance'), ('network_scorecard'), ('catalog_engagement'),
             ('trending_tracker'), ('content_velocity')) m(table_name)
UNION
SELECT m.table_name, CAST(r.d + INTERVAL 1 DAY AS DATE)
FROM (VALUES (DATE '2026-10-05'), (DATE '2026-10-12')) r(d),
     (VALUES ('trending_tracker'), ('content_velocity')) m(table_name)
WHERE CAST(r.d + INTERVAL 1 DAY AS DATE) IN (SELECT snapshot_date FROM ts)""")
_METRIC_COUNTS = """,
counts AS (
  SELECT snapshot_date, 'trending_tracker' AS name, count(*) AS n FROM tracker GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'genre_performance', count(*) FROM genre_perf GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'network_scorecard', count(*) FROM network_card GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'content_velocity', count(*) FROM velocity GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'catalog_engagement', count(*) FROM engagement GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'silver_titles', count(*) FROM silver GROUP BY ALL)"""
GOLD_SUMMARY_SQL = _with(_METRIC_COUNTS + """
SELECT d.snapshot_date, m.metric, coalesce(c.n, 0) AS row_count
FROM (SELECT DISTINCT snapshot_date FROM silver) d
CROSS JOIN (VALUES ('trending_tracker'), ('genre_performance'), ('network_scorecard'),
                   ('content_velocity'), ('catalog_engagement')) m(metric)
LEFT JOIN counts c ON c.snapshot_date = d.snapshot_date AND c.name = m.metric""", details=True)
DAILY_REFRESH_SQL = _with(_METRIC_COUNTS + """
SELECT d.snapshot_date, m.table_name, coalesce(c.n, 0) AS row_count
FROM (SELECT DISTINCT snapshot_date FROM silver) d
CROSS JOIN (VALUES ('silver_titles'), ('trending_tracker'), ('genre_performance'), ('network_scorecard'),
                   ('content_velocity'), ('catalog_engagement')) m(table_name)
LEFT JOIN counts c ON c.snapshot_date = d.snapshot_date AND c.name = m.table_name""", details=True)
BRONZE_BASICS_SQL = """
SELECT TIMESTAMP '2026-10-01 06:00:00' AS ingested_at, 'imdb_basics' AS source, * FROM (""" + TITLE_BASICS_SCAN_SQL + ")"
BRONZE_DUPLICATE_AUDIT_SQL = _with("""
SELECT table_name, ingest_date, sum(copies) AS row_count, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeated_rows
FROM (
  SELECT 'bronze_trending' AS table_name, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS copies
  FROM bt GROUP BY ingested_at, source, media_type, tmdb_id, title, original_title, overview, popularity,
                   vote_average, vote_count, release_date, genre_ids
  UNION ALL
  SELECT 'bronze_details', CAST(ingested_at AS DATE), count(*)
  FROM bd GROUP BY ingested_at, source, media_type, tmdb_id, imdb_id, runtime, revenue, budget, genres, networks
  UNION ALL
  SELECT 'bronze_ratings', CAST(ingested_at AS DATE), count(*)
  FROM br GROUP BY ingested_at, source, tconst, average_rating, num_votes)
GROUP BY table_name, ingest_date""", details=True)
KEY_VIOLATIONS_SQL = _with(""",
kt AS (
  SELECT 'snapshot_archive' AS table_name,
         coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(CAST(tmdb_id AS VARCHAR), '\\N') AS key_text,
         count(*) AS row_count, bool_or(snapshot_date IS NULL OR tmdb_id IS NULL) AS has_null
  FROM snapshot_archive GROUP BY snapshot_date, tmdb_id
  UNION ALL
  SELECT 'silver_titles', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(CAST(tmdb_id AS VARCHAR), '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR tmdb_id IS NULL) FROM silver GROUP BY snapshot_date, tmdb_id
  UNION ALL
  SELECT 'trending_tracker', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(CAST(tmdb_id AS VARCHAR), '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR tmdb_id IS NULL) FROM tracker GROUP BY snapshot_date, tmdb_id
  UNION ALL
  SELECT 'content_velocity', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(CAST(tmdb_id AS VARCHAR), '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR tmdb_id IS NULL) FROM velocity GROUP BY snapshot_date, tmdb_id
  UNION ALL
  SELECT 'genre_performance', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(genre, '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR genre IS NULL) FROM genre_perf GROUP BY snapshot_date, genre
  UNION ALL
  SELECT 'network_scorecard', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|' || coalesce(network, '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR network IS NULL) FROM network_card GROUP BY snapshot_date, network
  UNION ALL
  SELECT 'catalog_engagement', coalesce(CAST(snapshot_date AS VARCHAR), '\\N') || '|'
           || coalesce(CAST(release_decade AS VARCHAR), '\\N') || '|' || coalesce(media_type, '\\N'),
         count(*), bool_or(snapshot_date IS NULL OR release_decade IS NULL OR media_type IS NULL)
  FROM engagement GROUP BY snapshot_date, release_decade, media_type)
SELECT table_name, key_text, row_count FROM kt WHERE row_count > 1 OR has_null""", details=True)


# The streams end equal to the batch tables over the whole input.
TRENDING_STREAM_BRONZE_SQL = BRONZE_TRENDING_SQL
DETAILS_STREAM_BRONZE_SQL = BRONZE_DETAILS_SQL
TRENDING_STREAM_TRACKER_SQL = TRENDING_TRACKER_SQL
INGEST_DAY_COUNTS_STREAM_SQL = _with("""
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS landings,
       count(*) FILTER (WHERE page >= 1 AND page <= 2147483647 AND results IS NOT NULL) AS valid_landings,
       count(DISTINCT fetch_id) AS fetches
FROM typed GROUP BY ALL""")

TITLE_BASICS_JOIN_SQL = _with(", basics AS (" + TITLE_BASICS_SCAN_SQL + """)
SELECT s.*, b.title_type, b.start_year, b.genres AS imdb_genres
FROM silver s LEFT JOIN basics b ON b.tconst = s.imdb_id AND s.imdb_id <> ''""", details=True)
IMDB_LINK_REPAIR_SQL = _with(", basics AS (" + TITLE_BASICS_SCAN_SQL + """),
unlinked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY snapshot_date DESC) AS k FROM silver)
  WHERE k = 1 AND media_type IN ('movie', 'tv')
    AND tmdb_id NOT IN (SELECT tmdb_id FROM silver WHERE imdb_id <> '')),
found AS (
  SELECT u.tmdb_id, u.title, u.media_type, u.release_year, count(b.tconst) AS candidates,
         CASE WHEN count(b.tconst) = 1 THEN min(b.tconst) END AS imdb_id
  FROM unlinked u LEFT JOIN basics b
    ON b.start_year = CAST(u.release_year AS VARCHAR) AND trim(u.title) <> ''
   AND b.title_type IN (CASE u.media_type WHEN 'movie' THEN 'movie' ELSE 'tvSeries' END,
                        CASE u.media_type WHEN 'movie' THEN 'tvMovie' ELSE 'tvMiniSeries' END)
   AND (lower(trim(b.primary_title)) = lower(trim(u.title)) OR lower(trim(b.original_title)) = lower(trim(u.title)))
  GROUP BY ALL)
SELECT f.*, r.average_rating AS imdb_rating, r.num_votes AS imdb_vote_count
FROM found f LEFT JOIN lr r ON r.tconst = f.imdb_id""", details=True)
_HISTORY = """,
history AS (
  SELECT * FROM silver
  UNION ALL
  SELECT * FROM snapshot_archive WHERE snapshot_date NOT IN (SELECT snapshot_date FROM silver))"""
GENRE_TREND_BY_WEEK_SQL = _with(_HISTORY + """
SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, genre, count(DISTINCT snapshot_date) AS days,
       count(*) AS occurrences,
       CASE WHEN sum(coalesce(imdb_vote_count, 0)) > 0
            THEN sum(CASE WHEN isnan(imdb_rating) THEN 0 ELSE coalesce(imdb_rating, 0) END * coalesce(imdb_vote_count, 0))
                 / sum(coalesce(imdb_vote_count, 0)) END AS weighted_imdb_rating
FROM (SELECT *, trim(unnest(string_split(genres, '|'))) AS genre FROM history)
WHERE genre <> '' GROUP BY ALL HAVING count(*) >= 3""", details=True)
_VERSIONED = ("media_type", "imdb_id", "title", "release_year", "runtime_minutes", "genres", "networks")
TITLE_VERSIONS_SQL = _with(_HISTORY + """,
known AS (
  SELECT tmdb_id, snapshot_date, nullif(nullif(trim(media_type), ''), 'unknown') AS media_type,
         nullif(trim(imdb_id), '') AS imdb_id, nullif(trim(title), '') AS title, release_year, runtime_minutes,
         nullif(trim(genres), '') AS genres, nullif(trim(networks), '') AS networks
  FROM history),
filled AS (
  SELECT tmdb_id, snapshot_date, """ + ", ".join(
    f"last_value({a} IGNORE NULLS) OVER so_far AS {a}" for a in _VERSIONED) + """
  FROM known WINDOW so_far AS (PARTITION BY tmdb_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)),
marked AS (
  SELECT *, lag(snapshot_date) OVER days IS NULL OR """ + " OR ".join(
    f"{a} IS DISTINCT FROM lag({a}) OVER days" for a in _VERSIONED) + """ AS starts
  FROM filled WINDOW days AS (PARTITION BY tmdb_id ORDER BY snapshot_date)),
starts AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY tmdb_id ORDER BY snapshot_date) AS following FROM marked WHERE starts)
SELECT s.tmdb_id, s.snapshot_date AS valid_from, CAST(s.following - INTERVAL 1 DAY AS DATE) AS valid_to,
       (SELECT count(*) FROM history h WHERE h.tmdb_id = s.tmdb_id AND h.snapshot_date >= s.snapshot_date
          AND h.snapshot_date < coalesce(s.following, DATE '9999-12-31')) AS days_seen,
       """ + ", ".join(f"s.{a}" for a in _VERSIONED) + """
FROM starts s""", details=True)
_COMPARED = ("media_type", "imdb_id", "title", "release_year", "runtime_minutes", "genres", "networks", "popularity",
             "tmdb_vote_average", "tmdb_vote_count", "imdb_rating", "imdb_vote_count", "revenue", "budget")
ARCHIVE_RESTATEMENT_SQL = _with(""",
a AS (SELECT * FROM snapshot_archive WHERE snapshot_date IN (SELECT snapshot_date FROM silver)),
n AS (SELECT * FROM silver WHERE snapshot_date IN (SELECT snapshot_date FROM snapshot_archive))
SELECT snapshot_date, tmdb_id, 'added' AS change, '' AS changed_columns FROM n ANTI JOIN a USING (snapshot_date, tmdb_id)
UNION ALL
SELECT snapshot_date, tmdb_id, 'removed', '' FROM a ANTI JOIN n USING (snapshot_date, tmdb_id)
UNION ALL
SELECT * FROM (
  SELECT snapshot_date, tmdb_id, 'changed', concat_ws(',', """ + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED) + """) AS names
  FROM a JOIN n USING (snapshot_date, tmdb_id)) WHERE names <> ''""", details=True)
RESUME_REFRESH_SQL = _with(""",
missing AS (SELECT DISTINCT snapshot_date AS d FROM silver WHERE snapshot_date NOT IN (SELECT snapshot_date FROM snapshot_archive)),
h AS (
  SELECT * FROM snapshot_archive
  UNION ALL SELECT * FROM silver WHERE snapshot_date IN (SELECT d FROM missing)),
wanted AS (
  SELECT d, t FROM missing, (VALUES ('silver_titles'), ('trending_tracker'), ('genre_performance'), ('network_scorecard'),
                                    ('content_velocity'), ('catalog_engagement')) v(t)
  UNION
  SELECT CAST(d + INTERVAL 1 DAY AS DATE), t FROM missing, (VALUES ('trending_tracker'), ('content_velocity')) v(t)
  WHERE CAST(d + INTERVAL 1 DAY AS DATE) IN (SELECT snapshot_date FROM h)),
per_day AS (
  SELECT s.snapshot_date, count(*) AS n, count(y.popularity) AS compared
  FROM h s LEFT JOIN h y ON y.tmdb_id = s.tmdb_id AND y.snapshot_date = CAST(s.snapshot_date - INTERVAL 1 DAY AS DATE)
  GROUP BY ALL),
counts AS (
  SELECT snapshot_date, t, n FROM per_day, (VALUES ('silver_titles'), ('trending_tracker'), ('content_velocity')) v(t)
  UNION ALL SELECT snapshot_date, 'genre_performance', count(*) FROM genre_perf GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'network_scorecard', count(*) FROM network_card GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'catalog_engagement', count(*) FROM engagement GROUP BY ALL)
SELECT w.d AS snapshot_date, w.t AS table_name, coalesce(c.n, 0) AS row_count,
       CASE WHEN w.t IN ('trending_tracker', 'content_velocity') THEN p.compared END AS compared
FROM wanted w LEFT JOIN counts c ON c.snapshot_date = w.d AND c.t = w.t LEFT JOIN per_day p ON p.snapshot_date = w.d""",
                          details=True)

RATINGS_AS_OF_SQL = _with("""
SELECT s.* REPLACE (r.average_rating AS imdb_rating, r.num_votes AS imdb_vote_count), r.ingested_at AS rating_landed_at
FROM silver s LEFT JOIN LATERAL (
  SELECT * FROM br WHERE br.tconst = s.imdb_id AND CAST(br.ingested_at AS DATE) <= s.snapshot_date
  ORDER BY br.ingested_at DESC, br.average_rating NULLS LAST, br.num_votes NULLS LAST LIMIT 1) r ON true""", details=True)
CATALOG_REACH_SQL = _with(_HISTORY + ", basics AS (" + TITLE_BASICS_SCAN_SQL + """),
titles AS (
  SELECT b.title_type, b.tconst IN (SELECT imdb_id FROM history WHERE imdb_id IS NOT NULL) AS seen, lr.average_rating,
         CASE WHEN regexp_full_match(b.start_year, '[0-9]{1,4}') THEN CAST(b.start_year AS INTEGER) // 10 * 10 END AS decade
  FROM basics b LEFT JOIN lr USING (tconst))
SELECT title_type, decade AS release_decade, count(*) AS titles, count(*) FILTER (seen) AS trended,
       count(*) FILTER (seen) / count(*) AS share_trended, avg(average_rating) FILTER (seen) AS rating_trended,
       avg(average_rating) FILTER (NOT seen) AS rating_rest
FROM titles GROUP BY ALL""", details=True)
TRENDING_SURVIVAL_SQL = _with(_HISTORY + """,
numbered AS (
  SELECT tmdb_id, media_type, dense_rank() OVER (ORDER BY snapshot_date) AS day FROM history),
marked AS (SELECT *, day - row_number() OVER (PARTITION BY tmdb_id ORDER BY day) AS run FROM numbered),
runs AS (
  SELECT arg_min(coalesce(media_type, '(null)'), day) AS media_type, count(*) AS length, max(day) = (SELECT max(day) FROM numbered) AS still
  FROM marked GROUP BY tmdb_id, run HAVING min(day) > 1),
grid AS (SELECT media_type, unnest(range(1, max(length) + 1)) AS days FROM runs GROUP BY media_type),
counts AS (
  SELECT g.media_type, g.days, count(*) FILTER (r.length >= g.days) AS at_risk,
         count(*) FILTER (r.length = g.days AND NOT r.still) AS ended
  FROM grid g JOIN runs r USING (media_type) GROUP BY ALL)
SELECT nullif(media_type, '(null)') AS media_type, CAST(days AS INTEGER) AS days, at_risk, ended,
       (SELECT product(1 - e.ended / e.at_risk) FROM counts e WHERE e.media_type = c.media_type AND e.days <= c.days) AS share_remaining
FROM counts c""", details=True)
METRIC_ROLLUP_SQL = _with(_HISTORY + """,
members AS (
  SELECT *, 'genre' AS dimension, trim(unnest(string_split(genres, '|'))) AS value FROM history
  UNION ALL SELECT *, 'network', trim(unnest(string_split(networks, '|'))) FROM history WHERE media_type = 'tv'
  UNION ALL SELECT *, 'decade', CAST(release_year // 10 * 10 AS VARCHAR) FROM history WHERE release_year BETWEEN 1950 AND 2025),
periods AS (
  SELECT *, 'day' AS level, snapshot_date AS period_start FROM members
  UNION ALL SELECT *, 'week', CAST(date_trunc('week', snapshot_date) AS DATE) FROM members
  UNION ALL SELECT *, 'all', NULL FROM members)
SELECT dimension, value, level, period_start, count(*) AS occurrences, avg(popularity) AS avg_popularity, avg(imdb_rating) AS avg_imdb_rating,
       CASE WHEN sum(coalesce(imdb_vote_count, 0)) > 0
            THEN sum(coalesce(imdb_rating, 0) * coalesce(imdb_vote_count, 0)) / sum(coalesce(imdb_vote_count, 0)) END AS weighted_imdb_rating
FROM periods WHERE value <> '' GROUP BY ALL HAVING count(*) >= 3""", details=True)

SIMILAR_TRAJECTORIES_SQL = _with(_HISTORY + """,
titles AS (SELECT tmdb_id FROM history GROUP BY tmdb_id HAVING count(DISTINCT snapshot_date) >= 7),
grid AS (SELECT * FROM titles CROSS JOIN (SELECT DISTINCT snapshot_date FROM history)),
series AS (
  SELECT g.tmdb_id, g.snapshot_date, CASE WHEN isfinite(h.popularity) THEN h.popularity ELSE 0 END AS value
  FROM grid g LEFT JOIN history h USING (tmdb_id, snapshot_date)),
centred AS (
  SELECT tmdb_id, snapshot_date, value - avg(value) OVER (PARTITION BY tmdb_id) AS value FROM series
  QUALIFY min(value) OVER (PARTITION BY tmdb_id) < max(value) OVER (PARTITION BY tmdb_id)),
curves AS (SELECT tmdb_id, list(value ORDER BY snapshot_date) AS curve FROM centred GROUP BY tmdb_id),
pairs AS (
  SELECT a.tmdb_id, b.tmdb_id AS neighbour_id, round(list_cosine_similarity(a.curve, b.curve), 12) AS similarity
  FROM curves a JOIN curves b ON a.tmdb_id <> b.tmdb_id)
SELECT *, CAST(row_number() OVER (PARTITION BY tmdb_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank
FROM pairs WHERE similarity > 0 QUALIFY rank <= 10""", details=True)


def by_query() -> dict[str, str]:
    """Statements keyed by the query they state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
