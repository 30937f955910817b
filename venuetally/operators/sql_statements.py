"""DuckDB SQL stating what several queries return, over the tables as views
named after them (``count_history``, ``venues``, ...). Tests run each
statement and compare it with the Spark query of the same name.

The statements spell out the rules plainly: window functions over whole
groups, correlated maxima, integer arithmetic for exact means. They are a
specification, not the execution plan.
"""

# Rows of usable history: a city and a batch time.
_USABLE = """
    SELECT * FROM count_history
    WHERE city IS NOT NULL AND ingestion_timestamp IS NOT NULL
"""

# Per (city, type, batch): unfiltered total and top-rated (4.5) count.
_BATCH_SUMS = f"""
    SELECT city, place_type, ingestion_timestamp,
           CAST(coalesce(sum(CASE WHEN rating_filter IS NULL THEN "count" ELSE 0 END), 0) AS BIGINT)
               AS total_count,
           CAST(coalesce(sum(CASE WHEN rating_filter = CAST(4.5 AS DOUBLE) THEN "count" ELSE 0 END), 0)
               AS BIGINT) AS excellent_count
    FROM ({_USABLE})
    GROUP BY city, place_type, ingestion_timestamp
"""

PIVOT_COUNTS = f"""
WITH s AS ({_BATCH_SUMS}),
     n AS (SELECT city, max(ingestion_timestamp) AS ts FROM ({_USABLE}) GROUP BY city)
SELECT s.city, s.place_type, s.ingestion_timestamp, s.total_count, s.excellent_count
FROM s JOIN n ON s.city = n.city AND s.ingestion_timestamp = n.ts
"""

LATEST_PER_CITY = f"""
WITH h AS ({_USABLE})
SELECT ingestion_timestamp, city, place_type, rating_filter, "count"
FROM h
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM h AS g WHERE g.city = h.city)
"""

POSITIVE_TOTALS = f"SELECT * FROM ({PIVOT_COUNTS}) WHERE total_count > 0"

# Percentage with 2 decimals, halves away from zero, of the double product.
_PERCENTAGE = "round(CAST(excellent_count AS DOUBLE) / total_count * 100 * 100) / 100"
_RATIO = "CAST(excellent_count AS DOUBLE) / total_count"
_TITLE_CASE = """array_to_string(list_transform(range(1, length(place_type) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(place_type, i - 1, 1), '^[\\p{L}\\p{N}]$')
         THEN upper(substr(place_type, i, 1)) ELSE lower(substr(place_type, i, 1)) END), '')"""
_DISPLAY = f"""CASE WHEN place_type = 'cafe' THEN 'Cafes'
                    WHEN place_type = 'restaurant' THEN 'Restaurants'
                    ELSE {_TITLE_CASE} END"""
_READABLE = "make_timestamp(((ingestion_timestamp + 500000) // 1000000) * 1000)"

EXCELLENCE_PERCENTAGE = f"""
SELECT city, place_type, total_count, excellent_count, {_PERCENTAGE} AS excellence_percentage
FROM ({POSITIVE_TOTALS})
"""

EXCELLENCE_RANK = f"""
SELECT city, place_type,
       CAST(rank() OVER (PARTITION BY place_type ORDER BY {_RATIO} DESC) AS BIGINT) AS excellence_rank
FROM ({POSITIVE_TOTALS})
"""

DASHBOARD_METRICS = f"""
SELECT city, place_type, ingestion_timestamp, total_count, excellent_count,
       {_PERCENTAGE} AS excellence_percentage,
       {_READABLE} AS readable_timestamp,
       {_DISPLAY} AS place_type_display,
       CAST(rank() OVER (PARTITION BY place_type ORDER BY {_RATIO} DESC) AS BIGINT) AS excellence_rank
FROM ({POSITIVE_TOTALS})
"""

READABLE_TIMESTAMP = f"""
SELECT DISTINCT ingestion_timestamp, {_READABLE} AS readable_timestamp
FROM count_history WHERE ingestion_timestamp IS NOT NULL
"""

PLACE_TYPE_DISPLAY = f"""
SELECT DISTINCT place_type, {_DISPLAY} AS place_type_display
FROM count_history WHERE place_type IS NOT NULL
"""

SNAPSHOT_PATH = """
SELECT DISTINCT ingestion_timestamp,
       'cafe_restaurant_data_' || strftime(make_timestamp(ingestion_timestamp // 1000), '%Y%m%d_%H%M%S')
           || '.json' AS legacy_path,
       'maps_data/' || strftime(make_timestamp(ingestion_timestamp // 1000), '%Y-%m-%d')
           || '/maps_data.json' AS dated_path
FROM count_history WHERE ingestion_timestamp IS NOT NULL
"""

# Mean of 2-decimal percentages rounded to 1 decimal, halves away from zero,
# in whole hundredths: sign(s) * floor((2|s| + d) / 2d) / 10 with d = 10 n.
_MEAN_1 = """CASE WHEN count({p}) > 0 THEN
    sign(sum({p})) * ((2 * abs(sum({p})) + 10 * count({p})) // (20 * count({p}))) / 10.0 END"""
_HUNDREDTHS = "CAST(round(excellence_percentage * 100) AS BIGINT)"

KPI_METRICS = f"""
WITH m AS ({DASHBOARD_METRICS}),
     p AS (SELECT *, CASE WHEN place_type = 'cafe' THEN {_HUNDREDTHS} END AS cafe_h,
                     CASE WHEN place_type = 'restaurant' THEN {_HUNDREDTHS} END AS rest_h FROM m)
SELECT CAST(count(DISTINCT city) AS BIGINT) AS total_cities,
       CAST(coalesce(sum(CASE WHEN place_type = 'cafe' THEN total_count END), 0) AS BIGINT) AS total_cafes,
       CAST(coalesce(sum(CASE WHEN place_type = 'restaurant' THEN total_count END), 0) AS BIGINT)
           AS total_restaurants,
       CAST({_MEAN_1.format(p="cafe_h")} AS DOUBLE) AS avg_cafe_top_rated,
       CAST({_MEAN_1.format(p="rest_h")} AS DOUBLE) AS avg_restaurant_top_rated,
       strftime(max(readable_timestamp), '%Y-%m-%d') AS last_updated_formatted
FROM p
"""

QUALITY_SHARE_ANALYSIS = f"""
SELECT city, CAST(sum(total_count) AS BIGINT) AS total_venues,
       avg(excellence_percentage) AS Top_Rated
FROM ({DASHBOARD_METRICS}) GROUP BY city ORDER BY city
"""

VENUE_SCALE_COMPARISON = f"""
SELECT city, place_type_display AS venue_type, total_count AS "count"
FROM ({DASHBOARD_METRICS}) ORDER BY city, place_type
"""

QUALITY_SIZE_CORRELATION = f"""
SELECT CAST(count(*) AS BIGINT) AS cities, corr(CAST(total_venues AS DOUBLE), Top_Rated) AS correlation
FROM ({QUALITY_SHARE_ANALYSIS})
"""

MASKED_CALL_ERRORS = r"""
SELECT call_id, called_at, city, category,
       regexp_replace(error, 'key=[^&\s"'']+', 'key=***', 'g') AS error
FROM (SELECT DISTINCT * FROM responses) WHERE error IS NOT NULL
"""

LAST_UPDATED_FORMATTED = f"""
SELECT strftime(max(readable_timestamp), '%Y-%m-%d') AS last_updated_formatted
FROM ({DASHBOARD_METRICS})
"""

EXPORT_SUMMARY = f"""
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT city) AS BIGINT) AS cities,
       CAST(count(DISTINCT place_type) AS BIGINT) AS place_types
FROM ({DASHBOARD_METRICS})
"""

ORDERED_METRICS = f"""
SELECT city, place_type, excellence_percentage, excellence_rank
FROM ({DASHBOARD_METRICS}) ORDER BY place_type, excellence_percentage DESC, city
"""

# Metrics at the end of the day before the newest batch's day.
METRICS_AS_OF = DASHBOARD_METRICS.replace(
    "FROM count_history",
    "FROM (SELECT * FROM count_history WHERE ingestion_timestamp <= "
    "(SELECT (max(ingestion_timestamp) // 86400000000000) * 86400000000000 - 1 FROM count_history))")

# Metrics at the end of every UTC day d (day numbers since the epoch): per
# city the newest batch up to the end of d, then the usual rules per day.
DAILY_METRICS_SERIES = f"""
WITH h AS ({_USABLE}),
     s AS ({_BATCH_SUMS}),
     b AS (SELECT min(ingestion_timestamp) // 86400000000000 AS d0,
                  max(ingestion_timestamp) // 86400000000000 AS d1
           FROM count_history WHERE ingestion_timestamp IS NOT NULL),
     days AS (SELECT unnest(range(d0, d1 + 1)) AS d FROM b),
     cd AS (SELECT days.d, h.city, max(h.ingestion_timestamp) AS ts
            FROM days JOIN h ON h.ingestion_timestamp < (days.d + 1) * 86400000000000
            GROUP BY days.d, h.city),
     r AS (SELECT cd.d, s.* FROM cd JOIN s ON s.city = cd.city AND s.ingestion_timestamp = cd.ts
           WHERE s.total_count > 0)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, city, place_type, ingestion_timestamp, total_count,
       excellent_count, {_PERCENTAGE} AS excellence_percentage,
       CAST(rank() OVER (PARTITION BY d, place_type ORDER BY {_RATIO} DESC) AS BIGINT) AS excellence_rank
FROM r
"""

STALE_CITIES = f"""
WITH h AS ({_USABLE}),
     c AS (SELECT city, max(ingestion_timestamp) AS last_ns FROM h GROUP BY city),
     g AS (SELECT max(ingestion_timestamp) AS g FROM h)
SELECT city, last_ns, CAST((g - last_ns) // 86400000000000 AS BIGINT) AS lag_days
FROM c, g WHERE last_ns < g
"""

HISTORY_DUPLICATES = """
SELECT ingestion_timestamp, city, place_type, rating_filter, "count", CAST(count(*) AS BIGINT) AS copies
FROM count_history
GROUP BY ingestion_timestamp, city, place_type, rating_filter, "count"
HAVING count(*) > 1
"""

HISTORY_VALIDATION = """
WITH t AS (
    SELECT ingestion_timestamp, city, place_type, coalesce(sum("count"), 0) AS tot
    FROM count_history WHERE rating_filter IS NULL
    GROUP BY ingestion_timestamp, city, place_type
), r AS (
    SELECT h.*, coalesce(t.tot, 0) AS tot
    FROM count_history h LEFT JOIN t
      ON h.ingestion_timestamp = t.ingestion_timestamp AND h.city = t.city AND h.place_type = t.place_type
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ingestion_timestamp, city, place_type, rating_filter, "count")
              AS copy_no
    FROM count_history
)
SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'null_city' AS reason FROM r WHERE city IS NULL
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'null_time' FROM r
    WHERE ingestion_timestamp IS NULL
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'null_count' FROM r WHERE "count" IS NULL
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'negative_count' FROM r WHERE "count" < 0
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'unknown_filter' FROM r
    WHERE rating_filter IS NOT NULL AND rating_filter <> 4.5
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'excellent_above_total' FROM r
    WHERE rating_filter = 4.5 AND "count" > tot
UNION ALL SELECT ingestion_timestamp, city, place_type, rating_filter, "count", 'repeated_row' FROM numbered
    WHERE copy_no > 1
"""

CITY_EXCELLENCE_TREND = f"""
WITH p AS (SELECT *, {_PERCENTAGE} AS excellence_percentage FROM ({_BATCH_SUMS}) WHERE total_count > 0),
     l AS (SELECT *, lag(excellence_percentage) OVER (PARTITION BY city, place_type
                                                      ORDER BY ingestion_timestamp) AS prev_percentage
           FROM p)
SELECT city, place_type, ingestion_timestamp, total_count, excellent_count, excellence_percentage,
       prev_percentage, excellence_percentage - prev_percentage AS change
FROM l
"""

COUNT_TREND_FIT = f"""
WITH p AS (SELECT city, place_type,
                  (ingestion_timestamp - 1735689600000000000) / 86400000000000.0 AS x,
                  CAST(total_count AS DOUBLE) AS y
           FROM ({_BATCH_SUMS}) WHERE total_count > 0)
SELECT city, place_type, CAST(count(*) AS BIGINT) AS n,
       regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) = max(y) THEN 1.0 ELSE regr_r2(y, x) END AS r2
FROM p GROUP BY city, place_type
HAVING count(*) >= 3 AND min(x) < max(x)
"""

# --- venues ---------------------------------------------------------------------

LATEST_LISTINGS = """
SELECT venue_id, snapshot_date, place_id, name, lower(trim(place_type)) AS place_type, types, rating,
       rating_count, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY venue_id, snapshot_date
                                   ORDER BY updated_at DESC, rating DESC NULLS LAST, name,
                                            rating_count DESC NULLS LAST, place_id, place_type) AS rn
      FROM venues)
WHERE rn = 1
"""

VENUE_COUNTS = """
WITH seen AS (SELECT DISTINCT snapshot_date, place_id FROM venues),
     hits AS (
        SELECT v.snapshot_date, v.place_id, c.category, count(DISTINCT v.venue_id) AS n
        FROM venues v JOIN categories c
          ON list_contains(v.types, c.place_type)
         AND (c.rating_filter IS NULL OR c.rating_filter = 0
              OR (v.rating IS NOT NULL AND v.rating >= c.rating_filter))
        GROUP BY v.snapshot_date, v.place_id, c.category)
SELECT s.snapshot_date, s.place_id, p.city, c.category, c.place_type, c.rating_filter,
       CAST(coalesce(h.n, 0) AS BIGINT) AS "count"
FROM seen s CROSS JOIN categories c
JOIN places p ON p.place_id = s.place_id
LEFT JOIN hits h ON h.snapshot_date = s.snapshot_date AND h.place_id = s.place_id AND h.category = c.category
"""

PLACE_CATALOG = "SELECT city, place_id FROM places WHERE city IS NOT NULL AND place_id IS NOT NULL"

# Venue counts as history batches (listing day at midnight UTC, regions of
# one city summed), then the dashboard metrics over them.
TOP_RATED_SHARE = f"""
WITH vc AS ({VENUE_COUNTS}),
     vh AS (SELECT CAST(snapshot_date - DATE '1970-01-01' AS BIGINT) * 86400000000000 AS ingestion_timestamp,
                   city, place_type, rating_filter, CAST(sum("count") AS BIGINT) AS "count"
            FROM vc GROUP BY snapshot_date, city, place_type, rating_filter)
SELECT city, place_type, ingestion_timestamp, total_count, excellent_count, excellence_percentage,
       excellence_rank
FROM ({DASHBOARD_METRICS.replace("FROM count_history", "FROM vh")})
"""

REQUEST_PLAN = """
SELECT p.place_id, p.city, c.position, c.category, c.place_type, c.rating_filter
FROM places p CROSS JOIN categories c
"""

# --- files and the ledger ----------------------------------------------------------

_CANDIDATE = """suffix(path, '.json') AND (contains(path, 'cafe_restaurant_data_')
                                         OR contains(path, 'maps_data.json'))"""
_KEY = """CASE WHEN contains(path, 'cafe_restaurant_data_')
               THEN replace(string_split(path, '_')[-2] || '_' || string_split(path, '_')[-1], '.json', '')
               WHEN regexp_matches(path, '/[0-9]{4}-[0-9]{2}-[0-9]{2}/')
               THEN regexp_extract(path, '/([0-9]{4})-([0-9]{2})-([0-9]{2})/', 1)
                    || regexp_extract(path, '/([0-9]{4})-([0-9]{2})-([0-9]{2})/', 2)
                    || regexp_extract(path, '/([0-9]{4})-([0-9]{2})-([0-9]{2})/', 3) || '_000000'
               ELSE '00000000_000000' END"""

SNAPSHOT_FILES = f"SELECT path, modified_at FROM snapshots WHERE {_CANDIDATE}"

SNAPSHOT_KEY = f"""
WITH k AS (SELECT path, {_KEY} AS snapshot_key FROM snapshots WHERE {_CANDIDATE})
SELECT path, snapshot_key,
       coalesce(regexp_full_match(snapshot_key, '[0-9]{{8}}_[0-9]{{6}}')
                AND try_strptime(snapshot_key, '%Y%m%d_%H%M%S') IS NOT NULL, false) AS valid
FROM k
"""

LATEST_SNAPSHOT_FILE = f"""
SELECT path, {_KEY} AS snapshot_key FROM snapshots WHERE {_CANDIDATE}
ORDER BY snapshot_key DESC, path LIMIT 1
"""

UNPROCESSED_FILES = f"""
SELECT path, modified_at FROM snapshots
WHERE {_CANDIDATE} AND path NOT IN (SELECT path FROM ledger WHERE path IS NOT NULL)
"""

PENDING_FILES = f"""
WITH marks AS (SELECT path, count(*) AS n, min(processed_at) AS first_marked FROM ledger GROUP BY path)
SELECT path, 'unprocessed' AS issue, CAST(NULL AS TIMESTAMPTZ) AS first_marked FROM snapshots
    WHERE {_CANDIDATE} AND path NOT IN (SELECT path FROM marks WHERE path IS NOT NULL)
UNION ALL SELECT path, 'orphan_marker', first_marked FROM marks
    WHERE path NOT IN (SELECT path FROM snapshots)
UNION ALL SELECT path, 'repeated_marker', first_marked FROM marks WHERE n > 1
"""

# --- the call log -------------------------------------------------------------------

FAILED_CALLS_BY_DAY = """
WITH calls AS (SELECT DISTINCT * FROM responses)
SELECT CAST(timezone('UTC', called_at) AS DATE) AS day,
       CASE WHEN regexp_matches(error, '^[0-9]{3}') THEN substr(error, 1, 3)
            WHEN contains(lower(error), 'timed out') THEN 'timeout' ELSE 'other' END AS kind,
       CAST(count(*) AS BIGINT) AS failed_calls, CAST(count(DISTINCT city) AS BIGINT) AS failed_cities
FROM calls WHERE error IS NOT NULL
GROUP BY ALL
"""

# The call log's counts with DuckDB's JSON functions: the "count" member
# decides when present (even null); otherwise the first "insights" element's
# "count". JSON integers are taken; strings only when they are a clean
# integer (white space, optional sign, ASCII digits).
_CALL_BODIES = """
    SELECT call_id, city, category, CASE WHEN json_valid(response) THEN response END AS body
    FROM (SELECT DISTINCT ON (call_id) * FROM responses)
"""
_CLEAN = """CASE WHEN json_type(c) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(c, '$') AS BIGINT)
         WHEN json_type(c) = 'VARCHAR'
              AND regexp_full_match(json_extract_string(c, '$'), '[ \\t\\n\\r\\f\\x0B]*[+-]?[0-9]+[ \\t\\n\\r\\f\\x0B]*')
         THEN TRY_CAST(trim(json_extract_string(c, '$'), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))
                       AS BIGINT) END"""

EXTRACT_COUNTS = f"""
WITH b AS ({_CALL_BODIES}),
     r AS (SELECT *,
                  CASE WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.count')
                       THEN json_extract(body, '$.count')
                       WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.insights') = 'ARRAY'
                            AND json_type(body, '$.insights[0]') = 'OBJECT'
                            AND json_exists(body, '$.insights[0].count')
                       THEN json_extract(body, '$.insights[0].count') END AS c
           FROM b)
SELECT call_id, city, category, {_CLEAN} AS "count" FROM r
"""

LENIENT_COUNT = f"""
WITH b AS ({_CALL_BODIES}),
     r AS (SELECT call_id, json_extract(body, '$.count') AS c FROM b
           WHERE json_type(body) = 'OBJECT' AND json_exists(body, '$.count'))
SELECT call_id,
       CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE CAST(c AS VARCHAR) END AS raw,
       {_CLEAN} AS "count"
FROM r
"""

# History rows per run day from the call log: cities with a failed call that
# day give nothing; otherwise each known label's latest call (ties: greater
# call id) gives a row stamped 06:00 UTC when it carries a count.
RESPONSES_TO_HISTORY = f"""
WITH d AS (SELECT *, CAST(timezone('UTC', called_at) AS DATE) AS run_day
           FROM (SELECT DISTINCT ON (call_id) * FROM responses)),
     failed AS (SELECT DISTINCT run_day, city FROM d WHERE error IS NOT NULL),
     latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_day, city, category
                                                            ORDER BY called_at DESC, call_id DESC) AS rn
                               FROM d) WHERE rn = 1),
     ok AS (SELECT l.* FROM latest l
            WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.run_day = l.run_day AND f.city = l.city)),
     b AS (SELECT ok.run_day, ok.city, c.place_type, c.rating_filter,
                  CASE WHEN json_valid(ok.response) THEN ok.response END AS body
           FROM ok JOIN categories c ON c.category = ok.category),
     r AS (SELECT *,
                  CASE WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.count')
                       THEN json_extract(body, '$.count')
                       WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.insights') = 'ARRAY'
                            AND json_type(body, '$.insights[0]') = 'OBJECT'
                            AND json_exists(body, '$.insights[0].count')
                       THEN json_extract(body, '$.insights[0].count') END AS c
           FROM b),
     n AS (SELECT run_day, city, place_type, rating_filter, {_CLEAN} AS "count" FROM r)
SELECT CAST(run_day - DATE '1970-01-01' AS BIGINT) * 86400000000000 + 21600000000000 AS ingestion_timestamp,
       city, place_type, rating_filter, "count"
FROM n WHERE "count" IS NOT NULL
"""

UNION_HISTORY = f"""
SELECT ingestion_timestamp, city, place_type, rating_filter, "count" FROM count_history
UNION ALL
SELECT ingestion_timestamp, city, place_type, rating_filter, "count" FROM ({RESPONSES_TO_HISTORY})
"""

BY_QUERY = {
    "pivot_counts": PIVOT_COUNTS,
    "latest_per_city": LATEST_PER_CITY,
    "positive_totals": POSITIVE_TOTALS,
    "excellence_percentage": EXCELLENCE_PERCENTAGE,
    "excellence_rank": EXCELLENCE_RANK,
    "dashboard_metrics": DASHBOARD_METRICS,
    "readable_timestamp": READABLE_TIMESTAMP,
    "place_type_display": PLACE_TYPE_DISPLAY,
    "snapshot_path": SNAPSHOT_PATH,
    "kpi_metrics": KPI_METRICS,
    "quality_share_analysis": QUALITY_SHARE_ANALYSIS,
    "venue_scale_comparison": VENUE_SCALE_COMPARISON,
    "last_updated_formatted": LAST_UPDATED_FORMATTED,
    "export_summary": EXPORT_SUMMARY,
    "quality_size_correlation": QUALITY_SIZE_CORRELATION,
    "masked_call_errors": MASKED_CALL_ERRORS,
    "ordered_metrics": ORDERED_METRICS,
    "metrics_as_of": METRICS_AS_OF,
    "stale_cities": STALE_CITIES,
    "history_duplicates": HISTORY_DUPLICATES,
    "history_validation": HISTORY_VALIDATION,
    "city_excellence_trend": CITY_EXCELLENCE_TREND,
    "count_trend_fit": COUNT_TREND_FIT,
    "latest_listings": LATEST_LISTINGS,
    "venue_counts": VENUE_COUNTS,
    "place_catalog": PLACE_CATALOG,
    "select_cities": PLACE_CATALOG,
    "top_rated_share": TOP_RATED_SHARE,
    "daily_metrics_series": DAILY_METRICS_SERIES,
    "request_plan": REQUEST_PLAN,
    "snapshot_files": SNAPSHOT_FILES,
    "snapshot_key": SNAPSHOT_KEY,
    "latest_snapshot_file": LATEST_SNAPSHOT_FILE,
    "unprocessed_files": UNPROCESSED_FILES,
    "pending_files": PENDING_FILES,
    "failed_calls_by_day": FAILED_CALLS_BY_DAY,
    "extract_counts": EXTRACT_COUNTS,
    "lenient_count": LENIENT_COUNT,
    "responses_to_history": RESPONSES_TO_HISTORY,
    "union_history": UNION_HISTORY,
}
