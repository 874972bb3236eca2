"""SQL statements (DuckDB dialect) of the results of the jobs whose result is exact.

Each statement reads the tables as views named after them and states
the job's result independently of the Spark code, so tests can compare
the two.  Jobs that depend on a trained model or on sketch estimates
have no entry.
"""

from __future__ import annotations

# Usable rating rows and the seeded 32-bit draw of a key string.
_VALID = """valid AS (
  SELECT * FROM ratings
  WHERE user_id IS NOT NULL AND dest_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 1.0 AND rating <= 5.0 AND abs(rating - round(rating * 10) / 10) <= 1e-6
)"""
_H32 = "CAST(('0x' || substr(md5({}), 1, 8)) AS BIGINT)"


def _draw(expr: str) -> str:
    return _H32.format(expr)


_SPLIT = f"""splits AS (
  SELECT user_id, dest_id, rating, rated_at, received_at, source,
         CASE WHEN {_draw("concat_ws(':', 42, user_id, dest_id)")} / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM valid
)"""
_TEST_SCORED = """scored AS (
  SELECT s.user_id, s.dest_id, s.rating,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS prediction
  FROM splits s JOIN traveler_factors u USING (user_id) JOIN destination_factors d USING (dest_id)
  WHERE s.split = 'test'
)"""


def _mean2(t: str, n: str) -> str:
    # Half-up mean of whole tenths to 2 decimals, in integer arithmetic.
    return f"((20 * CAST({t} AS HUGEINT) + {n}) // (2 * CAST({n} AS HUGEINT))) / 100.0"


def _ratio_half_up(num: str, den: str, decimals: int) -> str:
    scale = 10**decimals
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
        f"((2 * {scale} * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) "
        f"/ {float(scale)} END)"
    )


DATASET_COUNTS_SQL = f"""WITH {_VALID}
SELECT count(*) AS num_ratings, count(DISTINCT user_id) AS num_travelers, count(DISTINCT dest_id) AS num_destinations
FROM valid"""

MATRIX_SPARSITY_SQL = f"""WITH {_VALID},
c AS (SELECT count(*) AS n, count(DISTINCT user_id) * count(DISTINCT dest_id) AS cells FROM valid)
SELECT CASE WHEN n = 0 THEN NULL ELSE {_ratio_half_up("100 * (cells - n)", "cells", 1)} END AS sparsity_pct FROM c"""

EXPLORE_RATINGS_SQL = f"""WITH {_VALID},
c AS (SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT dest_id) AS m FROM valid)
SELECT n AS num_ratings, u AS num_travelers, m AS num_destinations,
       CASE WHEN n = 0 THEN NULL ELSE {_ratio_half_up("100 * (u * m - n)", "u * m", 1)} END AS sparsity_pct
FROM c"""

RATING_DISTRIBUTION_SQL = f"""WITH {_VALID}
SELECT CAST(round(rating * 10) AS BIGINT) / 10.0 AS rating, count(*) AS count
FROM valid GROUP BY CAST(round(rating * 10) AS BIGINT) ORDER BY 1"""

_DEST_TOTALS = """totals AS (
  SELECT dest_id, count(*) AS n, sum(CAST(round(rating * 10) AS BIGINT)) AS t FROM valid GROUP BY dest_id
)"""

DESTINATION_RATING_STATS_SQL = f"""WITH {_VALID}, {_DEST_TOTALS}
SELECT dest_id, n AS num_ratings, {_mean2("t", "n")} AS avg_rating FROM totals"""

FILTER_MIN_SUPPORT_SQL = f"""WITH {_VALID}, {_DEST_TOTALS}
SELECT dest_id, n AS num_ratings, {_mean2("t", "n")} AS avg_rating FROM totals WHERE n >= 5"""

MOST_RATED_DESTINATIONS_SQL = f"""WITH {_VALID},
c AS (SELECT dest_id, count(*) AS num_ratings FROM valid GROUP BY dest_id),
named AS (SELECT c.dest_id, d.name, c.num_ratings FROM c JOIN destinations d USING (dest_id))
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, dest_id) AS INTEGER) AS rank, dest_id, name, num_ratings
FROM named ORDER BY num_ratings DESC, dest_id LIMIT 10"""

HIGHEST_RATED_DESTINATIONS_SQL = f"""WITH {_VALID}, {_DEST_TOTALS},
stats AS (SELECT dest_id, n AS num_ratings, {_mean2("t", "n")} AS avg_rating FROM totals WHERE n >= 5),
named AS (SELECT s.*, d.name FROM stats s JOIN destinations d USING (dest_id))
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, dest_id) AS INTEGER) AS rank, dest_id, name, avg_rating, num_ratings
FROM named ORDER BY avg_rating DESC, dest_id LIMIT 10"""

PREVIEW_RATINGS_SQL = f"""WITH {_VALID}
SELECT CAST(row_number() OVER (ORDER BY user_id, dest_id, rating) AS INTEGER) AS position, user_id, dest_id, rating
FROM valid ORDER BY user_id, dest_id, rating LIMIT 10"""

TRAVELER_ACTIVITY_STATS_SQL = f"""WITH {_VALID}
SELECT user_id, count(*) AS num_ratings, count(DISTINCT dest_id) AS num_destinations,
       {_mean2("sum(CAST(round(rating * 10) AS BIGINT))", "count(*)")} AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid GROUP BY user_id"""

_MEMBERS = """members AS (SELECT DISTINCT dest_id, lower(trim(category)) AS category FROM destination_categories)"""

CATEGORY_RATING_STATS_SQL = f"""WITH {_VALID}, {_MEMBERS}
SELECT m.category, count(*) AS num_ratings, count(DISTINCT v.dest_id) AS num_destinations,
       {_mean2("sum(CAST(round(v.rating * 10) AS BIGINT))", "count(*)")} AS avg_rating
FROM valid v JOIN members m USING (dest_id) GROUP BY m.category"""

INFERRED_TRAVELER_STYLE_SQL = f"""WITH {_VALID}, {_MEMBERS},
per_cat AS (
  SELECT v.user_id, m.category, count(*) AS n, sum(CAST(round(v.rating * 10) AS BIGINT)) AS t
  FROM valid v JOIN members m USING (dest_id) GROUP BY v.user_id, m.category
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t / n DESC, n DESC, category) AS r FROM per_cat
)
SELECT b.user_id, b.category AS inferred_style, {_mean2("b.t", "b.n")} AS avg_rating, b.n AS num_ratings,
       CASE WHEN tr.primary_style IS NULL THEN NULL ELSE b.category = lower(trim(tr.primary_style)) END AS matches_stated
FROM best b LEFT JOIN travelers tr USING (user_id) WHERE b.r = 1"""

KNOWN_TRAVELERS_SQL = f"""WITH {_VALID}
SELECT DISTINCT user_id FROM valid WHERE user_id IN (1, 10)"""

TRAVELER_HISTORY_SQL = f"""WITH {_VALID}
SELECT v.user_id,
       CAST(row_number() OVER (PARTITION BY v.user_id ORDER BY v.rating DESC, v.dest_id) AS INTEGER) AS position,
       v.dest_id, d.name, v.rating
FROM valid v JOIN destinations d USING (dest_id) WHERE v.user_id IN (1, 10)"""

ATTACH_DESTINATION_NAMES_SQL = f"""WITH {_VALID}
SELECT v.user_id, v.dest_id, v.rating, d.name FROM valid v JOIN destinations d USING (dest_id)"""

SPLIT_RATINGS_SQL = f"""WITH {_VALID}, {_SPLIT}
SELECT user_id, dest_id, rating, split FROM splits"""

THREE_WAY_SPLIT_SQL = f"""WITH {_VALID},
x AS (SELECT *, {_draw("concat_ws(':', 42, user_id, dest_id)")} / 4294967296.0 AS u FROM valid)
SELECT user_id, dest_id, rating,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM x"""

SPLIT_SUMMARY_SQL = f"""WITH {_VALID}, {_SPLIT},
c AS (SELECT count(*) FILTER (WHERE split = 'train') AS tr, count(*) FILTER (WHERE split = 'test') AS te,
             count(*) AS total FROM splits)
SELECT 'train' AS split, tr AS num_rows, {_ratio_half_up("tr", "total", 4)} AS share FROM c
UNION ALL SELECT 'test', te, {_ratio_half_up("te", "total", 4)} FROM c
UNION ALL SELECT 'total', total, {_ratio_half_up("total", "total", 4)} FROM c"""

DROP_COLD_START_SQL = f"""WITH {_VALID}, {_SPLIT}
SELECT user_id, dest_id, rating FROM splits
WHERE split = 'test' AND user_id IN (SELECT user_id FROM traveler_factors)
  AND dest_id IN (SELECT dest_id FROM destination_factors)"""

PREDICT_RATINGS_SQL = f"""WITH {_VALID}, {_SPLIT}, {_TEST_SCORED}
SELECT user_id, dest_id, rating, prediction FROM scored"""

EVALUATE_RMSE_SQL = f"""WITH {_VALID}, {_SPLIT}, {_TEST_SCORED}
SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS num_scored FROM scored"""

PREDICTION_SAMPLE_SQL = f"""WITH {_VALID}, {_SPLIT}, {_TEST_SCORED}
SELECT CAST(row_number() OVER (ORDER BY user_id, dest_id, rating) AS INTEGER) AS position,
       user_id, dest_id, rating, prediction
FROM scored ORDER BY user_id, dest_id, rating LIMIT 15"""

GLOBAL_MEAN_BASELINE_RMSE_SQL = f"""WITH {_VALID}, {_SPLIT},
m AS (SELECT avg(rating) AS train_mean FROM splits WHERE split = 'train')
SELECT m.train_mean,
       sqrt(avg((s.rating - m.train_mean) * (s.rating - m.train_mean))) AS rmse,
       count(s.rating) AS num_test
FROM m LEFT JOIN splits s ON s.split = 'test' GROUP BY m.train_mean"""

DESTINATION_MEAN_BASELINE_RMSE_SQL = f"""WITH {_VALID}, {_SPLIT},
dm AS (SELECT dest_id, avg(rating) AS dm FROM splits WHERE split = 'train' GROUP BY dest_id),
gm AS (SELECT avg(rating) AS gm FROM splits WHERE split = 'train'),
t AS (SELECT s.rating, dm.dm, gm.gm FROM splits s LEFT JOIN dm USING (dest_id), gm WHERE s.split = 'test')
SELECT sqrt(avg((rating - coalesce(dm, gm)) * (rating - coalesce(dm, gm)))) AS rmse,
       count(*) AS num_test, count(*) FILTER (WHERE dm IS NULL) AS num_fallback
FROM t"""

COLD_START_REPORT_SQL = f"""WITH {_VALID}, {_SPLIT},
tu AS (SELECT DISTINCT user_id FROM splits WHERE split = 'train'),
ti AS (SELECT DISTINCT dest_id FROM splits WHERE split = 'train'),
t AS (
  SELECT s.user_id NOT IN (SELECT user_id FROM tu) AS cu, s.dest_id NOT IN (SELECT dest_id FROM ti) AS ci
  FROM splits s WHERE s.split = 'test'
)
SELECT count(*) AS num_test, count(*) FILTER (WHERE cu) AS cold_traveler_rows,
       count(*) FILTER (WHERE ci) AS cold_destination_rows, count(*) FILTER (WHERE cu OR ci) AS cold_rows,
       count(*) FILTER (WHERE NOT (cu OR ci)) AS scorable_rows
FROM t"""

QUARANTINE_RATINGS_SQL = """SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user' WHEN dest_id IS NULL THEN 'null_dest'
    WHEN rating IS NULL THEN 'null_rating' WHEN isnan(rating) OR isinf(rating) THEN 'not_finite'
    WHEN rating < 1.0 OR rating > 5.0 THEN 'out_of_range'
    WHEN abs(rating - round(rating * 10) / 10) > 1e-6 THEN 'off_grid' END AS reason
FROM ratings
WHERE user_id IS NULL OR dest_id IS NULL OR rating IS NULL OR isnan(rating) OR isinf(rating)
   OR rating < 1.0 OR rating > 5.0 OR abs(rating - round(rating * 10) / 10) > 1e-6"""

DEDUPE_EXACT_RATINGS_SQL = """SELECT DISTINCT user_id, dest_id, rating, rated_at, received_at, source FROM ratings"""

ORPHAN_RATINGS_SQL = """SELECT 'destination' AS kind, dest_id AS id, count(*) AS num_rows FROM ratings
WHERE dest_id IS NOT NULL AND dest_id NOT IN (SELECT dest_id FROM destinations) GROUP BY dest_id
UNION ALL
SELECT 'traveler', user_id, count(*) FROM ratings
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM travelers) GROUP BY user_id"""

VALIDATE_RATINGS_SQL = """WITH r AS (SELECT * FROM ratings),
fin AS (SELECT *, rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) AS f FROM r),
checks AS (
  SELECT 'null_user' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS failed, 1 AS o FROM r
  UNION ALL SELECT 'null_dest', count(*) FILTER (WHERE dest_id IS NULL), 2 FROM r
  UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL), 3 FROM r
  UNION ALL SELECT 'not_finite', count(*) FILTER (WHERE rating IS NOT NULL AND NOT f), 4 FROM fin
  UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE f AND (rating < 1.0 OR rating > 5.0)), 5 FROM fin
  UNION ALL SELECT 'off_grid', count(*) FILTER (WHERE f AND rating >= 1.0 AND rating <= 5.0
                                              AND abs(rating - round(rating * 10) / 10) > 1e-6), 6 FROM fin
  UNION ALL SELECT 'unknown_destination', count(*) FILTER (WHERE dest_id IS NOT NULL
                                              AND dest_id NOT IN (SELECT dest_id FROM destinations)), 7 FROM r
  UNION ALL SELECT 'unknown_traveler', count(*) FILTER (WHERE user_id IS NOT NULL
                                              AND user_id NOT IN (SELECT user_id FROM travelers)), 8 FROM r
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM r) - (SELECT count(*) FROM
      (SELECT DISTINCT user_id, dest_id, rating, rated_at, received_at, source FROM r)), 9
  UNION ALL SELECT 'rerated_pair', (SELECT count(*) FROM r WHERE user_id IS NOT NULL AND dest_id IS NOT NULL) -
      (SELECT count(*) FROM (SELECT DISTINCT user_id, dest_id FROM r WHERE user_id IS NOT NULL AND dest_id IS NOT NULL)), 10
)
SELECT "check", CAST(failed AS BIGINT) AS failed FROM checks ORDER BY o"""

_FINITE = "(rmse IS NOT NULL AND NOT isnan(rmse) AND NOT isinf(rmse))"

RANK_TRIALS_SQL = f"""WITH g AS (SELECT *, {_FINITE} AS fin FROM tuning_runs WHERE trial >= 1),
w AS (
  SELECT *, min(CASE WHEN fin THEN rmse END) OVER (PARTITION BY run_id ORDER BY trial
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         row_number() OVER (PARTITION BY run_id ORDER BY fin DESC, rmse, trial) AS r
  FROM g
)
SELECT run_id, trial, rmse, fin AND (before IS NULL OR rmse < before) AS improved, fin AND r = 1 AS is_best FROM w"""

SELECT_MODEL_SQL = f"""WITH g AS (SELECT *, {_FINITE} AS fin FROM tuning_runs WHERE trial >= 1),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fin DESC, rmse, trial) AS r FROM g)
  WHERE r = 1 AND fin
),
d AS (SELECT * FROM tuning_runs WHERE trial = 0),
pick AS (
  SELECT d.run_id, CASE WHEN d.rmse IS NOT NULL AND NOT isnan(d.rmse) AND NOT isinf(d.rmse)
                         AND b.rmse IS NOT NULL AND b.rmse < d.rmse THEN b.trial ELSE 0 END AS selected_trial
  FROM d LEFT JOIN best b USING (run_id)
)
SELECT p.run_id, CAST(p.selected_trial AS INTEGER) AS selected_trial, t.rank, t.reg_param, t.max_iter, t.rmse
FROM pick p JOIN tuning_runs t ON t.run_id = p.run_id AND t.trial = p.selected_trial"""

RMSE_GRADE_SQL = """SELECT run_id, trial, rmse, CASE WHEN rmse IS NULL THEN NULL
  WHEN isnan(rmse) THEN 'Needs improvement' WHEN rmse < 0.8 THEN 'Excellent' WHEN rmse < 1.0 THEN 'Good'
  WHEN rmse < 1.3 THEN 'Acceptable' ELSE 'Needs improvement' END AS grade
FROM tuning_runs"""

_CATS = """cats AS (SELECT list(category ORDER BY category) AS c, count(*) AS n
  FROM (SELECT DISTINCT lower(trim(category)) AS category FROM destination_categories))"""

_PREFS = f"""prefs AS (
  SELECT user_id,
         CAST(floor({_draw("concat_ws(':', 42, 'pref1', user_id)")} / 4294967296.0 * n) AS INTEGER) AS p,
         {_draw("concat_ws(':', 42, 'pref2', user_id)")} / 4294967296.0 AS q, c, n
  FROM travelers, cats
),
preferences AS (
  SELECT user_id, c[p + 1] AS primary_category,
         c[((p + 1 + CAST(floor(q * (n - 1)) AS INTEGER)) % n) + 1] AS secondary_category
  FROM prefs
)"""

ASSIGN_PREFERENCES_SQL = f"""WITH {_CATS}, {_PREFS}
SELECT user_id, primary_category, secondary_category FROM preferences"""

_PICKS = f"""m AS (SELECT count(*) AS m FROM destinations),
wanted AS (
  SELECT user_id, least(10 + CAST(floor({_draw("concat_ws(':', 42, 'count', user_id)")} / 4294967296.0 * 13) AS INTEGER), m) AS n
  FROM travelers, m
),
ranked AS (
  SELECT w.user_id, d.dest_id, w.n,
         row_number() OVER (PARTITION BY w.user_id
                            ORDER BY {_draw("concat_ws(':', 42, 'pick', w.user_id, d.dest_id)")}, d.dest_id) AS r
  FROM wanted w, destinations d
),
pairs AS (SELECT user_id, dest_id FROM ranked WHERE r <= n)"""

SAMPLE_TRAVELER_DESTINATIONS_SQL = f"""WITH {_PICKS}
SELECT user_id, dest_id FROM pairs"""

_AFFINITY = f"""{_CATS}, {_PREFS}, {_PICKS}, {_MEMBERS},
dc AS (SELECT dest_id, list(category) AS cs FROM members GROUP BY dest_id),
tiered AS (
  SELECT p.user_id, p.dest_id,
         CASE WHEN list_contains(coalesce(dc.cs, []), pr.primary_category) THEN 'primary'
              WHEN list_contains(coalesce(dc.cs, []), pr.secondary_category) THEN 'secondary' ELSE 'other' END AS tier,
         CAST({_draw("concat_ws(':', 42, 'rate', p.user_id, p.dest_id)")} AS HUGEINT) AS h
  FROM pairs p JOIN preferences pr USING (user_id) LEFT JOIN dc USING (dest_id)
),
rated AS (
  SELECT user_id, dest_id, tier,
         (CASE tier WHEN 'primary' THEN 35 WHEN 'secondary' THEN 25 ELSE 10 END
          + (2 * h * CASE tier WHEN 'primary' THEN 15 WHEN 'secondary' THEN 20 ELSE 30 END + 4294967296)
            // 8589934592) / 10.0 AS rating
  FROM tiered
)"""

RATE_BY_AFFINITY_SQL = f"""WITH {_AFFINITY}
SELECT user_id, dest_id, rating, tier FROM rated"""

GENERATE_RATINGS_SQL = f"""WITH {_AFFINITY}
SELECT user_id, dest_id, rating FROM rated"""

_ALL_SCORES = """all_scores AS (
  SELECT u.user_id, d.dest_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS score
  FROM traveler_factors u, destination_factors d
),
top5 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS rank
                 FROM all_scores) WHERE rank <= 5
)"""

FLATTEN_RECOMMENDATIONS_SQL = f"""WITH {_ALL_SCORES}
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id,
       CAST(round(CAST(score AS DECIMAL(38, 18)), 2) AS DOUBLE) AS predicted_rating
FROM top5"""

NAMED_RECOMMENDATIONS_SQL = f"""WITH {_ALL_SCORES}
SELECT t.user_id, CAST(t.rank AS INTEGER) AS rank, t.dest_id, d.name,
       CAST(round(CAST(t.score AS DECIMAL(38, 18)), 2) AS DOUBLE) AS predicted_rating
FROM top5 t JOIN destinations d USING (dest_id)"""

RECOMMEND_TRAVELER_SUBSET_SQL = f"""WITH {_ALL_SCORES}
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id, score FROM top5 WHERE user_id IN (1, 10)"""

_RATED = """rated AS (SELECT DISTINCT user_id, dest_id FROM ratings WHERE user_id IS NOT NULL AND dest_id IS NOT NULL)"""

RECOMMEND_UNSEEN_SQL = f"""WITH {_RATED},
s AS (
  SELECT u.user_id, d.dest_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS score
  FROM traveler_factors u, destination_factors d
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.dest_id = d.dest_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS rank FROM s) WHERE rank <= 5"""

REFRESH_RECOMMENDATION_TABLE_SQL = f"""WITH {_RATED},
s AS (
  SELECT u.user_id, d.dest_id, c.name,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS score
  FROM traveler_factors u, destination_factors d JOIN destinations c USING (dest_id)
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.dest_id = d.dest_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS rank FROM s) WHERE rank <= 5"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {_ALL_SCORES}, {_RATED},
f AS (SELECT t.*, r.user_id IS NOT NULL AS is_rated FROM top5 t LEFT JOIN rated r USING (user_id, dest_id))
SELECT count(*) AS num_rows, count(DISTINCT dest_id) AS num_destinations,
       {_ratio_half_up("count(DISTINCT dest_id)", "(SELECT count(*) FROM destination_factors)", 4)} AS coverage,
       count(*) FILTER (WHERE is_rated) AS already_rated_rows
FROM f"""

POPULAR_UNSEEN_RECOMMENDATIONS_SQL = f"""WITH {_VALID}, {_RATED},
pop AS (SELECT dest_id, count(*) AS num_ratings FROM valid WHERE dest_id IN (SELECT dest_id FROM destinations)
        GROUP BY dest_id),
users AS (SELECT DISTINCT user_id FROM valid),
c AS (
  SELECT u.user_id, p.dest_id, p.num_ratings FROM users u, pop p
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.dest_id = p.dest_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id, num_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY num_ratings DESC, dest_id) AS rank FROM c)
WHERE rank <= 5"""

SIMILAR_DESTINATIONS_SQL = """WITH v AS (SELECT dest_id, CAST(features AS DOUBLE[]) AS f FROM destination_factors
           WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0),
s AS (
  SELECT a.dest_id, b.dest_id AS similar_dest_id,
         list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS similarity
  FROM v a, v b WHERE a.dest_id <> b.dest_id
)
SELECT dest_id, CAST(rank AS INTEGER) AS rank, similar_dest_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY dest_id ORDER BY round(similarity, 12) DESC, similar_dest_id) AS rank
  FROM s) WHERE rank <= 5"""

PERSONALIZED_PLAN_SQL = f"""WITH {_VALID}, {_RATED},
hist AS (
  SELECT v.user_id, 'history' AS section,
         CAST(row_number() OVER (PARTITION BY v.user_id ORDER BY v.rating DESC, v.dest_id) AS INTEGER) AS rank,
         v.dest_id, d.name, v.rating AS value
  FROM valid v JOIN destinations d USING (dest_id) WHERE v.user_id IN (1, 10)
),
s AS (
  SELECT u.user_id, d.dest_id, c.name,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS score
  FROM traveler_factors u, destination_factors d JOIN destinations c USING (dest_id)
  WHERE u.user_id IN (1, 10)
    AND NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.dest_id = d.dest_id)
),
sug AS (
  SELECT user_id, 'suggestion' AS section, CAST(rank AS INTEGER) AS rank, dest_id, name, score AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS rank FROM s) WHERE rank <= 5
)
SELECT * FROM hist UNION ALL SELECT * FROM sug"""

UPSERT_RATINGS_SQL = f"""WITH {_VALID}
SELECT user_id, dest_id, rating, rated_at, received_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, dest_id
      ORDER BY rated_at IS NOT NULL DESC, rated_at DESC, received_at DESC, rating DESC, source DESC NULLS LAST) AS r
  FROM valid) WHERE r = 1"""

INCREMENTAL_DESTINATION_STATS_SQL = f"""WITH {_VALID}
SELECT dest_id, count(*) AS num_ratings, sum(CAST(round(rating * 10) AS BIGINT)) / 10.0 AS rating_sum,
       {_mean2("sum(CAST(round(rating * 10) AS BIGINT))", "count(*)")} AS avg_rating,
       max(received_at) AS last_received_at
FROM valid GROUP BY dest_id"""

STREAM_RATINGS_TO_TABLE_SQL = f"""WITH {_VALID}
SELECT DISTINCT user_id, dest_id, rating, rated_at, received_at, source FROM valid"""

STREAMING_DESTINATION_STATS_SQL = f"""WITH {_VALID},
d AS (SELECT DISTINCT user_id, dest_id, rating, rated_at, received_at, source FROM valid)
SELECT dest_id, count(*) AS num_ratings,
       {_mean2("sum(CAST(round(rating * 10) AS BIGINT))", "count(*)")} AS avg_rating,
       max(received_at) AS last_received_at
FROM d GROUP BY dest_id"""

STREAMING_HOURLY_DESTINATION_COUNTS_SQL = f"""WITH {_VALID},
on_time AS (SELECT * FROM valid WHERE rated_at IS NOT NULL AND received_at <= rated_at + INTERVAL 1 DAY)
SELECT dest_id, time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start, count(*) AS num_ratings,
       {_mean2("sum(CAST(round(rating * 10) AS BIGINT))", "count(*)")} AS avg_rating
FROM on_time GROUP BY dest_id, time_bucket(INTERVAL 1 HOUR, rated_at)"""

APPROX_RATING_MEDIAN_SQL = f"""WITH {_VALID},
o AS (SELECT dest_id, rating, row_number() OVER (PARTITION BY dest_id ORDER BY rating) AS r,
             count(*) OVER (PARTITION BY dest_id) AS n FROM valid)
SELECT dest_id, CAST(round(rating * 10) AS BIGINT) / 10.0 AS approx_median FROM o WHERE r = CAST(ceil(n / 2.0) AS BIGINT)"""

APPROX_TOP_DESTINATIONS_SQL = f"""WITH {_VALID},
c AS (SELECT dest_id, count(*) AS approx_count FROM valid GROUP BY dest_id)
SELECT dest_id, approx_count FROM c WHERE approx_count >= 0.01 * (SELECT count(*) FROM valid)"""

INGEST_RATING_FILES_SQL = r"""WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(x, chr(65279)) THEN substr(x, 2) ELSE x END AS t
  FROM (SELECT file_name, line_no, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                                       ELSE line END AS x FROM upload_lines)
),
f AS (
  SELECT file_name, line_no, string_split(t, ',') AS p FROM l
  WHERE trim(t, ' ') <> '' AND lower(replace(t, ' ', '')) <> 'userid,destid,rating'
),
c AS (
  SELECT file_name, line_no, len(p) AS k,
         [CASE WHEN length(trim(v, ' ')) >= 2 AND starts_with(trim(v, ' '), '"') AND ends_with(trim(v, ' '), '"')
               THEN substr(trim(v, ' '), 2, length(trim(v, ' ')) - 2) ELSE trim(v, ' ') END FOR v IN p] AS q
  FROM f
),
typed AS (
  SELECT file_name, line_no, k,
         CASE WHEN regexp_full_match(q[1], '[0-9]+') THEN TRY_CAST(q[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(q[2], '[0-9]+') THEN TRY_CAST(q[2] AS BIGINT) END AS dest_id,
         CASE WHEN regexp_full_match(q[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(q[3] AS DOUBLE) END AS rating
  FROM c WHERE k = 3
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, user_id, dest_id, rating FROM typed
WHERE user_id IS NOT NULL AND dest_id IS NOT NULL AND rating IS NOT NULL AND rating >= 1.0 AND rating <= 5.0
  AND abs(rating * 10 - round(rating * 10)) <= 1e-5"""

NORMALIZE_DESTINATION_NAMES_SQL = r"""WITH c AS (
  SELECT dest_id, CASE WHEN name IS NULL THEN NULL
         ELSE trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g')) END AS name_clean FROM destinations
),
k AS (SELECT dest_id, name_clean, lower(name_clean) AS name_key FROM c)
SELECT dest_id, name_clean, name_key,
       CASE WHEN name_key IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY name_key) END AS dup_count
FROM k"""

_SOURCE = "coalesce(lower(trim(source)), 'unknown')"

SOURCE_QUALITY_REPORT_SQL = f"""WITH {_VALID},
per AS (
  SELECT {_SOURCE} AS source, count(*) AS num_rows,
         count(*) FILTER (WHERE user_id IS NOT NULL AND dest_id IS NOT NULL AND rating IS NOT NULL
                          AND NOT isnan(rating) AND rating >= 1.0 AND rating <= 5.0
                          AND abs(rating - round(rating * 10) / 10) <= 1e-6) AS num_valid
  FROM ratings GROUP BY {_SOURCE}
)
SELECT source, num_rows, num_valid, num_rows - num_valid AS num_invalid,
       {_ratio_half_up("num_valid", "num_rows", 4)} AS valid_share
FROM per"""

RATING_DRIFT_BY_MONTH_SQL = f"""WITH {_VALID},
m AS (
  SELECT dest_id, CAST(date_trunc('month', CAST(rated_at AS TIMESTAMP)) AS DATE) AS month, count(*) AS n,
         sum(CAST(round(rating * 10) AS BIGINT)) AS t
  FROM valid WHERE rated_at IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT dest_id, count(*) AS n_all, sum(CAST(round(rating * 10) AS BIGINT)) AS t_all FROM valid GROUP BY dest_id
)
SELECT m.dest_id, m.month, m.n AS num_ratings, {_mean2("m.t", "m.n")} AS avg_rating,
       {_mean2("o.t_all", "o.n_all")} AS overall_avg_rating
FROM m JOIN o USING (dest_id)"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {_VALID},
d AS (
  SELECT {_SOURCE} AS source,
         CASE WHEN received_at < rated_at THEN 'early'
              WHEN received_at <= rated_at + INTERVAL 1 HOUR THEN 'within_1h'
              WHEN received_at <= rated_at + INTERVAL 24 HOUR THEN 'within_1d'
              WHEN received_at <= rated_at + INTERVAL 168 HOUR THEN 'within_7d'
              WHEN received_at <= rated_at + INTERVAL 720 HOUR THEN 'within_30d'
              ELSE 'over_30d' END AS delay_bucket
  FROM valid WHERE rated_at IS NOT NULL
),
per AS (SELECT source, delay_bucket, count(*) AS num_rows FROM d GROUP BY ALL),
tot AS (SELECT source, sum(num_rows) AS total FROM per GROUP BY source)
SELECT per.source, delay_bucket, num_rows, {_ratio_half_up("num_rows", "total", 4)} AS share
FROM per JOIN tot USING (source)"""

CATEGORY_COVERAGE_OF_RECOMMENDATIONS_SQL = f"""WITH {_ALL_SCORES}, {_MEMBERS},
per AS (SELECT m.category, count(*) AS n, count(DISTINCT t.user_id) AS u FROM top5 t JOIN members m USING (dest_id)
        GROUP BY m.category),
tot AS (SELECT count(*) AS total FROM top5)
SELECT category, n AS num_entries, {_ratio_half_up("n", "total", 4)} AS share, u AS num_travelers FROM per, tot"""

COLD_START_RECOMMENDATIONS_SQL = f"""WITH {_VALID}, {_RATED}, {_MEMBERS},
stats AS (
  SELECT dest_id, count(*) AS n, sum(CAST(round(rating * 10) AS BIGINT)) AS t FROM valid
  WHERE dest_id IN (SELECT dest_id FROM destinations) GROUP BY dest_id HAVING count(*) >= 5
),
lists AS (SELECT m.category, s.* FROM stats s JOIN members m USING (dest_id) UNION ALL SELECT 'any', s.* FROM stats s),
cold AS (
  SELECT user_id, coalesce(l.category, 'any') AS category FROM travelers
  LEFT JOIN (SELECT DISTINCT category FROM lists) l ON l.category = lower(trim(primary_style))
  WHERE user_id NOT IN (SELECT user_id FROM traveler_factors)
),
c AS (
  SELECT c.user_id, l.* FROM cold c JOIN lists l USING (category)
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = c.user_id AND r.dest_id = l.dest_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, dest_id, category, {_mean2("t", "n")} AS avg_rating, n AS num_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t / n DESC, n DESC, dest_id) AS rank FROM c)
WHERE rank <= 5"""

_LOCATED = """located AS (
  SELECT dest_id, radians(latitude) AS la, radians(longitude) AS lo FROM destination_locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""
_KM = """2 * 6371 * asin(sqrt(least(1, sin((a.la - b.la) / 2) ** 2 + cos(a.la) * cos(b.la) * sin((a.lo - b.lo) / 2) ** 2)))"""

MERGE_DUPLICATE_DESTINATIONS_SQL = f"""WITH RECURSIVE {_VALID}, {_LOCATED},
keyed AS (
  SELECT dest_id, nfc_normalize(lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g')))) AS name_key, la, lo
  FROM destinations JOIN located USING (dest_id)
),
matches AS (
  SELECT a.dest_id AS x, b.dest_id AS y FROM keyed a JOIN keyed b USING (name_key) WHERE name_key <> '' AND {_KM} <= 1
),
reached AS (
  SELECT dest_id AS x, dest_id AS y FROM destinations
  UNION SELECT r.x, m.y FROM reached r JOIN matches m ON r.y = m.x
),
places AS (SELECT x AS dest_id, min(y) AS place_id FROM reached GROUP BY x),
totals AS (
  SELECT place_id, count(DISTINCT dest_id) AS num_entries, count(v.rating) AS num_ratings,
         CAST(sum(round(v.rating * 10)) AS BIGINT) AS t
  FROM places LEFT JOIN valid v USING (dest_id) GROUP BY place_id
)
SELECT dest_id, place_id, num_entries, num_ratings,
       CASE WHEN num_ratings > 0 THEN {_mean2("t", "num_ratings")} END AS avg_rating
FROM places JOIN totals USING (place_id)"""

RECOMMEND_NEARBY_DESTINATIONS_SQL = f"""WITH {_RATED}, {_LOCATED},
near AS (
  SELECT a.dest_id, b.dest_id AS near_dest_id, {_KM} AS distance_km FROM located a JOIN located b ON {_KM} <= 100
),
candidates AS (
  SELECT r.user_id, n.dest_id, min((n.distance_km, n.near_dest_id)) AS best
  FROM rated r JOIN near n ON r.dest_id = n.near_dest_id GROUP BY ALL
),
scored AS (
  SELECT c.*, t.name, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(d.features AS DOUBLE[])) AS score
  FROM candidates c JOIN traveler_factors u USING (user_id) JOIN destination_factors d USING (dest_id)
  JOIN destinations t USING (dest_id) ANTI JOIN rated USING (user_id, dest_id)
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS INTEGER) AS rank, dest_id, name,
       score, best[2] AS near_dest_id, best[1] AS distance_km
FROM scored QUALIFY rank <= 5"""

_LIKED = """liked AS (SELECT DISTINCT user_id, dest_id FROM valid JOIN destinations USING (dest_id) WHERE rating >= 3.95)"""

ALSO_LIKED_DESTINATIONS_SQL = f"""WITH {_VALID}, {_LIKED},
likers AS (SELECT dest_id, count(*) AS n FROM liked GROUP BY dest_id),
pairs AS (
  SELECT a.dest_id, b.dest_id AS also_dest_id, count(*) AS num_both
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.dest_id <> b.dest_id GROUP BY ALL HAVING count(*) >= 5
),
lifts AS (
  SELECT p.*, t.name, CAST(num_both * (SELECT count(DISTINCT user_id) FROM liked) AS DOUBLE) / (x.n * y.n) AS lift
  FROM pairs p JOIN likers x ON x.dest_id = p.dest_id JOIN likers y ON y.dest_id = p.also_dest_id
  JOIN destinations t ON t.dest_id = p.also_dest_id
)
SELECT dest_id, CAST(row_number() OVER (PARTITION BY dest_id ORDER BY round(lift, 12) DESC, num_both DESC, also_dest_id) AS INTEGER) AS rank,
       also_dest_id, name, num_both, lift
FROM lifts WHERE lift > 1 QUALIFY rank <= 5"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""WITH {_VALID}, {_LIKED},
served AS ({REFRESH_RECOMMENDATION_TABLE_SQL}),
v AS (
  SELECT dest_id, CAST(features AS DOUBLE[]) AS f, sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS size
  FROM destination_factors
),
compared AS (
  SELECT s.user_id, s.rank, l.dest_id AS because_dest_id, t.name AS because_name, list_dot_product(a.f, b.f) / (a.size * b.size) AS similarity
  FROM served s JOIN liked l USING (user_id) JOIN v a ON a.dest_id = s.dest_id JOIN v b ON b.dest_id = l.dest_id
  JOIN destinations t ON t.dest_id = l.dest_id WHERE a.size > 0 AND b.size > 0
),
best AS (
  SELECT * FROM compared
  QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(similarity, 12) DESC, because_dest_id) = 1
)
SELECT user_id, rank, dest_id, because_dest_id, because_name, similarity FROM served LEFT JOIN best USING (user_id, rank)"""

COMPARE_RECOMMENDERS_SQL = f"""WITH {_VALID}, {_SPLIT},
seen AS (SELECT DISTINCT user_id, dest_id FROM splits WHERE split = 'train'),
likes AS (
  SELECT DISTINCT user_id, dest_id FROM splits JOIN traveler_factors USING (user_id) JOIN destination_factors USING (dest_id)
  WHERE split = 'test' AND rating >= 3.95
),
judged AS (SELECT user_id, count(*) AS m FROM likes GROUP BY user_id),
items AS (
  SELECT d.dest_id, d.features, count(s.user_id) AS n FROM destination_factors d
  LEFT JOIN splits s ON s.dest_id = d.dest_id AND s.split = 'train' GROUP BY ALL
),
scored AS (
  SELECT j.user_id, i.dest_id, i.n, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM judged j JOIN traveler_factors u USING (user_id) CROSS JOIN items i ANTI JOIN seen USING (user_id, dest_id)
),
lists AS (
  SELECT 'model' AS recommender, user_id, dest_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, dest_id) AS rank FROM scored
  UNION ALL
  SELECT 'popular', user_id, dest_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, dest_id) FROM scored
),
hits AS (SELECT recommender, user_id, count(*) AS h, sum(1 / log2(rank + 1)) AS gain FROM lists JOIN likes USING (user_id, dest_id) WHERE rank <= 5 GROUP BY ALL),
each AS (
  SELECT recommender, user_id, m, coalesce(h, 0) AS h, coalesce(gain, 0) AS gain,
         list_sum(list_transform(range(1, least(m, 5) + 1), lambda x: 1 / log2(x + 1))) AS best
  FROM judged CROSS JOIN (VALUES ('model'), ('popular')) r(recommender) LEFT JOIN hits USING (recommender, user_id)
)
SELECT r.recommender, count(user_id) AS num_travelers, avg(CAST(h > 0 AS INTEGER)) AS hit_rate, avg(h / 5) AS precision_at_k,
       avg(h / m) AS recall_at_k, avg(gain / best) AS ndcg_at_k
FROM (VALUES ('model'), ('popular')) r(recommender) LEFT JOIN each USING (recommender) GROUP BY r.recommender"""

ERASE_TRAVELERS_SQL = r"""WITH theirs AS (
  SELECT 'ratings' AS table_name, user_id IN (1, 10) AS gone FROM ratings
  UNION ALL SELECT 'travelers', user_id IN (1, 10) FROM travelers
  UNION ALL SELECT 'traveler_factors', user_id IN (1, 10) FROM traveler_factors
  UNION ALL SELECT 'upload_lines', TRY_CAST(regexp_extract(line, '^[^,;0-9]*([0-9]+)', 1) AS HUGEINT) IN (1, 10) FROM upload_lines
)
SELECT t.table_name, count(*) FILTER (WHERE gone) AS rows_removed, count(theirs.table_name) - rows_removed AS rows_kept
FROM (VALUES ('ratings'), ('travelers'), ('upload_lines'), ('traveler_factors')) t(table_name) LEFT JOIN theirs USING (table_name) GROUP BY t.table_name"""

# Query name -> SQL statement of its result.
RATING_VERSIONS_SQL = f"""WITH {_VALID},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, dest_id
      ORDER BY rated_at IS NOT NULL, rated_at, received_at, rating) AS place
  FROM valid),
latest AS (
  SELECT user_id, dest_id, received_at, max(max(place)) OVER (PARTITION BY user_id, dest_id ORDER BY received_at) AS place
  FROM ordered GROUP BY user_id, dest_id, received_at),
states AS (
  SELECT l.user_id, l.dest_id, l.received_at AS valid_from, o.rating, o.rated_at,
         row_number() OVER w AS state, lag(o.rating) OVER w AS old_rating, lag(o.rated_at) OVER w AS old_rated_at
  FROM latest l JOIN ordered o USING (user_id, dest_id, place)
  WINDOW w AS (PARTITION BY l.user_id, l.dest_id ORDER BY l.received_at))
SELECT user_id, dest_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id, dest_id ORDER BY valid_from) AS valid_to,
       rating, rated_at
FROM states WHERE state = 1 OR rating <> old_rating OR rated_at IS DISTINCT FROM old_rated_at"""

BUILD_TRAINING_FEATURES_SQL = f"""WITH {_VALID},
r AS (
  SELECT *, row_number() OVER () AS row_id, greatest(rated_at, received_at) AS known, CAST(round(rating * 10) AS BIGINT) AS t
  FROM (SELECT DISTINCT user_id, dest_id, rating, rated_at, received_at, source FROM valid WHERE rated_at IS NOT NULL)),
c AS (SELECT dest_id, list(DISTINCT lower(trim(category))) AS labels FROM destination_categories GROUP BY dest_id),
traveler AS (
  SELECT x.row_id, count(*) AS n, sum(y.t) AS t,
         count(*) FILTER (list_has_any(a.labels, b.labels)) AS taste_n, sum(y.t) FILTER (list_has_any(a.labels, b.labels)) AS taste_t
  FROM r x JOIN r y ON x.user_id = y.user_id AND y.known < x.rated_at
  LEFT JOIN c a ON a.dest_id = x.dest_id LEFT JOIN c b ON b.dest_id = y.dest_id GROUP BY x.row_id),
dest AS (
  SELECT x.row_id, count(*) AS n, sum(y.t) AS t
  FROM r x JOIN r y ON x.dest_id = y.dest_id AND y.known < x.rated_at GROUP BY x.row_id)
SELECT user_id, dest_id, rating, rated_at,
       coalesce(u.n, 0) AS traveler_num, u.t / (10.0 * u.n) AS traveler_avg,
       coalesce(d.n, 0) AS dest_num, d.t / (10.0 * d.n) AS dest_avg,
       coalesce(taste_n, 0) AS taste_num, CASE WHEN taste_n > 0 THEN taste_t / (10.0 * taste_n) END AS taste_avg
FROM r LEFT JOIN traveler u USING (row_id) LEFT JOIN dest d USING (row_id)"""

ORACLE_SQL = {
    "recommend_nearby_destinations": RECOMMEND_NEARBY_DESTINATIONS_SQL,
    "rating_versions": RATING_VERSIONS_SQL,
    "build_training_features": BUILD_TRAINING_FEATURES_SQL,
    "also_liked_destinations": ALSO_LIKED_DESTINATIONS_SQL,
    "explain_recommendations": EXPLAIN_RECOMMENDATIONS_SQL,
    "compare_recommenders": COMPARE_RECOMMENDERS_SQL,
    "erase_travelers": ERASE_TRAVELERS_SQL,
    "cold_start_recommendations": COLD_START_RECOMMENDATIONS_SQL,
    "category_coverage_of_recommendations": CATEGORY_COVERAGE_OF_RECOMMENDATIONS_SQL,
    "source_quality_report": SOURCE_QUALITY_REPORT_SQL,
    "rating_drift_by_month": RATING_DRIFT_BY_MONTH_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "dataset_counts": DATASET_COUNTS_SQL,
    "matrix_sparsity": MATRIX_SPARSITY_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "destination_rating_stats": DESTINATION_RATING_STATS_SQL,
    "filter_min_support": FILTER_MIN_SUPPORT_SQL,
    "most_rated_destinations": MOST_RATED_DESTINATIONS_SQL,
    "highest_rated_destinations": HIGHEST_RATED_DESTINATIONS_SQL,
    "preview_ratings": PREVIEW_RATINGS_SQL,
    "traveler_activity_stats": TRAVELER_ACTIVITY_STATS_SQL,
    "known_travelers": KNOWN_TRAVELERS_SQL,
    "traveler_history": TRAVELER_HISTORY_SQL,
    "attach_destination_names": ATTACH_DESTINATION_NAMES_SQL,
    "split_ratings": SPLIT_RATINGS_SQL,
    "three_way_split": THREE_WAY_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "quarantine_ratings": QUARANTINE_RATINGS_SQL,
    "dedupe_exact_ratings": DEDUPE_EXACT_RATINGS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "validate_ratings": VALIDATE_RATINGS_SQL,
    "rank_trials": RANK_TRIALS_SQL,
    "select_model": SELECT_MODEL_SQL,
    "rmse_grade": RMSE_GRADE_SQL,
    "flatten_recommendations": FLATTEN_RECOMMENDATIONS_SQL,
    "named_recommendations": NAMED_RECOMMENDATIONS_SQL,
    "recommend_traveler_subset": RECOMMEND_TRAVELER_SUBSET_SQL,
    "recommend_unseen": RECOMMEND_UNSEEN_SQL,
    "refresh_recommendation_table": REFRESH_RECOMMENDATION_TABLE_SQL,
    "recommendation_coverage": RECOMMENDATION_COVERAGE_SQL,
    "popular_unseen_recommendations": POPULAR_UNSEEN_RECOMMENDATIONS_SQL,
    "similar_destinations": SIMILAR_DESTINATIONS_SQL,
    "personalized_plan": PERSONALIZED_PLAN_SQL,
    "upsert_ratings": UPSERT_RATINGS_SQL,
    "incremental_destination_stats": INCREMENTAL_DESTINATION_STATS_SQL,
    "stream_ratings_to_table": STREAM_RATINGS_TO_TABLE_SQL,
    "streaming_destination_stats": STREAMING_DESTINATION_STATS_SQL,
    "streaming_hourly_destination_counts": STREAMING_HOURLY_DESTINATION_COUNTS_SQL,
    "approx_rating_median": APPROX_RATING_MEDIAN_SQL,
    "approx_top_destinations": APPROX_TOP_DESTINATIONS_SQL,
    "ingest_rating_files": INGEST_RATING_FILES_SQL,
    "normalize_destination_names": NORMALIZE_DESTINATION_NAMES_SQL,
}
