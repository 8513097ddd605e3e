-- Curated tables and load outcomes from the raw tables, as DuckDB common table
-- expressions: c_plans, c_movies, c_members, c_subscription, c_viewing_history,
-- and load_outcomes (table_name, outcome, copies, value).  Text is trimmed of
-- space, tab, CR and LF; empty text is NULL.  Rows of a key that are equal after
-- cleaning count once; the first failing check names the outcome.
ws AS (SELECT ' ' || chr(9) || chr(13) || chr(10) AS chars),

p_rows AS (
    SELECT plan_id, plan_type, price, max_resolution, max_concurrent, downloadable, count(*) AS copies
    FROM plans GROUP BY ALL
),
p_stage AS (
    SELECT nullif(trim(plan_id, (SELECT chars FROM ws)), '') AS plan_id_c,
           nullif(trim(plan_type, (SELECT chars FROM ws)), '') AS plan_type_c,
           price,
           nullif(trim(max_resolution, (SELECT chars FROM ws)), '') AS max_resolution_c,
           max_concurrent,
           nullif(trim(downloadable, (SELECT chars FROM ws)), '') AS downloadable_c,
           copies
    FROM p_rows
),
p_dup AS (
    SELECT plan_id_c FROM p_stage WHERE plan_id_c IS NOT NULL GROUP BY plan_id_c
    HAVING count(DISTINCT (plan_type_c, price, max_resolution_c, max_concurrent, downloadable_c)) > 1
),
p_out AS (
    SELECT *, CASE WHEN plan_id_c IS NULL OR plan_id_c IN (SELECT plan_id_c FROM p_dup)
                   THEN 'duplicate_key' END AS reason,
           plan_id_c AS bad_value
    FROM p_stage
),
c_plans AS (
    SELECT DISTINCT plan_id_c AS plan_id, plan_type_c AS plan_type, price, max_resolution_c AS max_resolution,
           max_concurrent, downloadable_c AS downloadable
    FROM p_out WHERE reason IS NULL
),

mv_rows AS (
    SELECT movie_id, title, genre, open_dt, showtime, is_not_free, count(*) AS copies
    FROM movies GROUP BY ALL
),
mv_clean AS (
    SELECT *,
           nullif(trim(title, (SELECT chars FROM ws)), '') AS title_c,
           nullif(trim(genre, (SELECT chars FROM ws)), '') AS genre_c,
           nullif(trim(open_dt, (SELECT chars FROM ws)), '') AS open_c,
           nullif(trim(is_not_free, (SELECT chars FROM ws)), '') AS free_c
    FROM mv_rows
),
mv_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(open_c, '[0-9]{8}') THEN try_strptime(open_c, '%Y%m%d')::DATE
                WHEN regexp_full_match(open_c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(open_c, '%Y-%m-%d')::DATE
           END AS open_d
    FROM mv_clean
),
mv_stage AS (
    SELECT *,
           CASE WHEN open_c IS NOT NULL AND open_d IS NULL THEN 'bad_date'
                WHEN strlen(title_c) > 400 OR strlen(genre_c) > 200 OR strlen(open_c) > 50 OR strlen(free_c) > 10
                THEN 'too_long' END AS reason1,
           CASE WHEN open_c IS NOT NULL AND open_d IS NULL THEN open_dt
                WHEN strlen(title_c) > 400 THEN title
                WHEN strlen(genre_c) > 200 THEN genre
                WHEN strlen(open_c) > 50 THEN open_dt
                WHEN strlen(free_c) > 10 THEN is_not_free END AS value1
    FROM mv_parsed
),
mv_dup AS (
    SELECT movie_id FROM mv_stage WHERE reason1 IS NULL AND movie_id IS NOT NULL
    GROUP BY movie_id HAVING count(DISTINCT (title_c, genre_c, open_d, showtime, free_c)) > 1
),
mv_out AS (
    SELECT *,
           CASE WHEN reason1 IS NOT NULL THEN reason1
                WHEN movie_id IS NULL OR movie_id IN (SELECT movie_id FROM mv_dup) THEN 'duplicate_key' END AS reason,
           CASE WHEN reason1 IS NOT NULL THEN value1 ELSE CAST(movie_id AS VARCHAR) END AS bad_value
    FROM mv_stage
),
c_movies AS (
    SELECT DISTINCT movie_id, title_c AS title, genre_c AS genre, open_d AS open_dt, showtime, free_c AS is_not_free
    FROM mv_out WHERE reason IS NULL
),

m_rows AS (
    SELECT member_id, name, email, age, join_date, current_plan, count(*) AS copies
    FROM members GROUP BY ALL
),
m_clean AS (
    SELECT *,
           nullif(trim(name, (SELECT chars FROM ws)), '') AS name_c,
           nullif(trim(email, (SELECT chars FROM ws)), '') AS email_c,
           nullif(trim(age, (SELECT chars FROM ws)), '') AS age_c,
           nullif(trim(join_date, (SELECT chars FROM ws)), '') AS join_c,
           nullif(trim(current_plan, (SELECT chars FROM ws)), '') AS plan_c
    FROM m_rows
),
m_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(age_c, '[0-9]+') THEN try_cast(age_c AS INTEGER) END AS age_i,
           CASE WHEN regexp_full_match(join_c, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(join_c, '%Y-%m-%d')::DATE END AS join_d
    FROM m_clean
),
m_stage AS (
    SELECT *,
           CASE WHEN age_c IS NOT NULL AND age_i IS NULL THEN 'bad_number'
                WHEN join_c IS NOT NULL AND join_d IS NULL THEN 'bad_date'
                WHEN strlen(name_c) > 100 OR strlen(email_c) > 200 OR strlen(plan_c) > 20 THEN 'too_long'
           END AS reason1,
           CASE WHEN age_c IS NOT NULL AND age_i IS NULL THEN age
                WHEN join_c IS NOT NULL AND join_d IS NULL THEN join_date
                WHEN strlen(name_c) > 100 THEN name
                WHEN strlen(email_c) > 200 THEN email
                WHEN strlen(plan_c) > 20 THEN current_plan END AS value1
    FROM m_parsed
),
m_dup AS (
    SELECT member_id FROM m_stage WHERE reason1 IS NULL AND member_id IS NOT NULL
    GROUP BY member_id HAVING count(DISTINCT (name_c, email_c, age_i, join_d, plan_c)) > 1
),
m_out AS (
    SELECT *,
           CASE WHEN reason1 IS NOT NULL THEN reason1
                WHEN member_id IS NULL OR member_id IN (SELECT member_id FROM m_dup) THEN 'duplicate_key' END AS reason,
           CASE WHEN reason1 IS NOT NULL THEN value1 ELSE CAST(member_id AS VARCHAR) END AS bad_value
    FROM m_stage
),
c_members AS (
    SELECT DISTINCT member_id, name_c AS name, email_c AS email, age_i AS age, join_d AS join_date, plan_c AS current_plan
    FROM m_out WHERE reason IS NULL
),

s_rows AS (
    SELECT subscription_id, member_id, period, plan_id, is_new, count(*) AS copies
    FROM subscription GROUP BY ALL
),
s_clean AS (
    SELECT *,
           nullif(trim(period, (SELECT chars FROM ws)), '') AS period_c,
           nullif(trim(plan_id, (SELECT chars FROM ws)), '') AS plan_c,
           nullif(trim(is_new, (SELECT chars FROM ws)), '') AS new_c
    FROM s_rows
),
s_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(period_c, '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN try_strptime(period_c || '-01', '%Y-%m-%d')::DATE END AS period_d
    FROM s_clean
),
s_stage AS (
    SELECT *,
           CASE WHEN period_c IS NOT NULL AND period_d IS NULL THEN 'bad_date'
                WHEN strlen(plan_c) > 20 OR strlen(new_c) > 20 THEN 'too_long' END AS reason1,
           CASE WHEN period_c IS NOT NULL AND period_d IS NULL THEN period
                WHEN strlen(plan_c) > 20 THEN plan_id
                WHEN strlen(new_c) > 20 THEN is_new END AS value1
    FROM s_parsed
),
s_dup AS (
    SELECT subscription_id FROM s_stage WHERE reason1 IS NULL AND subscription_id IS NOT NULL
    GROUP BY subscription_id HAVING count(DISTINCT (member_id, plan_c, period_d, new_c)) > 1
),
s_out AS (
    SELECT *,
           CASE WHEN reason1 IS NOT NULL THEN reason1
                WHEN subscription_id IS NULL OR subscription_id IN (SELECT subscription_id FROM s_dup) THEN 'duplicate_key'
                WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM c_members) THEN 'unknown_member'
                WHEN plan_c IS NOT NULL AND plan_c NOT IN (SELECT plan_id FROM c_plans) THEN 'unknown_plan'
           END AS reason,
           CASE WHEN reason1 IS NOT NULL THEN value1
                WHEN subscription_id IS NULL OR subscription_id IN (SELECT subscription_id FROM s_dup)
                THEN CAST(subscription_id AS VARCHAR)
                WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM c_members)
                THEN CAST(member_id AS VARCHAR)
                ELSE plan_id END AS bad_value
    FROM s_stage
),
c_subscription AS (
    SELECT DISTINCT subscription_id, member_id, plan_c AS plan_id, period_d AS period, new_c AS is_new
    FROM s_out WHERE reason IS NULL
),

v_rows AS (
    SELECT view_id, member_id, movie_id, watch_date, watch_status, main_device_type, logged_at, count(*) AS copies
    FROM viewing_history GROUP BY ALL
),
v_clean AS (
    SELECT *,
           nullif(trim(watch_date, (SELECT chars FROM ws)), '') AS date_c,
           nullif(trim(watch_status, (SELECT chars FROM ws)), '') AS status_c,
           nullif(trim(main_device_type, (SELECT chars FROM ws)), '') AS device_c
    FROM v_rows
),
v_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_c, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date_c, '%Y-%m-%d')::DATE END AS date_d
    FROM v_clean
),
v_stage AS (
    SELECT *,
           CASE WHEN date_c IS NOT NULL AND date_d IS NULL THEN 'bad_date'
                WHEN strlen(status_c) > 50 OR strlen(device_c) > 50 THEN 'too_long' END AS reason1,
           CASE WHEN date_c IS NOT NULL AND date_d IS NULL THEN watch_date
                WHEN strlen(status_c) > 50 THEN watch_status
                WHEN strlen(device_c) > 50 THEN main_device_type END AS value1
    FROM v_parsed
),
v_dup AS (
    SELECT view_id FROM v_stage WHERE reason1 IS NULL AND view_id IS NOT NULL
    GROUP BY view_id HAVING count(DISTINCT (member_id, movie_id, date_d, status_c, device_c, logged_at)) > 1
),
v_out AS (
    SELECT *,
           CASE WHEN reason1 IS NOT NULL THEN reason1
                WHEN view_id IS NULL OR view_id IN (SELECT view_id FROM v_dup) THEN 'duplicate_key'
                WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM c_members) THEN 'unknown_member'
                WHEN movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM c_movies) THEN 'orphan_movie'
           END AS reason,
           CASE WHEN reason1 IS NOT NULL THEN value1
                WHEN view_id IS NULL OR view_id IN (SELECT view_id FROM v_dup) THEN CAST(view_id AS VARCHAR)
                WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM c_members)
                THEN CAST(member_id AS VARCHAR)
                ELSE CAST(movie_id AS VARCHAR) END AS bad_value
    FROM v_stage
),
c_viewing_history AS (
    SELECT DISTINCT view_id, member_id, movie_id, date_d AS watch_date, status_c AS watch_status,
           device_c AS main_device_type, logged_at
    FROM v_out WHERE reason IS NULL
),

load_outcomes AS (
    SELECT 'plans' AS table_name, coalesce(reason, 'loaded') AS outcome, copies, bad_value AS value FROM p_out
    UNION ALL SELECT 'movies', coalesce(reason, 'loaded'), copies, bad_value FROM mv_out
    UNION ALL SELECT 'members', coalesce(reason, 'loaded'), copies, bad_value FROM m_out
    UNION ALL SELECT 'subscription', coalesce(reason, 'loaded'), copies, bad_value FROM s_out
    UNION ALL SELECT 'viewing_history', coalesce(reason, 'loaded'), copies, bad_value FROM v_out
)
