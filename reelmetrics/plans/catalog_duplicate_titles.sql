WITH usable AS (
    SELECT page_no, CAST(json_extract(body, '$.movieListResult.movieList') AS JSON[]) AS recs
    FROM catalog_pages
    WHERE json_valid(body) AND json_type(body, '$.movieListResult.movieList') = 'ARRAY'
),
flat AS (
    SELECT page_no, CAST(generate_subscripts(recs, 1) AS INTEGER) AS position, unnest(recs) AS rec FROM usable
),
recs AS (
    SELECT page_no, position, json_extract_string(rec, '$.movieNm') AS title,
           json_extract_string(rec, '$.openDt') AS open_dt
    FROM flat
)
SELECT title, open_dt, count(*) AS copies, arg_min(page_no, (page_no, position)) AS first_page,
       arg_min(position, (page_no, position)) AS first_position
FROM recs GROUP BY title, open_dt HAVING count(*) >= 2
