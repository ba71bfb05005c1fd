"""DuckDB reference queries for the expected results of the API jobs on the recorded responses."""

from tillhouse.plans.shared_sql import answers, elements, divide_half_up


def _records_cte(endpoint: str) -> str:
    return f"{answers(endpoint)}, records AS (SELECT url, feed_id, fetched_at, {elements('document')} FROM answers)"


_POST_COLUMNS = """
    CAST(record ->> '$.id' AS BIGINT) AS post_id, CAST(record ->> '$.userId' AS BIGINT) AS user_id,
    record ->> '$.title' AS title, record ->> '$.body' AS body"""

API_USERS_FLATTEN = f"""
    WITH {_records_cte("users")}
    SELECT url, record_pos, CAST(record ->> '$.id' AS BIGINT) AS user_id, record ->> '$.name' AS full_name,
           record ->> '$.email' AS email, record ->> '$.address.city' AS city,
           record ->> '$.address.zipcode' AS zipcode, record ->> '$.website' AS website
    FROM records"""

API_PAGED_INGEST = f"""
    WITH {answers("posts", "feed_id IS NOT NULL AND page_no IS NOT NULL")},
    pages AS (
        SELECT feed_id, page_no, document FROM answers WHERE page_no >= 1
        QUALIFY url = min(url) OVER (PARTITION BY feed_id, page_no)),
    ends AS (SELECT feed_id, min(page_no) AS end_page FROM pages WHERE json_array_length(document) = 0 GROUP BY 1),
    complete AS (
        SELECT * FROM pages JOIN ends USING (feed_id) WHERE page_no < end_page
        QUALIFY count(document) OVER (PARTITION BY feed_id) = end_page - 1)
    SELECT feed_id, page_no, record_pos, {_POST_COLUMNS}
    FROM (SELECT feed_id, page_no, {elements("document")} FROM complete)"""

API_CURSOR_INGEST = f"""
    WITH RECURSIVE {answers("todos")},
    links AS (SELECT url, nullif(document ->> '$.next', '') AS next_url FROM answers),
    walk AS (
        SELECT DISTINCT url AS start_url, url, [url] AS seen
        FROM api_responses WHERE endpoint = 'todos' AND page_no = 1
        UNION ALL
        SELECT start_url, next_url, list_append(seen, next_url)
        FROM walk JOIN links USING (url) WHERE NOT list_contains(seen, next_url)),
    complete AS (
        SELECT start_url, CAST(len(seen) AS INTEGER) AS hop, document FROM walk LEFT JOIN answers USING (url)
        QUALIFY bool_and(document IS NOT NULL) OVER (PARTITION BY start_url))
    SELECT start_url, hop, record_pos, CAST(record ->> '$.id' AS BIGINT) AS todo_id,
           CAST(record ->> '$.userId' AS BIGINT) AS user_id, record ->> '$.title' AS title,
           CAST(record ->> '$.completed' AS BOOLEAN) AS completed
    FROM (SELECT start_url, hop, {elements("document", "$.results[*]")} FROM complete)"""

API_FETCH_RETRY = """
    WITH tries AS (
        SELECT url, attempt, http_status, coalesce(http_status < 500 AND http_status <> 429, false) AS is_final,
               CASE WHEN http_status = 429 AND retry_after IS NOT NULL THEN retry_after ELSE 2 * attempt END AS wait
        FROM (SELECT url, unnest([1, 2, 3]) AS attempt FROM (SELECT DISTINCT url FROM api_responses))
             LEFT JOIN api_responses USING (url, attempt))
    SELECT url, CASE WHEN http_status < 400 THEN 'ok' WHEN is_final THEN 'refused' ELSE 'exhausted' END AS outcome,
           attempt AS attempts, http_status AS final_status,
           CAST(sum(wait) OVER (PARTITION BY url ORDER BY attempt) - wait AS BIGINT) AS wait_seconds
    FROM tries QUALIFY attempt = min(attempt) FILTER (is_final OR attempt = 3) OVER (PARTITION BY url)"""

API_POSTS_UPSERT = f"""
    WITH {_records_cte("user_posts")}
    SELECT {_POST_COLUMNS}, CAST(fetched_at AS DATE) AS ingested_on FROM records WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, url DESC, record_pos DESC) = 1"""

API_INCREMENTAL_LOAD = rf"""
    WITH {_records_cte("comments")},
    comments AS (
        SELECT feed_id, CAST(record ->> '$.id' AS BIGINT) AS comment_id,
               CAST(record ->> '$.postId' AS BIGINT) AS post_id, record ->> '$.body' AS body,
               CASE WHEN regexp_full_match(record ->> '$.updated_at', '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                    THEN try_strptime(record ->> '$.updated_at', '%Y-%m-%dT%H:%M:%SZ') END AS updated_at,
               CAST(fetched_at AS DATE) AS ingested_on
        FROM records WHERE feed_id IS NOT NULL)
    SELECT * FROM comments
    QUALIFY updated_at > greatest(TIMESTAMP '1970-01-01', max(updated_at) OVER (
        PARTITION BY feed_id ORDER BY ingested_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

_COUNTRIES_CTE = f"""{_records_cte("countries")},
    countries AS (
        SELECT url, record_pos, coalesce(record ->> '$.name.common', '') AS common_name,
               coalesce(record ->> '$.name.official', '') AS official_name, record ->> '$.capital[0]' AS capital,
               coalesce(record ->> '$.region', '') AS region, coalesce(record ->> '$.subregion', '') AS subregion,
               coalesce(CAST(record ->> '$.population' AS BIGINT), 0) AS population,
               coalesce(CAST(record ->> '$.area' AS DOUBLE), 0) AS area,
               coalesce(array_to_string(record ->> '$.languages.*', ', '), '') AS languages,
               coalesce(array_to_string(json_keys(record, '$.currencies'), ', '), '') AS currencies
        FROM records)"""

API_COUNTRIES_PUBLISH = f"WITH {_COUNTRIES_CTE} SELECT *, TIMESTAMP '2026-06-29' AS ingested_at FROM countries"

REGION_SUMMARY = f"""
    WITH {_COUNTRIES_CTE}
    SELECT region, count(*) AS country_count, {divide_half_up("sum(population)", "1000000", 1)} AS total_population_m,
           round(avg(area)) AS avg_area_km2
    FROM countries GROUP BY region"""

MOST_POPULOUS_COUNTRIES = f"""
    WITH {_COUNTRIES_CTE}
    SELECT CAST(row_number() OVER (ORDER BY population DESC, url, record_pos) AS INTEGER) AS place, common_name,
           region, population, format('{{:,}}', population) AS population_text, capital
    FROM countries WHERE population > 0 QUALIFY place <= 10"""

COUNTRY_LANGUAGE_ROWS = f"""
    WITH {_records_cte("countries")}
    SELECT url, record_pos, unnest(json_keys(record, '$.languages')) AS language_code,
           unnest(record ->> '$.languages.*') AS language_name,
           coalesce(record ->> '$.name.common', '') AS common_name,
           CAST(len(json_keys(record, '$.languages')) AS INTEGER) AS language_count
    FROM records"""

POSTS_PER_USER = f"""
    WITH {answers("user_posts")},
    urls AS (
        SELECT url, arg_min_null(feed_id, attempt) AS user_id
        FROM api_responses WHERE endpoint = 'user_posts' GROUP BY url),
    asked AS (
        SELECT user_id, count(*) AS sent, count(*) - count(document) AS failed
        FROM urls LEFT JOIN answers USING (url) GROUP BY user_id),
    posted AS (SELECT user_id, count(*) AS posts FROM ({API_POSTS_UPSERT}) GROUP BY user_id)
    SELECT coalesce(a.user_id, p.user_id) AS user_id, coalesce(posts, 0) AS post_count,
           coalesce(sent, 0) AS request_count, coalesce(failed, 0) AS failed_requests,
           CASE WHEN posts > 0 THEN 'has_posts' WHEN failed > 0 THEN 'failed' ELSE 'no_posts' END AS user_status
    FROM asked a FULL JOIN posted p ON a.user_id IS NOT DISTINCT FROM p.user_id"""
