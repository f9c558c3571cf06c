"""DuckDB reference implementations for testing the corpus queries that are expressible in SQL."""

# Reference for all columns of `queries.url_filter`. Evaluates every rule against every page.
URL_VERDICTS = r"""
WITH parts AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
),
sites(site, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
patterns(pattern) AS (
    VALUES ('^casino^'), ('^bets^'), ('^poker^'), ('^adult^'), ('^porn^'), ('^cheap^*pills^'),
        ('^spam^'), ('^ads^'), ('/wp-login.php'), ('^sessionid=')
),
by_site AS (
    SELECT page_id, site || start AS rule, verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
),
by_pattern AS (
    SELECT page_id, pattern
    FROM parts JOIN patterns ON regexp_matches(
        ' ' || address || ' ',
        replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '[^a-z0-9]'), 'is')
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""

# Reference for all columns of `queries.quality_rules`.
QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM twice) GROUP BY ALL
),
lines AS (
    SELECT *, regexp_extract_all(
        translate(lower(line), '123456789', '000000000'), '[^\x20\x09-\x0D]+') AS normal
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(split(body, chr(10))) AS line
        FROM texts)
    WHERE len(normal) > 0
),
judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal)
        > greatest(3, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)) AS frequent
    FROM lines
),
line_sums AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS again, count_if(frequent) AS frequent,
        sum(if(frequent, len(normal), 0)) AS lost
    FROM judged GROUP BY ALL
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    coalesce(again, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(25, 0.3 * n_words) AS kept,
    coalesce(frequent, 0)::BIGINT AS n_frequent_lines,
    (n_words - coalesce(lost, 0))::BIGINT AS n_words_left
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_sums USING (doc_id)
"""
