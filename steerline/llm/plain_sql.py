"""Reference DuckDB queries that define the expected output of some jobs. They compare all pairs, so use small tables."""

URL_FILTER_SQL = r"""
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), junk(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['porn', 'xxx', 'casino', 'viagra', 'spam', 'link-farm']) AS words(word)
    UNION ALL
    SELECT '/' || word || '^', '/' || word || '([^a-z0-9]|$)' FROM unnest(['login', 'cart', 'checkout']) AS words(word)
    UNION ALL
    VALUES ('/wp-login.php', '/wp-login\.php'), ('/wp-admin/', '/wp-admin/'), ('||ads.', '^([^/?]*\.)?ads\.'),
           ('/ads/*/banner^', '/ads/.*/banner([^a-z0-9]|$)'), ('^sessionid=', '(^|[^a-z0-9])sessionid=')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
), judged AS (
    SELECT *,
           (SELECT max({size: length(rule_host || rule_path), action: action, name: rule_host || rule_path})
            FROM rules WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS site,
           (SELECT max({size: length(pattern), name: pattern})
            FROM junk WHERE regexp_matches(address, regex, 'is')) AS junk
    FROM parts
)
SELECT page_id, host, path, site.name AS rule,
       coalesce(site.action, CASE WHEN junk IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       CASE WHEN site IS NULL THEN junk.name END AS pattern
FROM judged
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
        FROM words WHERE len(words) > 0
    ) AS runs(doc_id, shingle)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""
