"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

# Assumes simple URLs: a lowercase host with no user info or port.
FILTER_URLS = """
WITH daily AS (
    SELECT list_name, rtrim(regexp_replace(entry, '^https?://|[?#].*', '', 'g'), '/') AS entry,
           dated, max(list_position(['remove', 'allow', 'block'], action)) AS action
    FROM list_changes WHERE entry <> '' GROUP BY ALL
), turns AS (
    SELECT * FROM daily
    QUALIFY action IS DISTINCT FROM lag(action) OVER (PARTITION BY list_name, entry ORDER BY dated)
), intervals AS (
    SELECT *, lead(dated) OVER (PARTITION BY list_name, entry ORDER BY dated) AS valid_to,
           split_part(entry, '/', 1) AS host, regexp_extract(entry || '/', '/.*') AS path
    FROM turns
), visits AS (
    SELECT *, DATE '1970-01-01' + floor(epoch(fetched_at) / 86400)::INT AS day,
           regexp_extract(url, '://([^/]+)', 1) AS host,
           regexp_extract(url, '://[^/]+([^?#]*)', 1) || '/' AS path
    FROM captures
)
SELECT page_id, url, fetched_at, coalesce(action = 3, false) AS blocked, list_name, entry,
       dated AS valid_from, valid_to
FROM visits v LEFT JOIN intervals i
  ON action > 1 AND dated <= day AND day < coalesce(valid_to, DATE '9999-01-01')
 AND ends_with('.' || v.host, '.' || i.host) AND starts_with(v.path, i.path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY len(i.host) DESC, len(i.path) DESC, action DESC, list_name
) = 1"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to,
       if(revisits, 1, greatest(ceil(payload_bytes / 65536), 1))::BIGINT AS n_chunks,
       true AS intact
FROM judged"""

GROUP_SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND list_count(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable r GROUP BY vec_id"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

SEARCH_DOCUMENTS = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM counts
), factors AS (
    SELECT doc_id, 100 - 25 + 25 * sum(tf)::BIGINT * n_docs // n_terms AS m
    FROM counts, corpus GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
