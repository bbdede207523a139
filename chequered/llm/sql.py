"""Brute-force DuckDB queries for the corpus reports, used as reference implementations in tests."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS gram
    FROM items
), doc_windows AS (
    SELECT id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS gram
    FROM texts, (SELECT DISTINCT size FROM items) WHERE NOT is_item
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM doc_windows d JOIN item_windows i USING (gram)
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

REPEATED_WORDS = r"""
WITH words AS (
    SELECT doc_id, unnest(range(len(own))) AS place, unnest(own) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS own FROM documents)
), windows AS (
    SELECT doc_id, place AS start, sha256(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), judged AS (
    SELECT w.*, coalesce(place < start + 50, false) AS gone
    FROM words w ASOF LEFT JOIN repeats r ON w.doc_id = r.doc_id AND place >= start
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

REPEATED_BYTES = """
WITH bytes AS (
    SELECT doc_id, unnest(range(len(own))) AS place, unnest(own) AS digits
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS own FROM documents)
), windows AS (
    SELECT doc_id, place AS start, sha256(string_agg(digits, '') OVER ahead) AS content
    FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
    QUALIFY count(*) OVER ahead = 100
), repeats AS (
    SELECT doc_id, start
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), judged AS (
    SELECT b.*, coalesce(place < start + 100, false) AS gone,
           lag(gone, 1, false) OVER (PARTITION BY b.doc_id ORDER BY place) AS after_gone
    FROM bytes b ASOF LEFT JOIN repeats r ON b.doc_id = r.doc_id AND place >= start
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND NOT after_gone) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""

BEST_MATCHING_DOCUMENTS = r"""
WITH terms AS (
    SELECT id, is_item,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
           (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings
), gains AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))) AS gain
    FROM postings, corpus
), scored AS (
    SELECT id AS item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN gains USING (term)
    GROUP BY id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
"""
