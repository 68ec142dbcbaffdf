"""DuckDB reference queries that independently test the corpus operators expressible in SQL. They do not scale."""

from __future__ import annotations

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text != ''
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM placed WHERE content != ''
), windows AS (
    SELECT doc_id, place AS opens, lead(place, 2) OVER down AS closes,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS run
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, opens, closes FROM windows WHERE closes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, opens) > 1
    UNION ALL
    SELECT doc_id, place, place FROM filled
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), marked AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = placed.doc_id AND place BETWEEN opens AND closes) AS removed
    FROM placed
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), any_value(text[:0])) AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id != other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM payloads
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS hit
    FROM windows doc JOIN windows item USING (content) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
GROUP BY id
"""
