"""DuckDB SQL reference implementations of selected corpus queries over the tables in a data directory.

These queries compare full word windows and all vector pairs, so they are only suitable for small tables.
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 50 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word, count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS gone
    FROM words LEFT JOIN repeats USING (doc_id, place)
), runs AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM judged WHERE gone
), intervals AS (
    SELECT doc_id, min(place) AS start, max(place) + 1 AS stop FROM runs GROUP BY doc_id, run
), lost AS (
    SELECT doc_id, sum(stop - start) AS n_removed, list({'start': start, 'stop': stop} ORDER BY start) AS removed
    FROM intervals GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS text FROM judged WHERE NOT gone GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, coalesce(n_removed, 0)::BIGINT AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256, coalesce(removed, []) AS removed
FROM texts LEFT JOIN lost USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT links.vec_id, target FROM links JOIN reached ON partner = reached.vec_id
), components AS (
    SELECT vec_id, min(target) AS component_id FROM reached GROUP BY vec_id
)
SELECT vec_id, count(partner) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id
"""
