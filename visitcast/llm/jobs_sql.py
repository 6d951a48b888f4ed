"""Near-duplicate grouping in DuckDB SQL. Compares all texts that share a shingle, so it only suits small tables."""

DOCUMENT_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
        WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""
