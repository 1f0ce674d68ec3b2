-- uses: document_words
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
        )) AS shingle
    FROM document_words
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT src, dst
    FROM (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = src
    JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
