WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id, doc_id, item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, coalesce(text, '') AS text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), coalesce(text, '') FROM benchmark
    )
),
places AS (
    SELECT
        row_id, item_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
phrases AS MATERIALIZED (
    SELECT row_id, item_id, n_words, place, width, array_to_string(ahead[:width], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER next_ten AS ahead
        FROM places
        WINDOW next_ten AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 FOLLOWING AND 9 FOLLOWING)
    )
    JOIN (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL)
        ON width BETWEEN 1 AND len(ahead)
),
passages AS MATERIALIZED (
    SELECT DISTINCT item_id AS found_item, phrase
    FROM phrases
    WHERE item_id IS NOT NULL AND width = least(n_words, 10)
),
hits AS (
    SELECT row_id, found_item, unnest(range(place, place + width)) AS hit_place
    FROM phrases JOIN passages USING (phrase)
    WHERE item_id IS NULL
),
totals AS (
    SELECT
        row_id, count(DISTINCT hit_place) AS n_hit, list_sort(list(DISTINCT found_item)) AS item_ids
    FROM hits
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
WHERE item_id IS NULL
