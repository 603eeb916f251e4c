-- Each athlete id with the smallest id that a shared name, sex and birth year lead to.
WITH RECURSIVE signatures AS (
    SELECT DISTINCT id, sex, year::BIGINT - age AS born,
        translate(nullif(trim(name, ' '), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name
    FROM source_data WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT near.id AS a, far.id AS b
    FROM signatures near JOIN signatures far USING (folded_name, sex, born)
),
reached(id, other) AS (
    SELECT id, id FROM signatures
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY id
