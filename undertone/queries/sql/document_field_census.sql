WITH members AS (
    SELECT collection_name, oid, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS member FROM json_objects
), sizes AS (
    SELECT collection_name, count(*) AS n_objects FROM json_objects GROUP BY ALL
)
SELECT collection_name, member.key AS field_name,
       CASE
           WHEN json_type(member.value) = 'VARCHAR' THEN 'string'
           WHEN json_type(member.value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
           ELSE coalesce(lower(json_type(member.value)), 'null')
       END AS json_type,
       count(*) AS n_docs, count(*) / max(n_objects) AS share, min(oid) AS first_oid
FROM members
JOIN sizes USING (collection_name)
GROUP BY ALL
