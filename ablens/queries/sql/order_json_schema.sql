WITH fields AS (
    SELECT field.key AS field_name,
           CASE
               WHEN field.type IN ('BIGINT', 'UBIGINT')
                   THEN if(try_cast(field.value AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT')
               ELSE nullif(field.type, 'NULL')
           END AS kind
    FROM json_objects, json_each(doc) AS field
)
SELECT field_name,
       CASE
           WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
           WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
           WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
           WHEN bool_and(kind = 'ARRAY') THEN 'array'
           WHEN bool_and(kind = 'OBJECT') THEN 'struct'
           ELSE 'string'
       END AS inferred_type,
       count(kind) AS filled_lines,
       (SELECT count(*) FROM json_objects) AS object_lines
FROM fields
GROUP BY field_name
