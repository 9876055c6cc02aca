-- The player collection after appending every lote: each valid player document
-- with its parsed fields and whether it carried the optional fields.
WITH p AS (
    SELECT doc_id, lote, doc,
           coalesce(json_valid(doc), false) AS ok
    FROM player_docs),
v AS (SELECT doc_id, lote, doc AS jdoc FROM p WHERE ok)
SELECT doc_id, lote,
       json_extract_string(jdoc, '$.nombre') AS nombre,
       TRY_CAST(trim(json_extract_string(jdoc, '$.goles')) AS INTEGER) AS goles,
       TRY_CAST(trim(json_extract_string(jdoc, '$.asistencias')) AS INTEGER) AS asistencias,
       TRY_CAST(trim(json_extract_string(jdoc, '$.partidos')) AS INTEGER) AS partidos,
       list_contains(json_keys(jdoc), 'asistencias') AS has_asistencias,
       list_contains(json_keys(jdoc), 'partidos') AS has_partidos,
       list_contains(json_keys(jdoc), 'lesiones') AS has_lesiones
FROM v
