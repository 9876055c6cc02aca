-- Raw player JSON parsed into typed rows; texts that are not valid JSON are invalid.
WITH p AS (
    SELECT doc_id, lote, doc,
           coalesce(json_valid(doc), false) AS ok
    FROM player_docs),
v AS (
    SELECT doc_id, lote, ok, CASE WHEN ok THEN doc END AS jdoc FROM p)
SELECT doc_id, lote,
       json_extract_string(jdoc, '$.nombre') AS nombre,
       json_extract_string(jdoc, '$.nacionalidad') AS nacionalidad,
       json_extract_string(jdoc, '$.posicion') AS posicion,
       TRY_CAST(trim(json_extract_string(jdoc, '$.goles')) AS INTEGER) AS goles,
       TRY_CAST(trim(json_extract_string(jdoc, '$.asistencias')) AS INTEGER) AS asistencias,
       TRY_CAST(trim(json_extract_string(jdoc, '$.partidos')) AS INTEGER) AS partidos,
       json_transform(json_extract(jdoc, '$.lesiones'),
            '[{"lugar": "VARCHAR", "descripcion": "VARCHAR", "duracion": "VARCHAR"}]') AS lesiones,
       ok AS is_valid,
       CASE WHEN NOT ok THEN 'JSON_INVALIDO' END AS reason
FROM v
