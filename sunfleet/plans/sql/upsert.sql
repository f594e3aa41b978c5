-- The warnings table after applying every valid element of the stored posts.
WITH docs AS (
  SELECT request_id, received_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM warn_requests
), elems AS (
  SELECT request_id, received_at, CAST(i AS INTEGER) AS pos,
         json_extract(doc, '$[' || CAST(i AS VARCHAR) || ']') AS e
  FROM docs, range(CAST(json_array_length(doc) AS BIGINT)) t(i)
  WHERE json_type(doc) = 'ARRAY'
), judged AS (
  SELECT *,
    CASE
      WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
      WHEN len(list_filter(json_keys(e), lambda k: k NOT IN ('id', 'plantNo', 'SiteName', 'msg', 'created_at', 'dreams_at'))) > 0
        THEN 'unknown_key'
      WHEN coalesce(json_type(e, '$.id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(e, '$.plantNo'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.SiteName'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR coalesce(json_type(e, '$.msg'), 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR NOT (coalesce(json_type(e, '$.created_at'), 'NULL') = 'NULL'
                OR (json_type(e, '$.created_at') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(e, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND try_strptime(json_extract_string(e, '$.created_at'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        OR NOT (coalesce(json_type(e, '$.dreams_at'), 'NULL') = 'NULL'
                OR (json_type(e, '$.dreams_at') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(e, '$.dreams_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND try_strptime(json_extract_string(e, '$.dreams_at'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))
        THEN 'bad_value'
    END AS reason
  FROM elems
), patches AS (
  SELECT request_id, received_at, pos,
         CAST(json_extract(e, '$.id') AS BIGINT) AS id,
         json_extract_string(e, '$.plantNo') AS plant_no,
         json_extract_string(e, '$.SiteName') AS site_name,
         json_extract_string(e, '$.msg') AS msg,
         CAST(strptime(json_extract_string(e, '$.created_at'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at,
         CAST(strptime(json_extract_string(e, '$.dreams_at'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS source_updated_at,
         json_keys(e) AS ks
  FROM judged WHERE reason IS NULL
), inserted AS (
  SELECT (SELECT coalesce(max(id), 0) FROM warn)
           + row_number() OVER (ORDER BY received_at, request_id, pos) AS id,
         CASE WHEN list_contains(ks, 'plantNo') THEN plant_no END AS plant_no,
         CASE WHEN list_contains(ks, 'SiteName') THEN site_name END AS site_name,
         CASE WHEN list_contains(ks, 'msg') THEN msg END AS msg,
         CASE WHEN list_contains(ks, 'created_at') THEN created_at END AS created_at,
         CASE WHEN list_contains(ks, 'dreams_at') THEN source_updated_at END AS source_updated_at
  FROM patches WHERE id IS NULL OR id = 0
), grown AS (
  SELECT * FROM warn UNION ALL SELECT * FROM inserted
), folded AS (
  SELECT p.id,
  CASE WHEN bool_or(list_contains(p.ks, 'plantNo')) THEN
         arg_max(p.plant_no, CASE WHEN list_contains(p.ks, 'plantNo') THEN struct_pack(r := p.received_at, q := p.request_id, o := p.pos) END)
       END AS new_plant_no,
       bool_or(list_contains(p.ks, 'plantNo')) AS has_plant_no,
  CASE WHEN bool_or(list_contains(p.ks, 'SiteName')) THEN
         arg_max(p.site_name, CASE WHEN list_contains(p.ks, 'SiteName') THEN struct_pack(r := p.received_at, q := p.request_id, o := p.pos) END)
       END AS new_site_name,
       bool_or(list_contains(p.ks, 'SiteName')) AS has_site_name,
  CASE WHEN bool_or(list_contains(p.ks, 'msg')) THEN
         arg_max(p.msg, CASE WHEN list_contains(p.ks, 'msg') THEN struct_pack(r := p.received_at, q := p.request_id, o := p.pos) END)
       END AS new_msg,
       bool_or(list_contains(p.ks, 'msg')) AS has_msg,
  CASE WHEN bool_or(list_contains(p.ks, 'created_at')) THEN
         arg_max(p.created_at, CASE WHEN list_contains(p.ks, 'created_at') THEN struct_pack(r := p.received_at, q := p.request_id, o := p.pos) END)
       END AS new_created_at,
       bool_or(list_contains(p.ks, 'created_at')) AS has_created_at,
  CASE WHEN bool_or(list_contains(p.ks, 'dreams_at')) THEN
         arg_max(p.source_updated_at, CASE WHEN list_contains(p.ks, 'dreams_at') THEN struct_pack(r := p.received_at, q := p.request_id, o := p.pos) END)
       END AS new_source_updated_at,
       bool_or(list_contains(p.ks, 'dreams_at')) AS has_source_updated_at
  FROM patches p WHERE p.id IS NOT NULL AND p.id <> 0 GROUP BY p.id
)
SELECT g.id,
       CASE WHEN f.has_plant_no THEN f.new_plant_no ELSE g.plant_no END AS plant_no,
       CASE WHEN f.has_site_name THEN f.new_site_name ELSE g.site_name END AS site_name,
       CASE WHEN f.has_msg THEN f.new_msg ELSE g.msg END AS msg,
       CASE WHEN f.has_created_at THEN f.new_created_at ELSE g.created_at END AS created_at,
       CASE WHEN f.has_source_updated_at THEN f.new_source_updated_at ELSE g.source_updated_at END AS source_updated_at
FROM grown g LEFT JOIN folded f ON f.id = g.id
