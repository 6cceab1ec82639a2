-- Every delivery with its event fields, and the reason if it is rejected.
WITH bodies AS (
    SELECT *, try(decode(payload)) AS payload_json,
           CASE WHEN json_valid(payload_json) THEN payload_json::JSON END AS body
    FROM queue_messages
),
typed AS (
    SELECT *, body ->> 'event_ts' AS sent_at,
           coalesce(nullif(body ->> 'event_id', ''), message_id) AS event_id,
           body ->> 'event_type' AS event_type,
           CASE WHEN regexp_full_match(sent_at, '[\d-]{10}T[\d:.]+')
                THEN TRY_CAST(sent_at AS TIMESTAMP) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(sent_at, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(sent_at AS TIMESTAMPTZ) END AS event_ts,
           AS_INTEGER{body ->> 'co_municipio'} AS co_municipio,
           body ->> 'sg_uf' AS sg_uf,
           body ->> 'no_municipio' AS no_municipio,
           AS_DOUBLE{body ->> 'pc_alfabetizado'} AS pc_alfabetizado,
           AS_DOUBLE{body ->> 'meta_2025'} AS meta_2025,
           AS_DOUBLE{body ->> 'gap_meta_2025'} AS gap_meta_2025,
           if(json_exists(body, 'fonte'), body ->> 'fonte', 'simulador_streaming') AS fonte
    FROM bodies
)
SELECT *,
       CASE WHEN payload_json IS NULL THEN 'bad_utf8'
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN (sent_at IS NULL) <> (event_ts IS NULL)
              OR list_count(body ->> ['co_municipio', 'pc_alfabetizado', 'meta_2025',
                  'gap_meta_2025'])
                 > list_count([co_municipio, pc_alfabetizado, meta_2025, gap_meta_2025])
              OR list_has_any(
                     json_type(body, ['event_id', 'event_type', 'sg_uf', 'no_municipio', 'fonte']),
                     ['ARRAY', 'OBJECT'])
            THEN 'bad_type' END AS reason
FROM typed
