WITH fields AS (
    SELECT line_id, file_name, [nullif(field, 'NULL') FOR field IN string_split(line, chr(9))] AS f
    FROM earning_lines
), judged AS (
    SELECT *,
           CASE
               WHEN len(f) IS DISTINCT FROM 13 THEN 'field_count'
               WHEN NOT coalesce(regexp_full_match(f[13], '[0-9]{8}') AND f[13] >= '0001', false)
                   OR try_strptime(f[13], '%Y%m%d') IS NULL THEN 'bad_date'
               WHEN list_bool_or([NOT regexp_full_match(n, '-?[0-9]+') OR TRY_CAST(n AS BIGINT) IS NULL
                                  FOR n IN [f[1], f[4], f[9], f[10], f[11], f[12]] IF n IS NOT NULL])
                   OR (f[4] IS NOT NULL AND TRY_CAST(f[4] AS INT) IS NULL)
                   OR NOT regexp_full_match(f[8], '-?0*[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_number'
               ELSE 'loaded'
           END AS verdict
    FROM fields
)
SELECT line_id, f[1]::BIGINT AS user_id, f[2] AS user_name, f[3] AS passport, f[4]::INT AS level,
       f[5] AS mp_channel_id_desc, f[6] AS home_page, f[7] AS fc_level, f[8]::DECIMAL(18, 2) AS amount,
       f[9]::BIGINT AS pv, f[10]::BIGINT AS pc_pv, f[11]::BIGINT AS wap_pv, f[12]::BIGINT AS app_pv,
       f[13] AS dt
FROM judged
WHERE verdict = 'loaded'
