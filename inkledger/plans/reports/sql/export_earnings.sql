SELECT * EXCLUDE (loaded_at) REPLACE (
    nullif(user_name, 'NULL') AS user_name,
    nullif(passport, 'NULL') AS passport,
    nullif(mp_channel_id_desc, 'NULL') AS mp_channel_id_desc,
    nullif(home_page, 'NULL') AS home_page,
    nullif(fc_level, 'NULL') AS fc_level
)
FROM earnings
