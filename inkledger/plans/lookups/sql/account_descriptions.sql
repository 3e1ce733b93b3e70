SELECT DISTINCT user_id, user_name, passport, mp_channel_id_desc FROM earnings
