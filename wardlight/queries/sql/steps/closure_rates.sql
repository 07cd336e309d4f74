SELECT open_data_channel_type, COLUMNS('_share$')
FROM (SELECT open_data_channel_type, {measures} FROM requests GROUP BY 1)
