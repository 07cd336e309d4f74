SELECT unique_key, community_board, community_board_tidy AS label FROM requests
