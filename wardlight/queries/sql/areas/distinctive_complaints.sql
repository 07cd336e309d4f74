SELECT
    community_board,
    (row_number() OVER (PARTITION BY community_board ORDER BY concentration DESC, complaint_type))
        ::INT AS place,
    complaint_type, request_count, concentration
FROM (
    SELECT
        community_board_tidy AS community_board, complaint_type_tidy AS complaint_type,
        count(*) AS request_count,
        count(*) * sum(count(*)) OVER () / (
            sum(count(*)) OVER (PARTITION BY community_board_tidy)
            * sum(count(*)) OVER (PARTITION BY complaint_type_tidy)
        ) AS concentration
    FROM dated
    GROUP BY 1, 2
)
WHERE request_count >= 5
QUALIFY place <= 5
