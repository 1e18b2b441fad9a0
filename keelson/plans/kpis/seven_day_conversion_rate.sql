SELECT count(DISTINCT session_user_id) FILTER (is_registered) AS new_user_count,
       count(DISTINCT purchase_user_id) AS item_purchased_user_count,
       round((item_purchased_user_count * 1000)::BIGINT // nullif(new_user_count, 0) * 0.001, 2)
           ::DECIMAL(36, 2) AS seven_day_conversion_rate
FROM fact
WHERE $as_of - session_day < 8
