SELECT event_timestamp AS in_app_event_timestamp, hc_product_value AS in_app_hc_product_value,
       hc_product_value_bonus AS in_app_hc_product_value_bonus, event_id AS in_app_event_id,
       in_app_purchase_id, is_sandbox AS in_app_is_sandbox,
       payment_country AS in_app_payment_country, platform AS in_app_platform,
       platform_purchase_key AS in_app_platform_purchase_key, product_name AS in_app_product_name,
       real_currency_amount AS in_app_real_currency_amount,
       real_currency_type AS in_app_real_currency_type, usd_cost AS in_app_usd_cost,
       free_xp_amount AS in_app_free_xp_amount, silver_amount AS in_app_silver_amount,
       gold_amount AS in_app_gold_amount, is_freetrial AS in_app_is_freetrial,
       user_id AS in_app_user_id, session_id AS in_app_session_id, join_key AS in_app_join_key
FROM purchases
