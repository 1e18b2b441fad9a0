SELECT user_id, min(r.day) AS registration_day, min(p.day) AS first_purchase_day,
       (first_purchase_day - registration_day)::INT AS days_to_purchase
FROM registrations r JOIN purchases p USING (user_id)
WHERE r.day IS NOT NULL AND p.day IS NOT NULL
GROUP BY user_id
