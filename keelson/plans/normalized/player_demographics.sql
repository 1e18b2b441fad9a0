WITH cleaned AS (
    SELECT DISTINCT user_id, event_timestamp, event_id,
           'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital,
           nullif(translate(trim(user_country, ' '), small, capital), '') AS country,
           nullif(nullif(translate(trim(gender, ' '), capital, small), ''), 'unknown') AS answer,
           CASE answer WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE answer END AS spelled,
           nullif(year(timezone('UTC', birth_year)), 1970)::INT AS born,
           if(email LIKE '%@%', split_part(email, '@', -1), '') AS host,
           nullif(translate(trim(host, ' '), capital, small), '') AS domain,
           rank() OVER (ORDER BY event_timestamp NULLS FIRST, event_id) AS recency
    FROM registrations
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(event_timestamp) AS registered_at, count(*) AS registrations,
       arg_max(country, recency) AS country, arg_max(spelled, recency) AS gender,
       arg_max(born, recency) AS birth_year, arg_max(domain, recency) AS email_domain
FROM cleaned
GROUP BY user_id
