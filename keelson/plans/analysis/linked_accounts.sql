WITH RECURSIVE uses AS (
    SELECT user_id, device_id FROM sessions WHERE user_id IS NOT NULL
    UNION SELECT user_id, device_id FROM logins WHERE user_id IS NOT NULL AND login_successful
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM uses a JOIN uses b USING (device_id)
    WHERE device_id != ''
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM uses
    UNION SELECT user_id, there FROM reach JOIN links ON here = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
