-- Users named by purged accounts' logins, under both ways of comparing names, with their dependent rows.
WITH a AS (SELECT lower(min(id)) AS id FROM accounts WHERE name LIKE '%3' GROUP BY name HAVING count(*) = 1),
names AS (SELECT DISTINCT username FROM logins WHERE lower(fk_account_id) IN (FROM a)),
u AS (SELECT id, user_name FROM user_side_rows WHERE table_name = 'users'),
hit AS (
    SELECT 'exact' AS matching, * FROM u WHERE user_name IN (FROM names)
    UNION ALL
    SELECT 'ignore_case', * FROM u WHERE lower(rtrim(user_name, ' ')) IN (SELECT lower(rtrim(username, ' ')) FROM names)
)
SELECT matching, h.id AS user_id, h.user_name,
    count(*) FILTER (r.table_name = 'users_roles') AS role_rows,
    count(*) FILTER (r.table_name = 'users_membership') AS membership_rows,
    count(*) FILTER (r.table_name = 'users_profile') AS profile_rows
FROM hit h LEFT JOIN user_side_rows r ON r.user_id = h.id GROUP BY ALL
