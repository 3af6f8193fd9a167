-- Login names held by several accounts once case and trailing spaces are ignored.
SELECT lower(rtrim(username, ' ')) AS name, count(DISTINCT lower(fk_account_id)) AS accounts, list_sort(list(DISTINCT username)) AS spellings
FROM logins GROUP BY 1 HAVING count(DISTINCT lower(fk_account_id)) >= 2
