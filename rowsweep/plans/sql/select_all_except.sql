-- Every named account except the provider's root.
SELECT name AS key, id FROM accounts WHERE name IS NOT NULL AND name <> '100000'
