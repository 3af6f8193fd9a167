-- Service nodes whose parent has a different owner number.
SELECT c.lid, c.fk_account_id AS owner, p.fk_account_id AS parent_owner
FROM service_nodes c JOIN service_nodes p ON p.lid = c.parent_id WHERE c.fk_account_id <> p.fk_account_id
