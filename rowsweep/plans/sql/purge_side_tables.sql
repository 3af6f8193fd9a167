-- Side rows that go with purged customers and those that stay, per table.
WITH RECURSIVE
wanted AS (
    SELECT DISTINCT account_id AS key FROM billing_side_rows WHERE table_name = 'log_data' AND account_id LIKE '%3' UNION SELECT '100001'
),
tree(lid, fk_sid, owner) AS (
    SELECT lid, fk_sid, fk_account_id FROM service_nodes WHERE parent_id IS NULL AND fk_account_id IN (FROM wanted)
    UNION ALL
    SELECT c.lid, c.fk_sid, c.fk_account_id FROM service_nodes c JOIN tree t ON c.parent_id = t.lid AND c.fk_account_id = t.owner
),
n AS (
    SELECT key FROM wanted WHERE (SELECT count(*) FROM accounts WHERE name = key) <= 1
    AND key NOT IN (SELECT owner FROM tree WHERE fk_sid IS NULL)
),
a AS (SELECT id FROM accounts WHERE name IN (FROM n)),
i AS (SELECT id FROM invoices WHERE customer_id IN (FROM a)),
node AS (SELECT lid FROM tree WHERE owner IN (FROM n)),
b AS (SELECT * FROM billing_side_rows),
p AS (SELECT * FROM provisioning_side_rows),
orders AS (SELECT id, number FROM b WHERE table_name = 'order_data' AND customer_id IN (FROM a)),
subs AS (SELECT id FROM b WHERE table_name = 'subscription' AND fk_customer_id IN (FROM a)),
sent AS (
    SELECT id, fk_bulk_send_job_id AS job FROM b
    WHERE table_name = 'bulk_send_status' AND (external_id IN (FROM a) OR (entity = 'Invoice' AND external_id IN (FROM i)))
),
listed AS (SELECT id, fk_mailing_list_id AS list FROM b WHERE table_name = 'mailing_list_subscription' AND customer_id IN (FROM a)),
request AS (SELECT id FROM p WHERE table_name = 'provisioning_request' AND account_id IN (FROM n)),
command AS (
    SELECT id, table_name FROM p
    WHERE table_name IN ('resource_provisioning_commands', 'database_provisioning_commands') AND fk_rid IN (FROM request)
),
marked AS (
    SELECT table_name, CASE table_name
        WHEN 'invoice_line' THEN fk_invoice_id IN (FROM i)
        WHEN 'order_data' THEN id IN (SELECT id FROM orders)
        WHEN 'order_line' THEN fk_order_id IN (SELECT id FROM orders)
        WHEN 'subscription' THEN id IN (FROM subs)
        WHEN 'provisioning_action' THEN item_id IN (FROM subs)
        WHEN 'bulk_send_status' THEN id IN (SELECT id FROM sent)
        WHEN 'bulk_send_job' THEN id IN (SELECT job FROM sent WHERE job IS NOT NULL)
        WHEN 'mailing_list_subscription' THEN id IN (SELECT id FROM listed)
        WHEN 'mailing_list' THEN id IN (SELECT list FROM listed WHERE list IS NOT NULL)
        WHEN 'notification' THEN discriminator = 'Invoice' AND external_id IN (FROM i)
        WHEN 'log_data' THEN account_id IN (FROM n) END AS gone
    FROM b
    UNION ALL
    SELECT table_name, CASE
        WHEN table_name IN ('provisioning_request', 'packages', 'ucp_log_data') THEN account_id IN (FROM n)
        WHEN table_name LIKE '%commands' THEN fk_rid IN (FROM request)
        ELSE coalesce(fk_rid IN (FROM request), false)
            OR coalesce(fk_dbcmd_id IN (SELECT id FROM command WHERE table_name LIKE 'database%'), false)
            OR coalesce(fk_resource_cmd_id IN (SELECT id FROM command WHERE table_name LIKE 'resource%'), false)
            OR coalesce(fk_logical_service_id IN (FROM node), false) END
    FROM p
    UNION ALL
    SELECT 'payment_transactions', transaction_reference_type = '2'
        AND transaction_reference IN (SELECT number FROM orders WHERE number IS NOT NULL)
    FROM payment_transactions
)
SELECT table_name, count(*) FILTER (coalesce(gone, false)) AS rows_deleted, count(*) FILTER (NOT coalesce(gone, false)) AS rows_kept
FROM marked GROUP BY 1
