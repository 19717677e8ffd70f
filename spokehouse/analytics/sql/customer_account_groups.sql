WITH RECURSIVE {{layers}},
uses AS (SELECT DISTINCT CustomerID, AccountNumber FROM headers WHERE CustomerID IS NOT NULL),
links AS (
    SELECT DISTINCT a.CustomerID AS near, b.CustomerID AS far
    FROM uses a JOIN uses b USING (AccountNumber)
),
grouped (CustomerID, group_id) USING KEY (CustomerID) AS (
    SELECT DISTINCT CustomerID, CustomerID FROM uses
    UNION ALL
    SELECT far, min(g.group_id)
    FROM grouped g JOIN links ON near = g.CustomerID JOIN recurring.grouped r ON far = r.CustomerID
    WHERE g.group_id < r.group_id
    GROUP BY far
),
sizes AS (
    SELECT group_id, count(DISTINCT CustomerID) AS group_customers,
        count(DISTINCT AccountNumber) AS group_accounts
    FROM grouped JOIN uses USING (CustomerID)
    GROUP BY group_id
)
SELECT CustomerID, group_id, group_customers, group_accounts FROM grouped JOIN sizes USING (group_id)
