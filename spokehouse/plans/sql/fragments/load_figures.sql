(SELECT sum(violations) FROM key_checks) AS violations,
(SELECT count(*) FROM lines) AS stored,
(SELECT count(*) FROM published_orders) AS published
