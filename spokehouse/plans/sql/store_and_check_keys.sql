WITH {{layers}}
SELECT *, violations = 0 AS passed FROM key_checks
