WITH {{layers}}
SELECT * FROM headers
