WITH {{layers}}
SELECT * FROM lines
