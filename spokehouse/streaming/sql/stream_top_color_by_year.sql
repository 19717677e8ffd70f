WITH {{layers}}
SELECT * FROM top_colors
