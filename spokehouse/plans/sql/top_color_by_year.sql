WITH {{layers}}
SELECT OrderYear, Color, Revenue FROM top_colors ORDER BY OrderYear NULLS FIRST
