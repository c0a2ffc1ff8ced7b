SELECT band_start, concat_ws('–', band_start, band_start + 3) AS band, avg(money) AS avg_amount
FROM (SELECT (hour(ordered_at) // 3 * 3)::INTEGER AS band_start, money FROM facts)
GROUP BY band_start
ORDER BY band_start NULLS FIRST
