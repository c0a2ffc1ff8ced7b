SELECT band_start, concat_ws('–', band_start, band_start + 99) AS band, count(*) AS row_count
FROM (SELECT floor(amount / 100)::BIGINT * 100 AS band_start FROM facts)
GROUP BY band_start
ORDER BY band_start NULLS FIRST
