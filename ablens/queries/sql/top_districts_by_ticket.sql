SELECT (row_number() OVER (ORDER BY revenue_per_order DESC NULLS LAST, district NULLS LAST))::INTEGER AS rank_no, *
FROM districts
QUALIFY rank_no <= 10
ORDER BY rank_no
