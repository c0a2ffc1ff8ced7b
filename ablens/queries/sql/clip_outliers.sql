WITH RECURSIVE passes AS (
    SELECT arm, 0 AS pass_no, count(*) AS kept, count(*) AS total, min(amount) AS min_value,
           avg(amount) AS mean_value, max(amount) AS max_value, stddev_samp(amount) AS std_dev
    FROM facts
    WHERE amount IS NOT NULL
    GROUP BY arm
    UNION ALL
    SELECT arm, pass_no + 1, count(*), total, min(amount), avg(amount), max(amount), stddev_samp(amount)
    FROM passes JOIN facts USING (arm)
    WHERE amount BETWEEN min_value AND max_value AND abs(amount - mean_value) <= 3 * std_dev
    GROUP BY arm, pass_no, kept, total
    HAVING count(*) < kept
)
SELECT arm, pass_no AS rounds, kept, total - kept AS dropped, min_value, mean_value, max_value, std_dev
FROM passes
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY arm)
