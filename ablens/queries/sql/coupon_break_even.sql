WITH spends AS (
    SELECT arm, row_count, cap, capped, CASE WHEN capped THEN least(spend, cap) ELSE spend END AS spend
    FROM history,
         (SELECT list(spend ORDER BY spend)[(99 * count(*) + 99) // 100] AS cap FROM history),
         (VALUES (false), (true)) AS versions (capped)
),
effects AS (
    SELECT capped, cap, count(*) FILTER (arm = 'target') AS n_target,
           sum((row_count > 0)::INTEGER) FILTER (arm = 'target')::BIGINT AS redeemers,
           n_target * (avg(spend) FILTER (arm = 'target') - avg(spend) FILTER (arm = 'control')) AS extra,
           n_target * 1.96 * sqrt(
               var_samp(spend) FILTER (arm = 'target') / n_target
               + var_samp(spend) FILTER (arm = 'control') / count(*) FILTER (arm = 'control')
           ) AS leeway
    FROM spends
    GROUP BY capped, cap
)
SELECT margin_pct, uncut.redeemers, uncut.extra * margin_pct / 100 AS extra_profit,
       extra_profit / nullif(uncut.redeemers, 0) AS break_even,
       (uncut.extra - uncut.leeway) * margin_pct / 100 / nullif(uncut.redeemers, 0) AS break_even_low,
       (uncut.extra + uncut.leeway) * margin_pct / 100 / nullif(uncut.redeemers, 0) AS break_even_high,
       cut.cap::DOUBLE AS cap,
       cut.extra * margin_pct / 100 / nullif(cut.redeemers, 0) AS capped_break_even,
       (cut.extra - cut.leeway) * margin_pct / 100 / nullif(cut.redeemers, 0) AS capped_break_even_low,
       (cut.extra + cut.leeway) * margin_pct / 100 / nullif(cut.redeemers, 0) AS capped_break_even_high
FROM (VALUES (10), (15), (20), (25), (30)) AS margins (margin_pct)
    LEFT JOIN effects uncut ON NOT uncut.capped
    LEFT JOIN effects cut ON cut.capped
