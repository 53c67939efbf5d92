-- Rank the hazard classes with the most at-risk findings for each site and month.
WITH latest AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
), hazards AS (
    SELECT site, date_trunc('month', observed_at)::DATE AS month_start, hazard,
           count(*) AS responses, sum(at_risk_count)::BIGINT AS findings
    FROM latest
    WHERE site IS NOT NULL AND observed_at IS NOT NULL AND hazard <> 'none' AND at_risk_count > 0
    GROUP BY ALL
)
SELECT site, month_start,
       (row_number() OVER (PARTITION BY site, month_start ORDER BY findings DESC, hazard))::INT AS hazard_rank,
       hazard, responses, findings, findings / sum(findings) OVER (PARTITION BY site, month_start) AS finding_share
FROM hazards
QUALIFY hazard_rank <= 3
