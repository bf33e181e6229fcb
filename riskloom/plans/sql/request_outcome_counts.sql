WITH answers (endpoint, outcome) AS (
    SELECT '/score', coalesce(error_code, 'scored') FROM ${serving/score_requests}
    UNION ALL SELECT '/explain', outcome FROM ${serving/explain_requests}
    UNION ALL SELECT '/risk-report', outcome FROM ${serving/risk_report_requests}
)
SELECT endpoint, outcome, count(*) AS request_count FROM answers GROUP BY ALL
