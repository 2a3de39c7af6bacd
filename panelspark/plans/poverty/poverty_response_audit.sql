-- uses: json_records
WITH answers AS (
    SELECT *, CASE WHEN status_code IS NULL THEN 'no_answer' WHEN status_code = 429 THEN 'rate_limited'
                   WHEN status_code != 200 THEN 'http_error'
                   WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
                   WHEN json_type(body) != 'OBJECT' THEN 'bad_json'
                   WHEN records IS NULL THEN 'empty' ELSE 'ok' END AS outcome
    FROM poverty_responses
    LEFT JOIN (SELECT response_id, count(*) AS records FROM json_records GROUP BY response_id) USING (response_id)
), requests AS (
    SELECT run_date, requested_code, page_no, count(*) AS attempts, coalesce(sum(records), 0)::BIGINT AS records,
           last(outcome ORDER BY outcome = 'ok', fetched_at, response_id) AS outcome
    FROM answers GROUP BY run_date, requested_code, page_no
)
SELECT *, outcome NOT IN ('ok', 'empty') AS needs_retry FROM requests
