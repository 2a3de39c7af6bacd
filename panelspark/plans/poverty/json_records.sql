-- The objects in the data arrays of all readable answers.
WITH answers AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS elements
    FROM poverty_responses WHERE status_code = 200
), listed AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS record, generate_subscripts(elements, 1)::INTEGER AS record_index
    FROM answers
)
SELECT * FROM listed WHERE json_type(record) = 'OBJECT'
