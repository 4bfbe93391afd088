-- Malformed stored report requests and the first rule each breaks.
SELECT request_id, reason FROM (
  SELECT request_id, CASE
    WHEN len(args) >= 3 THEN 'argument_count'
    WHEN len(args) = 1 AND NOT coalesce(regexp_full_match(args[1], '[0-9]{6}'), false) THEN 'format'
    WHEN len(args) = 2 AND NOT (coalesce(regexp_full_match(args[1], '[0-9]{4}-[0-9]{2}'), false)
                                AND coalesce(regexp_full_match(args[2], '[0-9]{4}-[0-9]{2}'), false)) THEN 'format'
    WHEN len(args) = 1 AND CAST(substr(args[1], 5, 2) AS INTEGER) NOT BETWEEN 1 AND 12 THEN 'month'
    WHEN len(args) = 2 AND (CAST(substr(args[1], 6, 2) AS INTEGER) NOT BETWEEN 1 AND 12
                            OR CAST(substr(args[2], 6, 2) AS INTEGER) NOT BETWEEN 1 AND 12) THEN 'month'
  END AS reason
  FROM report_requests
) WHERE reason IS NOT NULL
