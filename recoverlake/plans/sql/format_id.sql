, r AS (
    SELECT account_id, regexp_extract(account_id, '^([A-Za-z]*)', 1) AS prefix,
           regexp_extract(account_id, '(\d+)$', 1) AS digits
    FROM accounts WHERE account_id IS NOT NULL
),
n AS (SELECT *, CASE WHEN digits <> '' THEN CAST(digits AS BIGINT) END AS number FROM r)
SELECT account_id, prefix, number,
       CASE WHEN number IS NOT NULL THEN prefix || CASE WHEN length(CAST(number AS VARCHAR)) >= length(digits) THEN CAST(number AS VARCHAR)
                                                       ELSE lpad(CAST(number AS VARCHAR), CAST(length(digits) AS INTEGER), '0') END END AS formatted,
       coalesce(CASE WHEN number IS NOT NULL THEN prefix || CASE WHEN length(CAST(number AS VARCHAR)) >= length(digits) THEN CAST(number AS VARCHAR)
                                                       ELSE lpad(CAST(number AS VARCHAR), CAST(length(digits) AS INTEGER), '0') END END = account_id, false) AS round_trip
FROM n
