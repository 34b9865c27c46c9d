SELECT id, created_date, row_number() OVER (ORDER BY created_date DESC NULLS FIRST, id DESC) AS position
FROM ads
