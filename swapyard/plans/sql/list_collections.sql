SELECT row_number() OVER (ORDER BY created_date DESC NULLS FIRST, id DESC) AS position,
       id, name, icon_url, created_date
FROM collections
