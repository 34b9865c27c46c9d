SELECT id,
       CASE WHEN image_url = '' THEN []::VARCHAR[] ELSE string_split(image_url, ',') END AS image_url,
       CASE WHEN image_url IS NULL THEN NULL
            WHEN image_url = '' THEN 0
            ELSE len(string_split(image_url, ',')) END::BIGINT AS image_count
FROM ads
