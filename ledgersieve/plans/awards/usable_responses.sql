-- The responses with status 200 whose body is a complete JSON object.
SELECT * FROM award_pages
WHERE status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
