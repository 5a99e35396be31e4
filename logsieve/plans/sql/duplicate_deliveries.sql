-- File names delivered more than once, deliveries in arrival order.
SELECT file_name, count(*) AS deliveries,
       list(file_id ORDER BY received_at, file_id)[1] AS first_file_id,
       list(file_id ORDER BY received_at, file_id) AS file_ids
FROM landed_files GROUP BY file_name HAVING count(*) > 1
