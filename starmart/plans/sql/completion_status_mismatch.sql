-- Orders whose completion date and status disagree.
SELECT order_id, order_status, order_completion_date,
       CASE WHEN order_status = 'done' THEN 'done_without_date' ELSE 'date_without_done' END AS kind
FROM f_order
WHERE (order_status = 'done' AND order_completion_date IS NULL)
   OR (order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done')
