-- Stored orders completed before they were created.
SELECT order_id, order_created_date, order_completion_date FROM f_order
WHERE order_completion_date < order_created_date
