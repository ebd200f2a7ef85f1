SELECT return_id, min(return_date) AS return_date, CAST(min(return_date) + 14 AS DATE) AS due_date
FROM sale_returns
GROUP BY return_id
HAVING coalesce(bool_or(return_status = 'Pending'), false)
   AND NOT coalesce(bool_or(return_status <> 'Pending'), false)
   AND min(return_date) + 14 < (SELECT max(return_date) FROM sale_returns)
