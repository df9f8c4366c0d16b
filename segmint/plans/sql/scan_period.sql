-- Promotion spin rows, repeats kept, with integer day and month keys.
SELECT event_id, day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS day_key,
       CAST(strftime(day, '%Y%m') AS INTEGER) AS month_key
FROM spins WHERE day BETWEEN DATE '2025-09-01' AND DATE '2025-11-06'
