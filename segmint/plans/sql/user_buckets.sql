-- A keyed bucket 0-99 per snapshot user.
SELECT user_id,
       CAST(floor(100 * CAST(('0x' || substr(md5('42|bucket|' || CAST(user_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0) AS INTEGER) AS bucket
FROM (SELECT DISTINCT user_id FROM user_snapshot WHERE user_id IS NOT NULL)
