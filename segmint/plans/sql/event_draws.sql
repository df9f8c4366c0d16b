-- Three keyed uniform draws per distinct spin.
SELECT event_id,
       CAST(('0x' || substr(md5('42|hit|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS hit,
       CAST(('0x' || substr(md5('42|tier|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS tier,
       CAST(('0x' || substr(md5('42|token|' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0 AS token
FROM (SELECT DISTINCT event_id FROM spins WHERE event_id IS NOT NULL)
