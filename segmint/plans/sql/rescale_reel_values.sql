-- Prize values scaled so each reel's expectation meets the segment's target value.
WITH v AS (
    SELECT segment, any_value(ev_1) AS ev_1, any_value(ev_2) AS ev_2, any_value(ev_3) AS ev_3 FROM token_settings GROUP BY segment
), d AS (
    SELECT segment, reel, sum(value * probability) AS denom FROM reel_prizes GROUP BY segment, reel
)
SELECT p.segment, p.reel, p.position,
       p.value * CASE p.reel WHEN 1 THEN v.ev_1 WHEN 2 THEN v.ev_2 WHEN 3 THEN v.ev_3 END / nullif(d.denom, 0) AS scaled
FROM reel_prizes p JOIN d ON d.segment = p.segment AND d.reel = p.reel LEFT JOIN v ON v.segment = p.segment
