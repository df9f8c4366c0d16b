-- uses: peak_window, play_scores
-- Effort, base coins, play-to-purchase ratio and bucket of each payer.
SELECT w.user_id,
       greatest(CAST(1.2 AS DOUBLE) * w.decayed_score, w.decayed_score + coalesce(p.decayed_play_score, 0)) AS effort,
       w.decayed_score / CAST(0.12 AS DOUBLE) AS base_coins,
       CASE WHEN p.play_score > 0 AND w.score > 0 THEN p.play_score / w.score END AS play_to_purchase,
       CAST(floor(100 * CAST(('0x' || substr(md5('42|bucket|' || CAST(w.user_id AS VARCHAR)), 1, 13))::BIGINT AS DOUBLE) / 4503599627370496.0) AS INTEGER) AS bucket
FROM peak_window w LEFT JOIN play_scores p ON p.user_id = w.user_id
