-- Eligible non-customers ranked by stored score (NULL last), then entity id.
SELECT row_number() OVER (ORDER BY s.score DESC NULLS LAST, f.entity_id) AS call_rank,
       f.entity_id, s.score, f.territory_id
FROM @propensity_feature_build@ f LEFT JOIN @stored_scores@ s USING (entity_id)
WHERE f.is_converted = 0
