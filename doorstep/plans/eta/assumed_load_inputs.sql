-- Every order once per assumed load, and once (with a null assumption) as it is.
-- uses: scoring_inputs
SELECT city, assumed_load,
       features[:2] || [coalesce(assumed_load, features[3])] || features[4:] AS features
FROM scoring_inputs, (VALUES (NULL), (1), (2), (4), (8), (16)) AS loads(assumed_load)
