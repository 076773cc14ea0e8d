SELECT *
FROM version_scores
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_no DESC NULLS LAST) = 1 AND polarity IS NOT NULL
