SELECT previous_word || ' ' || word AS phrase, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM word_scores
WHERE kind = 'body' AND pos > 0
GROUP BY phrase
QUALIFY n_estimate * 1000 >= n_total
