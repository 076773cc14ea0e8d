WITH sums AS (
    SELECT variant_name, kind, id, sentence_no, count(*) AS n, round(list_sum(list(score ORDER BY pos)), 9) AS net
    FROM word_scores
    GROUP BY ALL
), varied AS (
    SELECT *, unnest(variants) AS variant_name FROM sentence_amplifiers
)
SELECT variant_name, kind, id, sentence_no,
       coalesce(n, 0)::INTEGER AS n_hits,
       coalesce(net + sign(net) * if(variant_name = 'no_punctuation', 0, amplifier), 0) AS total,
       total / sqrt(total * total + 15) AS score
FROM varied
LEFT JOIN sums USING (variant_name, kind, id, sentence_no)
