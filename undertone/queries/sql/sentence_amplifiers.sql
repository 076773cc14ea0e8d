-- A title's sentences share the marks of the whole title.
WITH counted AS (
    SELECT kind, id, variants, sentence_no,
           if(kind = 'title', sum(n_exclamations) OVER whole, n_exclamations)::INTEGER AS n_exclamations,
           if(kind = 'title', sum(n_questions) OVER whole, n_questions)::INTEGER AS n_questions
    FROM tokenized_sentences
    WINDOW whole AS (PARTITION BY kind, id)
)
SELECT *,
       (0.292 * least(n_exclamations, 4)
           + CASE WHEN n_questions <= 1 THEN 0 WHEN n_questions <= 3 THEN 0.18 * n_questions ELSE 0.96 END
       )::DOUBLE AS amplifier
FROM counted
