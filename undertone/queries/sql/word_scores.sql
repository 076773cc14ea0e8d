-- Every sentiment word with its value after each rule.
WITH looked_up AS (
    SELECT t.*,
           coalesce(
               if(variant_name = 'emoticons', emoticon.weight, NULL),
               if(variant_name = 'patched', patch.weight, NULL),
               lexicon.weight
           ) AS base,
           variant_name = 'emoticons' AND emoticon.token IS NOT NULL AS is_emoticon,
           if(variant_name = 'no_modifiers', NULL, modifier.weight) AS step,
           word = 'n''t' OR negator.token IS NOT NULL AS negates,
           spelled.token IS NOT NULL AS is_modifier
    FROM final_tokens t
    LEFT JOIN dictionary_entries lexicon ON lexicon.file_name = 'lexicon' AND lexicon.token = word
    LEFT JOIN dictionary_entries patch ON patch.file_name = 'lexicon_patch' AND patch.token = word
    LEFT JOIN dictionary_entries modifier ON modifier.file_name = 'modifiers' AND modifier.token = word
    LEFT JOIN dictionary_entries spelled ON spelled.file_name = 'modifiers' AND spelled.token = t.token
    LEFT JOIN dictionary_entries negator ON negator.file_name = 'negators' AND negator.token = word
    LEFT JOIN emoticon_placeholders emoticon ON lower(placeholder) = word
), packed AS (
    SELECT *, {word: word, acts: base IS NULL, step: step, negates: negates, is_upper: is_upper} AS cue FROM looked_up
), in_context AS (
    SELECT *,
           lag(cue, 1) OVER ordered AS c1, lag(cue, 2) OVER ordered AS c2, lag(cue, 3) OVER ordered AS c3,
           variant_name <> 'no_capitals'
               AND bool_or(is_upper) OVER whole AND NOT bool_and(is_upper) OVER whole AS cap_diff,
           min(if(word = 'but', pos, NULL)) OVER whole AS but_pos
    FROM packed
    WINDOW whole AS (PARTITION BY variant_name, kind, id, sentence_no), ordered AS (whole ORDER BY pos)
), factored AS (
    SELECT *,
           base + if(is_upper AND cap_diff AND NOT is_emoticon, if(base > 0, 0.733, -0.733), 0) AS v0,
           CASE WHEN variant_name <> 'no_negation' AND c1.acts AND c1.negates THEN -0.74 ELSE 1 END::DOUBLE AS factor_1,
           CASE
               WHEN variant_name = 'no_negation' OR c2.acts IS NOT TRUE THEN 1
               WHEN c2.word = 'never' AND c1.word IN ('so', 'this') THEN 1.25
               WHEN c2.word = 'without' AND c1.word = 'doubt' THEN 1
               WHEN c2.negates THEN -0.74
               ELSE 1
           END::DOUBLE AS factor_2,
           CASE
               WHEN variant_name = 'no_negation' OR c3.acts IS NOT TRUE THEN 1
               WHEN c3.word = 'never' AND c2.word IN ('so', 'this') THEN 1.25
               WHEN c1.word IN ('so', 'this') THEN 1.25
               WHEN c3.word = 'without' AND 'doubt' IN (c1.word, c2.word) THEN 1
               WHEN c3.negates THEN -0.74
               ELSE 1
           END::DOUBLE AS factor_3,
           if(c1.acts, c1.step, NULL) AS m1, if(c1.is_upper AND cap_diff, 0.733, 0) AS caps1,
           if(c2.acts, c2.step, NULL) AS m2, if(c2.is_upper AND cap_diff, 0.733, 0) AS caps2,
           if(c3.acts, c3.step, NULL) AS m3, if(c3.is_upper AND cap_diff, 0.733, 0) AS caps3
    FROM in_context
    WHERE base IS NOT NULL AND NOT is_modifier
)
SELECT variant_name, kind, id, sentence_no, pos, token, word, c1.word AS previous_word,
       cap_diff, base, v0, factor_1, factor_2, factor_3, but_pos,
       list_count([m1, m2, m3])::INTEGER AS n_modifiers,
       (v0 + coalesce(if(v0 < 0, -m1, m1) + if(v0 > 0, caps1, -caps1), 0)) * factor_1 AS v1,
       (v1 + coalesce(if(v1 < 0, -m2, m2) + if(v1 > 0, caps2, -caps2), 0) * 0.95) * factor_2 AS v2,
       (v2 + coalesce(if(v2 < 0, -m3, m3) + if(v2 > 0, caps3, -caps3), 0) * 0.9) * factor_3 AS v3,
       CASE
           WHEN variant_name = 'no_contrast' THEN 1
           WHEN pos < but_pos THEN 0.5
           WHEN pos > but_pos THEN 1.5
           ELSE 1
       END::DOUBLE AS weight,
       weight * v3 AS score
FROM factored
