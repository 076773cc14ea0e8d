SELECT id, sentence_no, n_exclamations, n_questions, amplifier FROM sentence_amplifiers WHERE kind = 'body'
