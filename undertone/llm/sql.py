"""DuckDB reference queries that independently verify the operator results expressible in SQL."""

PAGE_RECORDS = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages),
linked AS (
  SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER copies, page_id), NULL) AS refers_to
  FROM payloads
  WINDOW copies AS (PARTITION BY payload_digest))
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

CONVERSATION_DIGESTS = """
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(learnt) AS loss_chars, sha256(learnt) AS loss_sha256
FROM (
  SELECT conv_id, count(*) AS n_turns,
         string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS spoken,
         string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learnt
  FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
  GROUP BY conv_id)
"""

BEST_MATCHES = """
WITH vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
  SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
  FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
  WHERE query.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
