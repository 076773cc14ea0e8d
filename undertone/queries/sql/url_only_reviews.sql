SELECT oid, asin, body
FROM typed_review_documents
WHERE regexp_full_match(
    body,
    '(?:https?://)?[a-z0-9]+(?:[-.][a-z0-9]+)*\.[a-z]{2,5}(?::[0-9]{1,5})?'
        || '(?:/[^\r\n\x{85}\x{2028}\x{2029}]*)?(?:\r\n|[\r\n\x{85}\x{2028}\x{2029}])?'
)
