-- modified_signposts
SELECT * FROM lost
WHERE NOT (tags_verify['destination'] LIKE regexp_replace(tags_public['destination:street'], '(\\[%_\\])|\\(.)|(\\)$', '\1\2\3\3', 'g') ESCAPE '\')
  AND NOT (tags_verify['destination:street'] LIKE regexp_replace(tags_public['destination'], '(\\[%_\\])|\\(.)|(\\)$', '\1\2\3\3', 'g') ESCAPE '\')
