-- signposts
SELECT id, tags, linestring FROM signs
