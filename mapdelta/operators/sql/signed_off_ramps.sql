-- signed_off_ramps
SELECT id, tags, linestring FROM signedoff
