-- road_class_changes
SELECT o.id, o.fc AS old_fc, n.fc AS new_fc, o.highway AS old_highway, n.highway AS new_highway
FROM oroad o JOIN nroad n ON n.id = o.id
WHERE o.fc <> n.fc
