-- changed_restriction_lines
SELECT * FROM changedlines
