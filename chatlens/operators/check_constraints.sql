-- uses: constraint_violations
SELECT * FROM violations
