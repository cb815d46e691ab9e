-- Keep one line. Save this file with other SQL while the workflow runs, and it takes over.
SELECT * FROM input1 WHERE linha = :line
