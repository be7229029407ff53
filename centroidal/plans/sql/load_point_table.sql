WITH
-- include: classified_lines
SELECT row_id, row_key, X1, X2, X3, X4, X5, X6, X7, X8, Y1, Y2 FROM numbered WHERE reason IS NULL
