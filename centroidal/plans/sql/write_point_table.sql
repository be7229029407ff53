WITH
-- include: classified_lines
SELECT row_id, row_key,
  {'X2': X2, 'X3': X3, 'X4': X4, 'X7': X7, 'X8': X8} AS Area,
  {'X1': X1, 'X5': X5, 'X6': X6, 'Y1': Y1, 'Y2': Y2} AS Property
FROM numbered WHERE reason IS NULL
