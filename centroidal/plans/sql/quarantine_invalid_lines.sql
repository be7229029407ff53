WITH
-- include: classified_lines
SELECT row_id, file_path, line_no, value, reason FROM numbered WHERE reason IS NOT NULL
