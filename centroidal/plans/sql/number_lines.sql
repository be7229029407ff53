WITH
-- include: classified_lines
SELECT row_id, row_key, file_path, line_no, landed_at, value FROM numbered
